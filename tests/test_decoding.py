"""JSON decoding against Python's own parser. The corrupt texts are made up for the test."""

import json
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from smeltery.operators.decoding import decode_records, explode_json_fields
from smeltery.sources.datasets import LANDED_FILES
from smeltery.sources.landing import read_loadable_lines
from tests.frames import (
    START,
    collect_multiset,
    collect_by_key,
    make_df,
    collect_tuples,
)

JSON_FIELD_NAMES = [
    '"id"',
    '"event_type"',
    '"amount"',
    '"Id"',
    '"\\u0069d"',
    '"end"',
    '""',
    '"a\\"b"',
    '"s"',
]
JSON_VALUES = [
    "1",
    "-0",
    "1.0",
    "1e2",
    "-2.5",
    "1e400",
    "9223372036854775807",
    "9223372036854775808",
]
JSON_VALUES += [
    '"1"',
    '"s"',
    '""',
    '"{}"',
    '"null"',
    '"NaN"',
    '"a\\\\"',
    '"\\"\\n\\ud83d\\ude00$1"',
]
JSON_VALUES += ["null", "true", "false", "[]", '[1,"x"]', "{}", '{"id":1,"id":2}']
CORRUPTION_FRAGMENTS = [*" \t,'\"\\}]0x", "", "{}", ",{}", "NaN", ',{"end":""}]}']
JSON_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    dict: "object",
    list: "array",
    bool: "boolean",
}


def _generate_json_texts() -> list[str]:
    """Generate JSON objects with duplicate and escaped keys and all value types; corrupt about half."""
    rng = random.Random(5)
    texts = {*JSON_VALUES, "", "[{}]", "{'id':1}", '{"amount":NaN}', "\ufeff{}"}
    while len(texts) < 4000:
        pairs = [
            f"{rng.choice(JSON_FIELD_NAMES)}: {rng.choice(JSON_VALUES)}"
            for _ in range(rng.randrange(5))
        ]
        text = "{" + ",".join(pairs) + "}"
        pos = rng.choice([0, len(text), rng.randrange(len(text))])
        corrupted = (
            text[:pos]
            + rng.choice(CORRUPTION_FRAGMENTS)
            + rng.choice([text[pos:], text[pos + 1 :], ""])
        )
        # Avoid splitting surrogate pairs: parser behavior for unpaired surrogates is undefined.
        texts |= {text} if "\\ud" in text else {text, corrupted}
    return sorted(texts)


def _parse_json_object(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _reference_decode(text: str) -> tuple:
    record = _parse_json_object(text)
    if record is None:
        return None, None, None, "not_object"
    event_id, event_type, amount = (
        record.get(name) for name in ("id", "event_type", "amount")
    )
    typed_fields = {
        "id": (
            event_id if type(event_id) is int and -(2**63) <= event_id < 2**63 else None
        ),
        "event_type": event_type if type(event_type) is str else None,
        "amount": float(amount) if type(amount) in (int, float) else None,
    }
    mistyped_fields = [
        name
        for name in typed_fields
        if typed_fields[name] is None and record.get(name) is not None
    ]
    return *typed_fields.values(), next(iter(mistyped_fields), None)


@pytest.fixture(scope="module")
def texts(spark):
    return make_df(spark, "text STRING", [(text,) for text in _generate_json_texts()])


def test_decode_records_matches_python_parser(texts):
    decoded = collect_by_key(
        decode_records(texts, "text"), "text", "id", "event_type", "amount", "problem"
    )
    assert decoded == {text: _reference_decode(text) for text in _generate_json_texts()}


def test_explode_json_fields_matches_python_parser(texts):
    assert collect_multiset(explode_json_fields(texts, "text")) == Counter(
        (text, name, JSON_TYPE_NAMES.get(type(value), "number"))
        for text in _generate_json_texts()
        for name, value in (_parse_json_object(text) or {}).items()
    )


def test_null_input_is_flagged_as_not_object(spark):
    decoded_df = decode_records(make_df(spark, "text STRING", [(None,)]), "text")
    assert collect_tuples(decoded_df) == [(None, None, None, None, None, "not_object")]


def test_timestamps_require_iso_format_with_utc_offset(spark):
    nine_am_utc = datetime(2025, 3, 3, 9, tzinfo=UTC)
    expected = {
        "2025-03-03T09:00:00Z": nine_am_utc,
        "2025-03-03T09:00Z": nine_am_utc,
        "2025-03-03T10:00:00+01": nine_am_utc,
        "2025-03-03T14:30:00+0530": nine_am_utc,
        "2025-03-02T23:00:00-10:00": nine_am_utc,
        "2025-03-03T09:00:00.5Z": nine_am_utc.replace(microsecond=500000),
        "2025-03-03T09:00:00.123456789Z": nine_am_utc.replace(microsecond=123456),
        "2025-03-03T09:00:00": None,
        "2025-03-03": None,
        "2025-02-30T09:00:00Z": None,
        "2025-03-03T09:00:00Z\n": None,
        "2025-03-03T09:00:00 Europe/Paris": None,
        "03/03/2025 09:00": None,
    }
    rows = [(timestamp, json.dumps({"event_ts": timestamp})) for timestamp in expected]
    decoded_df = decode_records(
        make_df(spark, "time STRING, text STRING", rows), "text"
    )
    assert collect_by_key(decoded_df, "time", "event_ts") == expected


def test_decode_records_supports_custom_schema(spark):
    texts_df = make_df(
        spark, "text STRING", [('{"retry":true,"n":2}',), ('{"retry":"true","n":3e9}',)]
    )
    decoded_df = decode_records(
        texts_df, "text", StructType.fromDDL("retry BOOLEAN, n INT")
    )
    assert collect_tuples(decoded_df, "retry", "n", "problem") == [
        (True, 2, None),
        (None, None, "retry"),
    ]
    with pytest.raises(TypeError, match="binary"):
        decode_records(texts_df, "text", StructType.fromDDL("raw BINARY"))


def test_lines_split_only_on_line_feed_and_numbering_counts_blank_lines(spark):
    body = "a\rb\r\r\n \t\r\n\nc\r"
    files_df = make_df(spark, LANDED_FILES.schema, [("incoming/a.json", START, body)])
    assert collect_tuples(read_loadable_lines(files_df), "line_no", "line") == [
        (1, "a\rb\r"),
        (4, "c\r"),
    ]


EXTREME_FIELDS = {
    "deep": f'"extra": {"[" * 5000}{"]" * 5000}',
    "long number": f'"extra": {"9" * 5000}',
    "long string": f'"extra": "{"x" * 21_000_000}"',
    "long name": json.dumps('é"\\' * 20_000) + " : 1",
}


@pytest.mark.parametrize("kind", EXTREME_FIELDS)
def test_oversized_extra_field_does_not_affect_other_fields(spark, kind):
    event_type = "y" * 20_000
    text = f'{{"event_type": "{event_type}", {EXTREME_FIELDS[kind]}, "id": 7}}'
    decoded_df = decode_records(make_df(spark, "text STRING", [(text,)]), "text")
    assert collect_tuples(decoded_df, "id", "event_type", "problem") == [
        (7, event_type, None)
    ]
