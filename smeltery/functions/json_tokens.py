"""Strict parsing of strings that contain a single JSON object, built on `from_json`.

By itself, `from_json` is too lenient for validation: it ignores trailing content after the first
value, and it can't distinguish `12` from `"12"` in a string field. Two preprocessing steps fix this:

- Every JSON string, including field names, is prefixed with `s`. Each value can then be read as a
  string *token* whose first character identifies its JSON type.
- The input is wrapped in an array and followed by a sentinel object, whose field name has no prefix
  and so can't come from the input. The sentinel is the second element only if the input was exactly
  one value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    octet_length,
    overlay,
    regexp_replace,
    size,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_PREFIX = "s"
# The closing quote is optional so that a truncated line is still scanned only once.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    # Raise the parser's size limits so that one oversized field doesn't invalidate a valid record.
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
# The parser's byte limit on field names can't be raised, so `record` blanks out names near it.
_MAX_FIELD_NAME_LENGTH = 50_000
_JSON_CHAR_PATTERN = r'[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4}'
_OVERLONG_NAME_PATTERN = rf'(")(?:{_JSON_CHAR_PATTERN}){{{_MAX_FIELD_NAME_LENGTH // 5},}}+("\s*:)|({_JSON_STRING})'
_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MINUTES_END_OFFSET = len("2000-01-01T00:00")


def record(text: Column | str, field_names: Sequence[str] = ()) -> Column:
    """Parse the given fields for `get_field_token`; null unless `text` is a single JSON object."""
    struct_names = [_PREFIX + name for name in field_names] + ["end"]
    schema = StructType([StructField(name, StringType()) for name in struct_names])
    is_long = octet_length(text) >= _MAX_FIELD_NAME_LENGTH
    sanitized = when(is_long, regexp_replace(text, _OVERLONG_NAME_PATTERN, "$1$2$3"))
    return _parse(coalesce(sanitized, text), schema, lambda tokens: tokens)


def get_field_token(parsed: Column, name: str) -> Column:
    """Return the token for a field's last value in a `record`; null if it is missing or null."""
    return parsed[_PREFIX + name]


def parse_entries(text: Column | str) -> Column:
    """Parse top-level fields into `key` and `value` tokens, keeping the last of duplicate keys."""

    def deduplicate_keys(fields: Column) -> Column:
        entries = map_entries(fields)
        keys = map_keys(fields)
        count = size(fields)
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~array_contains(F.slice(keys, i + 2, count), entry["key"]),
        )
        return when(size(array_distinct(keys)) == count, entries).otherwise(
            deduplicated
        )

    return _parse(text, MapType(StringType(), StringType()), deduplicate_keys)


def _parse(
    text: Column | str, item_type: DataType, postprocess: Callable[[Column], Column]
) -> Column:
    def extract_if_valid(parsed: Column) -> Column:
        value = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)
        is_object = (
            parsed["malformed"].isNull()
            & value.isNotNull()
            & sentinel["end"].isNotNull()
        )
        return when(is_object, postprocess(value))

    prefixed = regexp_replace(text, _JSON_STRING, f'"{_PREFIX}$1')
    wrapped = concat(lit('{"items":['), prefixed, lit(',{"end":""}]}'))
    schema = (
        StructType().add("items", ArrayType(item_type)).add("malformed", StringType())
    )
    # Transform a one-element array so the JSON is parsed once, however often it is referenced.
    return get(
        transform(
            array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_if_valid
        ),
        0,
    )


def kind(token: Column) -> Column:
    """Return the JSON type of a token: null, string, object, array, boolean or number."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_PREFIX), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def cast_token(token: Column, data_type: DataType) -> Column:
    """Cast a token to `data_type`; null on a type mismatch. Quoted numbers count as strings."""
    text = when(token.startswith(_PREFIX), substr(token, lit(len(_PREFIX) + 1)))
    match data_type:
        case StringType():
            return text
        case TimestampType():
            return _parse_zoned_timestamp(text)
        case LongType() | IntegerType():
            return token.try_cast(data_type)
        case DoubleType():
            # The parser returns a number that overflows a double as a quoted "Infinity".
            return btrim(token, lit('"')).try_cast(data_type)
        case BooleanType():
            return when(token.isin("true", "false"), token == "true")
    raise TypeError(f"JSON fields can't be read as {data_type.simpleString()}")


def _parse_zoned_timestamp(text: Column) -> Column:
    """Parse a zoned ISO-8601 timestamp, padding omitted seconds because Spark's cast needs them."""
    has_seconds = substring(text, _MINUTES_END_OFFSET + 1, 1) == ":"
    padded = overlay(text, lit(":00"), _MINUTES_END_OFFSET + 1, 0)
    normalized = when(has_seconds, text).otherwise(padded)
    return when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN), normalized.try_cast(TimestampType())
    )
