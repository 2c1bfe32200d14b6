import pytest

from smeltery.llm.license_templates import TEMPLATES, LicenseTemplate
from smeltery.llm.licenses import scan_licenses
from tests.frames import collect_by_key, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    random_words,
    windows,
    with_conflicting_columns,
)

NOTICE_WORDS = [f"clause{number}" for number in range(20)]


def matches(spark, texts, templates):
    docs = documents(spark, enumerate(texts))
    matches_by_id = collect_by_key(scan_licenses(docs, templates), "doc_id", "matches")
    return [
        [tuple(match.values()) for match in matches_by_id[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_finds_all_exact_matches_including_overlaps(spark):
    templates = list(
        map(LicenseTemplate, "abc", ["w0 w0 w0", "W0, w1 w0 w1 w0", "w1 " * 6])
    )
    texts = [
        *("-".join(random_words(seed, seed, vocabulary=2)) for seed in range(50)),
        *EDGE_CASE_TEXTS,
    ]
    phrases = [tuple(plain_words(template.text)) for template in templates]
    assert matches(spark, texts, templates) == [
        sorted(
            (start, start + len(phrase), index, templates[index].label, 1.0)
            for index, phrase in enumerate(phrases)
            for start, window in enumerate(windows(plain_words(text), len(phrase)))
            if window == phrase
        )
        for text in texts
    ]


def test_fuzzy_match_is_single_span_scored_by_edit_distance(spark):
    variants = [
        [
            "before",
            *NOTICE_WORDS[:6],
            "two",
            "more",
            *NOTICE_WORDS[6:13],
            *NOTICE_WORDS[14:],
            "after",
        ],
        NOTICE_WORDS[2:],
        ["filler"] * 100_000
        + NOTICE_WORDS[:9]
        + ["changed"]
        + NOTICE_WORDS[10:]
        + NOTICE_WORDS,
        NOTICE_WORDS[10:] + NOTICE_WORDS[:10],
        NOTICE_WORDS[:15] + ["other"] * 5,
    ]
    actual = matches(
        spark,
        list(map(" ".join, variants)),
        [LicenseTemplate("x", " ".join(NOTICE_WORDS), 0.8)],
    )
    assert [
        [(start, end, score) for start, end, *_, score in doc_matches]
        for doc_matches in actual
    ] == [
        [(1, 22, 0.85)],
        [(0, 18, 0.9)],
        [(100_000, 100_020, 0.95), (100_020, 100_040, 1.0)],
        [],
        [],
    ]


def test_detects_all_builtin_templates_with_null_and_duplicate_ids(spark):
    rows = [
        (None if index % 2 else 1, template.text.upper())
        for index, template in enumerate(TEMPLATES)
    ]
    actual = collect_tuples(
        scan_licenses(with_conflicting_columns(documents(spark, rows * 2))), "matches"
    )
    longest = [
        max(doc_matches, key=lambda match: match["end"] - match["start"])
        for (doc_matches,) in actual
    ]
    assert sorted(match["template"] for match in longest) == list(range(len(TEMPLATES)))


@pytest.mark.parametrize(
    "template",
    [LicenseTemplate("x", "two words"), LicenseTemplate("x", "a b c d e", 0.5)],
)
def test_rejects_template_that_ngram_voting_could_miss(spark, template):
    with pytest.raises(ValueError, match="words in a row"):
        scan_licenses(documents(spark, []), [template])
