import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import array_join, col, when

from smeltery.llm.quality import (
    STRICTNESS_LEVELS,
    RiskTolerance,
    calibrate_levels,
    evaluate_quality,
    max_allowed_rejections,
)
from smeltery.llm.text_signals import compute_text_signals
from tests.frames import collect_multiset, collect_by_key, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    spaced_words,
    windows,
    with_conflicting_columns,
)


def reference_signals(text):
    words = spaced_words(text)
    lines = list(filter(spaced_words, (text or "").split("\n")))
    ngram_counts = Counter(windows(words, 5))
    repeat_starts = [
        pos for pos, ngram in enumerate(windows(words, 5)) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(5)}),
    )


def test_text_signals_match_reference_implementation(spark):
    rng, fragments = random.Random(6), [
        "a ",
        "a ",
        "A ",
        "é#\n",
        "\n",
        "\r\n",
        "\x1c",
        "<|> ",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(200)]
    texts = dict(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                " ".join(random_words(1, 200_000, vocabulary=12)),
            ]
        )
    )
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual = collect_by_key(
        compute_text_signals(documents(spark, texts.items())), "doc_id", *columns
    )
    assert actual == {doc_id: reference_signals(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize("size", [0, 1, 58, 59, 93, 400])
def test_max_allowed_rejections_matches_exact_binomial(size):
    rate = Fraction(1, 20)
    pmf = (
        math.comb(size, k) * rate**k * (1 - rate) ** (size - k) for k in range(size + 1)
    )
    assert (
        max_allowed_rejections(size, 0.05, 0.05)
        == sum(tail <= 0.05 for tail in accumulate(pmf)) - 1
    )


def test_no_stratum_exceeds_risk_tolerance_under_multiple_testing(spark):
    # The true false rejection rate at level n is n percent.
    rng = random.Random(8)
    rows = [(f"s{n}", rng.randint(1, 100)) for n in range(60) for _ in range(1500)]
    rows += [(f"small{n}", 100) for n in range(4) for _ in range(30)]
    holdout_df = make_df(spark, "stratum STRING, rejects_from INT", rows)
    levels = collect_by_key(
        calibrate_levels(holdout_df, RiskTolerance(0.1)), "stratum", "pooled", "level"
    )
    assert {levels.pop(f"small{n}") for n in range(4)} == {(True, STRICTNESS_LEVELS)}
    assert len(levels) == 60 and all(
        not pooled and 5 <= n <= 10 for pooled, n in levels.values()
    )


def test_stratum_with_symbol_heavy_good_documents_gets_lenient_level(spark):
    def make_text(n_symbols):
        return (
            " ".join(letter * 5 for letter in "abcdefghijklmnopqrst") + "#" * n_symbols
        )

    good_rows = [(doc_id, make_text(10 * (doc_id % 2))) for doc_id in range(400)]
    unlabelled_rows = [
        (1000, make_text(10)),
        (1001, make_text(10)),
        (1003, make_text(18)),
    ]
    unlabelled_rows += [(1004, None), (-1, make_text(18))]
    stratum = when(col("doc_id") < 0, "unseen").when(col("doc_id") % 2 == 1, "code")
    docs = documents(
        spark,
        [*good_rows, *unlabelled_rows, unlabelled_rows[0], (None, make_text(0))],
        lang=stratum,
    )
    labels = [(doc_id, 1) for doc_id, _ in good_rows] * 2 + [
        (1003, 0),
        (1000, None),
        (None, 1),
    ]
    labels_df = make_df(spark, "doc_id LONG, quality INT", labels)
    results_df = evaluate_quality(with_conflicting_columns(docs), labels_df)
    rejected_df = results_df.filter("NOT kept").withColumn(
        "why", array_join("failed_rules", ",")
    )
    assert results_df.count() == docs.count()
    assert collect_multiset(rejected_df, "doc_id", "base_failed", "why") == {
        (1000, False, "symbols"): 2,
        (1003, False, "symbols"): 1,
        (1004, True, ""): 1,
    }
