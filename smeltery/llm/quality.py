"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Every rule has a range of cutoffs, and a level from 1 to `STRICTNESS_LEVELS` moves all of them
together from lenient to strict. The rules are fixed in advance, so the labelled documents are a
true holdout. In each stratum, an exact binomial test on the good documents checks each level's
false rejection rate in turn, and the strictest level that passes is used (Learn then Test;
Angelopoulos et al., 2021). Fixed-sequence testing needs no correction for the number of levels; a
Bonferroni correction is applied across strata.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from smeltery.llm.batches import map_slices
from smeltery.llm.text_signals import compute_text_signals
from smeltery.storage.scratch import materialize_lookup, materialize

STRICTNESS_LEVELS = 20
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class QualityRule:
    """Rejects texts whose `signal`, a ratio of two `compute_text_signals` columns, is past a cutoff.

    The cutoff ranges from `lenient` to `strict`, and values on the `lenient` side are rejected.
    """

    name: str
    signal: tuple[str, str]
    lenient: float
    strict: float

    def rejects_from(self) -> Column:
        """Return the lowest level that rejects a text, or `STRICTNESS_LEVELS + 1` if none does."""
        ratio = try_divide(*self.signal)
        steps = (
            (ratio - self.lenient)
            / (self.strict - self.lenient)
            * (STRICTNESS_LEVELS - 1)
        )
        level = least(floor(steps) + 2, lit(STRICTNESS_LEVELS + 1))
        return greatest(level, lit(1))


QUALITY_RULES = (
    QualityRule("symbols", ("n_symbols", "n_words"), lenient=1.0, strict=0.1),
    QualityRule(
        "punctuation", ("n_punctuation", "word_chars"), lenient=0.5, strict=0.15
    ),
    QualityRule("digits", ("n_digits", "word_chars"), lenient=0.8, strict=0.3),
    QualityRule("capitals", ("n_upper", "word_chars"), lenient=0.8, strict=0.3),
    QualityRule("duplicate_lines", ("n_dup_lines", "n_lines"), lenient=0.8, strict=0.3),
    QualityRule("long_words", ("word_chars", "n_words"), lenient=30.0, strict=10.0),
    QualityRule("short_words", ("word_chars", "n_words"), lenient=1.5, strict=3.0),
)


@dataclass(frozen=True)
class RiskTolerance:
    """The maximum `false_rejection` rate per stratum, guaranteed at the given `confidence`."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("the rate and the confidence must lie between 0 and 1")


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    risk: RiskTolerance = RiskTolerance(),
) -> DataFrame:
    """Return `doc_id`, text signals, `base_failed`, `level`, `failed_rules` and `kept` per row.

    Texts that are null, too short or too repetitive fail the base check regardless of the labels.
    The false rejection guarantee applies only to the other texts. `labels` has `doc_id` and
    `quality`, which is 1 for a good document. Null is treated as its own stratum. A stratum with no
    certified level gets level 0, at which no rule rejects anything.
    """
    stratified = docs.select("doc_id", "text", struct(stratum_col).alias("stratum"))
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    signals = materialize(compute_text_signals(stratified, ["doc_id", "stratum"]))

    good_docs = signals.filter(~base_failed).join(
        labels.filter("quality = 1"), "doc_id", "left_semi"
    )
    min_rejection_level = least(
        *(rule.rejects_from() for rule in rules), lit(STRICTNESS_LEVELS + 1)
    )
    holdout = good_docs.groupBy("doc_id", "stratum").agg(
        F.min(min_rejection_level).alias("rejects_from")
    )
    levels = materialize_lookup(
        calibrate_levels(holdout, risk).select("stratum", "level")
    )

    violations = [
        when(rule.rejects_from() <= col("level"), rule.name) for rule in rules
    ]
    failed_rules = array_compact(array(*violations))
    return (
        signals.withColumn("base_failed", base_failed)
        .join(levels, "stratum", "left")
        .fillna({"level": 0})
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum")
    )


def calibrate_levels(holdout: DataFrame, risk: RiskTolerance) -> DataFrame:
    """Return the strictest passing `level` per `stratum`, given each good text's `rejects_from`.

    Strata too small to pass even with zero rejections are `pooled`, and the guarantee holds for the
    pool as a whole.
    """
    stratum_sizes = materialize(holdout.groupBy("stratum").count())
    alpha = (1 - risk.confidence) / max(stratum_sizes.count(), 1)
    is_small = col("count") < math.log(alpha) / math.log1p(-risk.false_rejection)
    group = struct(when(~is_small, col("stratum")).alias("own")).alias("group")
    groups = materialize_lookup(
        stratum_sizes.select("stratum", group, is_small.alias("pooled"))
    )

    def find_strictest_level(batch: pa.RecordBatch) -> list:
        max_rejections = [
            max_allowed_rejections(size, risk.false_rejection, alpha)
            for size in batch["size"].to_pylist()
        ]
        # Rejection counts never decrease with the level, so the passing levels form a prefix.
        return [
            (np.array(batch["rejected"].to_pylist()) <= np.c_[max_rejections]).sum(
                axis=1
            )
        ]

    rejection_counts = [
        count_if(col("rejects_from") <= level)
        for level in range(1, STRICTNESS_LEVELS + 1)
    ]
    group_counts = (
        holdout.join(groups, "stratum")
        .groupBy("group")
        .agg(count("*").alias("size"), array(*rejection_counts).alias("rejected"))
    )
    levels = map_slices(group_counts, find_strictest_level, "level int", ["group"])
    return levels.join(groups, "group").select("stratum", "pooled", "level")


def max_allowed_rejections(sample_size: int, rate: float, alpha: float) -> int:
    """Return the maximum number of rejections in `sample_size` texts that still rules out `rate`.

    This is the largest count whose lower binomial tail at `rate` is at most `alpha`, or -1 if even
    zero rejections cannot rule it out.
    """
    counts = np.arange(int(sample_size * rate) + 1)
    log_ratios = np.log((sample_size - counts[:-1]) / counts[1:]) + math.log(
        rate / (1 - rate)
    )
    log_pmf = sample_size * math.log1p(-rate) + np.cumulative_sum(
        log_ratios, include_initial=True
    )
    return int((np.logaddexp.accumulate(log_pmf) <= math.log(alpha)).sum()) - 1
