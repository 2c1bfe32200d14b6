"""Sample and repeat documents so that each source fills its share of a word budget.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder,
documents whose deterministic hash is below a threshold get one extra copy. The threshold comes from
a histogram of word counts by hash bucket, refining only the bucket in which the remainder is
reached. Documents are never sorted, skewed sources are pre-aggregated before any shuffle, and no
Python runs on the executors.

Deterministic hashes make mixes reproducible and nested: a larger budget only adds documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from smeltery.llm.spans import WHITE_SPACE
from smeltery.storage.scratch import materialize_lookup, materialize

_HASH_BITS, _BUCKET_BITS = 60, 12


@dataclass(frozen=True)
class MixtureConfig:
    """Source mixing settings. A document's size is its number of whitespace-delimited words.

    `weights` maps sources to weights, and unlisted sources get zero. A plain sequence is assigned
    round-robin to the sources in code point order, with the null source last. Each source is capped
    at `max_epochs` epochs; any shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.max_epochs < 0:
            raise ValueError(
                "give at least one weight, and no negative weight or epochs"
            )


def plan_mix(
    docs: DataFrame, mixture: MixtureConfig, budgets: Sequence[float]
) -> DataFrame:
    """Return the sampling plan for each row and `budget`, given as a multiple of the corpus size.

    The columns are `doc_id`, `size`, the source's `source_size` and `target`, `taken` (words
    sampled), `copies`, `source` and `budget`. Documents are sampled whole, so a source misses its
    target by at most half a document. Documents without words are never sampled. Rows that share an
    id are all counted, and are included or excluded together.
    """
    sizes = materialize(docs.select("doc_id", *_sampling_columns(mixture.seed)))
    plan = _with_copy_counts(
        sizes, _compute_thresholds(sizes, mixture, budgets), col("size") > 0
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "source.*",
        "budget",
    )


def mix(docs: DataFrame, mixture: MixtureConfig, budget: float) -> DataFrame:
    """Return each row repeated as many times as `plan_mix` specifies."""
    source, size, doc_hash = _sampling_columns(mixture.seed)
    thresholds = _compute_thresholds(
        materialize(docs.select(source, size, doc_hash)), mixture, [budget]
    )
    packed = docs.select(source, doc_hash, struct("*").alias("row"))
    plan = _with_copy_counts(
        packed, thresholds, col("row.text").rlike(f"[^{WHITE_SPACE}]")
    )
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return plan.select("row", exploded_copies).select("row.*")


def _sampling_columns(seed: int) -> tuple[Column, Column, Column]:
    """Return the source, size and hash columns. The source is a struct so joins are null-safe."""
    sampling_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    n_words = regexp_count("text", lit(f"[^{WHITE_SPACE}]+"))
    return (
        struct("source").alias("source"),
        coalesce(n_words, lit(0)).cast("long").alias("size"),
        shiftrightunsigned(xxhash64(sampling_key, lit(seed)), 64 - _HASH_BITS).alias(
            "hash"
        ),
    )


def _compute_targets(
    sizes: DataFrame, mixture: MixtureConfig, budgets: Sequence[float]
) -> DataFrame:
    """Compute `source_size` and `target` per source and budget. Windows hold one row per source.

    Uses water-filling: sources reach their cap in order of cap per unit weight. Assuming all
    sources before a given one are capped, the remaining budget yields a candidate level of words
    per unit weight; the highest candidate is the true level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", _weight(mixture.weights).cast("double"))
    sources = sources.withColumn(
        "budget", explode(lit(sorted(set(map(float, budgets)))))
    )
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(mixture.max_epochs)).otherwise(
        0.0
    )
    budget_window = Window.partitionBy("budget")
    sort_key = struct(try_divide(cap, weight), "source")
    budget_words = col("budget") * F.sum("source_size").over(budget_window)
    remaining_words = budget_words - (
        F.sum(cap).over(budget_window.orderBy(sort_key)) - cap
    )
    level = try_divide(
        remaining_words, F.sum(weight).over(budget_window.orderBy(sort_key.desc()))
    )
    target = least(cap, weight * F.max("level").over(budget_window)).alias("target")
    return sources.withColumn("level", level).select(
        "source", "budget", "source_size", target
    )


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source_name = col("source.source")
    if isinstance(weights, Mapping):
        cases = [
            when(source_name.eqNullSafe(source), weight)
            for source, weight in weights.items()
        ]
        return coalesce(*cases, lit(0))
    source_index = row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def _compute_thresholds(
    sizes: DataFrame, mixture: MixtureConfig, budgets: Sequence[float]
) -> DataFrame:
    """Return the targets with their full `epochs` and the hash `threshold` for one extra copy."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = materialize(
        _compute_targets(sizes, mixture, budgets).withColumn("epochs", epochs)
    )
    remainder = col("target") - col("epochs") * col("source_size")
    hash_ranges = materialize_lookup(
        targets.select(
            "source",
            "budget",
            remainder.alias("wanted"),
            lit(0).alias("low"),
            lit(2**_HASH_BITS).alias("high"),
        )
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        hash_ranges = materialize_lookup(_refine_hash_ranges(sizes, hash_ranges, shift))
        if hash_ranges.filter("low < high").isEmpty():
            break
    # Include the boundary document if that brings its source closer to the target.
    threshold = col("low") + (2 * col("wanted") >= col("words")).cast("long")
    thresholds = hash_ranges.select("source", "budget", threshold.alias("threshold"))
    return materialize_lookup(
        targets.join(thresholds, ["source", "budget"], "left").fillna({"threshold": 0})
    )


def _refine_hash_ranges(
    sizes: DataFrame, hash_ranges: DataFrame, shift: int
) -> DataFrame:
    """Narrow each `low` to `high` hash range to the bucket where the word total passes `wanted`."""
    in_range = (
        sizes.filter("size > 0")
        .join(hash_ranges, "source")
        .filter("hash BETWEEN low AND high")
    )
    bucket = shiftright("hash", shift)
    histogram = in_range.groupBy("source", "budget", "wanted", bucket).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("low")
    )
    remaining_words = (col("wanted") - (cumulative_words - col("words"))).alias(
        "wanted"
    )
    buckets = histogram.select(
        "source", "budget", remaining_words, "low", "high", "words"
    )
    return buckets.filter("wanted >= 0 AND wanted < words")


def _with_copy_counts(
    df: DataFrame, thresholds: DataFrame, has_words: Column
) -> DataFrame:
    copies = col("epochs") + (col("hash") < col("threshold")).cast("long")
    return df.join(thresholds, "source").withColumn(
        "copies", when(has_words, copies).otherwise(0)
    )
