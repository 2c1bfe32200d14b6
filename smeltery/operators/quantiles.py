"""Exact quantiles for groups that are too large to sort in one task.

A histogram locates the bin containing the target rank. Only that bin's rows are processed further:
they are split into finer bins until few enough remain to sort.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from smeltery.storage.scratch import materialize_lookup

SORT_LIMIT = 2_000_000
_BINS_PER_DOUBLING = 64
_REFINEMENT_BINS = 65_536


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a log-scale histogram of an integer column per group, with bins about 1% wide.

    Each bin has `low`, `high` and `row_count`. Bins never mix signs, and nulls get their own bin.
    """
    value = col(value_col).cast("double")
    bin_id = signum(value) * floor(
        log1p(F.abs(value)) * (_BINS_PER_DOUBLING / math.log(2))
    )
    return _aggregate_bins(df, keys, value_col, bin_id)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bins_df: DataFrame | None = None,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute exact nearest-rank quantiles per group, with one column per entry in `quantiles`.

    For a group of n non-null integers, quantile q is the value at rank ceil(q * n). Keys must not
    be null. Pass `bins_df` to reuse the output of `build_histogram` for `df`. No task sorts more
    than `sort_limit` values per quantile.
    """
    bins_df = build_histogram(df, keys, value_col) if bins_df is None else bins_df
    group_size = F.sum("row_count").over(Window.partitionBy(*keys))
    ranks = [
        struct(
            lit(name).alias("quantile"),
            _quantile_rank(probability, col("size")).alias("rank"),
        )
        for name, probability in quantiles.items()
    ]
    bins_df = bins_df.filter(col("low").isNotNull()).withColumn("size", group_size)
    target_bins_df = materialize_lookup(
        _find_bin_at_rank(bins_df.select("*", inline(array(*ranks))), keys)
    )

    bin_width = col("high") - col("low")
    target_keys = [*keys, "quantile", "rank"]
    while not target_bins_df.filter(
        (col("row_count") > sort_limit) & (bin_width >= sort_limit)
    ).isEmpty():
        sub_bin_id = floor(
            (col(value_col) - col("low")) / (bin_width + 1) * _REFINEMENT_BINS
        )
        bins_df = _aggregate_bins(
            _filter_to_target_bins(df, target_bins_df, keys, value_col),
            target_keys,
            value_col,
            sub_bin_id,
        )
        target_bins_df = materialize_lookup(_find_bin_at_rank(bins_df, keys))

    value_counts_df = _aggregate_bins(
        _filter_to_target_bins(df, target_bins_df, keys, value_col),
        target_keys,
        value_col,
        col(value_col),
    )
    quantile_name = col("quantile")
    quantile_value = col("low")
    columns = [
        F.max(when(quantile_name == name, quantile_value)).alias(name)
        for name in quantiles
    ]
    return _find_bin_at_rank(value_counts_df, keys).groupBy(*keys).agg(*columns)


def _quantile_rank(probability: Fraction, group_size: Column) -> Column:
    ceil_numerator = group_size * probability.numerator + (probability.denominator - 1)
    return greatest(
        call_function("div", ceil_numerator, lit(probability.denominator)), lit(1)
    )


def _aggregate_bins(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_id: Column
) -> DataFrame:
    return (
        df.groupBy(*keys, bin_id.alias("cell"))
        .agg(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            count("*").alias("row_count"),
        )
        .drop("cell")
    )


def _find_bin_at_rank(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bin containing each quantile, with `rank` relative to the start of that bin."""
    window = Window.partitionBy(*keys, "quantile").orderBy("low")
    preceding_count = F.sum("row_count").over(window) - col("row_count")
    return (
        bins_df.withColumn("rank", col("rank") - preceding_count)
        .filter(col("rank").between(1, col("row_count")))
        .select(*keys, "quantile", "rank", "low", "high", "row_count")
    )


def _filter_to_target_bins(
    df: DataFrame, target_bins_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    joined_df = df.select(*keys, value_col).join(target_bins_df, list(keys))
    return joined_df.filter(col(value_col).between(col("low"), col("high")))
