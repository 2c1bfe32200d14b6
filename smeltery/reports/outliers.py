"""Iterative sigma clipping to remove outlier amounts per event type.

Equal amounts are always kept or dropped together, so events are scanned once and aggregated to
distinct amounts weighted by count. The retained amounts always form a contiguous range, so each
pass stores only one row of statistics per event type, and only for types that have not converged.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    max_by,
    sqrt,
    try_divide,
    var_pop,
)

from smeltery.operators.layers import filter_measurable
from smeltery.storage.scratch import materialize_lookup, materialize


def trim_outliers(
    events_df: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Summarize each event type's clean, finite amounts after iterative sigma clipping.

    Each pass drops amounts more than `sigmas` sample standard deviations from the mean of the
    remaining amounts. `rounds` counts the passes that dropped at least one amount.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could drop every amount"
        )

    def is_inlier(col_name: str) -> Column:
        return F.abs(col(col_name) - col("kept_mean")) <= col("deviation") * sigmas

    min_amount = col("kept_min")
    max_amount = col("kept_max")
    has_converged = (min_amount == max_amount) | (
        is_inlier("kept_min") & is_inlier("kept_max")
    )
    amounts_df = materialize(
        filter_measurable(events_df)
        .groupBy("event_type", "amount")
        .agg(count("*").alias("weight"))
    )
    pass_stats = [materialize(_compute_weighted_stats(amounts_df))]
    while (
        len(pass_stats) <= max_passes
        and not (active_df := pass_stats[-1].filter(~has_converged)).isEmpty()
    ):
        unconverged_df = amounts_df.join(materialize_lookup(active_df), "event_type")
        retained_df = unconverged_df.filter(
            col("amount").between(min_amount, max_amount)
        )
        pass_stats.append(
            materialize(
                _compute_weighted_stats(retained_df.filter(is_inlier("amount")))
            )
        )

    numbered_stats = [
        stats_df.withColumn("done", lit(pass_no))
        for pass_no, stats_df in enumerate(pass_stats)
    ]
    return (
        reduce(DataFrame.unionByName, numbered_stats)
        .groupBy("event_type")
        .agg(
            F.max("kept_count").alias("row_count"),
            F.min("kept_count").alias("kept_count"),
            F.max("done").alias("rounds"),
            max_by("kept_mean", "done").alias("kept_mean"),
            F.min("kept_max").alias("kept_max"),
        )
    )


def _compute_weighted_stats(amounts_df: DataFrame) -> DataFrame:
    """Compute the weighted count, range, mean and sample standard deviation per event type.

    Spark's numerically stable variance does not support weights, so it is computed per weight and
    the results are pooled. An event type with n rows has fewer than sqrt(2n) distinct weights.
    """
    stats_by_weight_df = amounts_df.groupBy("event_type", "weight").agg(
        F.sum("weight").alias("rows"),
        avg("amount").alias("mean"),
        var_pop("amount").alias("variance"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
    )
    row_count = col("rows")
    type_window = Window.partitionBy("event_type")
    pooled_mean = F.sum(row_count * col("mean")).over(type_window) / F.sum(
        row_count
    ).over(type_window)
    sum_of_squares = F.sum(
        row_count * (col("variance") + (col("mean") - col("kept_mean")) ** 2)
    )
    return (
        stats_by_weight_df.withColumn("kept_mean", pooled_mean)
        .groupBy("event_type", "kept_mean")
        .agg(
            F.sum(row_count).alias("kept_count"),
            F.min("least").alias("kept_min"),
            F.max("greatest").alias("kept_max"),
            sqrt(try_divide(sum_of_squares, F.sum(row_count) - 1)).alias("deviation"),
        )
    )
