"""Distribution statistics for the finite amounts of valid events, per event type."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, try_divide

from smeltery.operators.layers import filter_measurable
from smeltery.operators.running import with_running_sums

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_amount_quantiles(
    events_df: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Return approximate p50, p90 and p99 amounts per event type, accurate to `rank_error`."""
    # Merged sketches can be off by up to twice their nominal error.
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), round(2 / rank_error)
    )
    return (
        filter_measurable(events_df)
        .groupBy("event_type")
        .agg(
            count("*").alias("event_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def compute_distribution_drift(feed_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the exact Kolmogorov-Smirnov distance between old and new amounts per event type.

    Old rows arrived before `cutoff`, new rows at or after it. The distance is the maximum absolute
    difference between the two empirical CDFs, or null if either sample is empty.
    """
    is_before_cutoff = col("arrived_ts") < cutoff
    amount_counts_df = (
        filter_measurable(feed_df)
        .groupBy("event_type", "amount")
        .agg(
            count_if(is_before_cutoff).alias("old"),
            count_if(~is_before_cutoff).alias("new"),
        )
    )
    cdf_diff = try_divide("old_so_far", "old_total") - try_divide(
        "new_so_far", "new_total"
    )
    return (
        with_running_sums(amount_counts_df, ["event_type"], "amount", ["old", "new"])
        .groupBy("event_type")
        .agg(
            F.sum("old").alias("old_count"),
            F.sum("new").alias("new_count"),
            F.max(F.abs(cdf_diff)).alias("distance"),
        )
    )
