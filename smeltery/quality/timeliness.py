"""Timeliness metrics: event arrival lag and latency from arrival to publication."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from smeltery.functions import utc
from smeltery.operators.quantiles import compute_exact_quantiles, build_histogram
from smeltery.operators.time_joins import with_min_upcoming_value
from smeltery.storage.scratch import materialize

_LAG_QUANTILES = {"median_lag_us": Fraction(1, 2), "p99_lag_us": Fraction(99, 100)}


def filter_successful_runs(runs_df: DataFrame, job_name: str) -> DataFrame:
    """Return the runs of `job_name` that succeeded and have an end time."""
    is_successful = (col("outcome") == "success") & col("finished_ts").isNotNull()
    return runs_df.filter((col("job_name") == job_name) & is_successful)


def lateness_by_day(feed_df: DataFrame) -> DataFrame:
    """Return the exact median, p99 and maximum lag in microseconds per UTC arrival day.

    Rows with a null event time or a negative lag are counted but excluded from the lag statistics.
    """
    group_keys = ["arrival_day"]
    lags_df = feed_df.select(
        utc.date("arrived_ts").alias("arrival_day"),
        utc.micros_between("event_ts", "arrived_ts").alias("lag"),
    )
    histogram_df = materialize(build_histogram(lags_df, group_keys, "lag"))
    has_valid_lag = col("low") >= 0

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    counts_df = histogram_df.groupBy(group_keys).agg(
        count_rows_where(col("low").isNull()).alias("undated_rows"),
        count_rows_where(~has_valid_lag).alias("early_rows"),
        count_rows_where(has_valid_lag).alias("timed_rows"),
        F.max(when(has_valid_lag, col("high"))).alias("max_lag_us"),
    )
    quantiles_df = compute_exact_quantiles(
        lags_df, group_keys, "lag", _LAG_QUANTILES, histogram_df.filter(has_valid_lag)
    )
    return counts_df.join(quantiles_df, group_keys, "left").select(
        *group_keys,
        "undated_rows",
        "early_rows",
        "timed_rows",
        *_LAG_QUANTILES,
        "max_lag_us"
    )


def freshness_by_hour(
    feed_df: DataFrame, runs_df: DataFrame, job_name: str = "hourly"
) -> DataFrame:
    """Return the latency from arrival to publication, in seconds, per UTC arrival hour.

    A row is published by the earliest-finishing successful run started at or after its arrival.
    """
    published_df = with_min_upcoming_value(
        feed_df.select("arrived_ts"),
        "arrived_ts",
        filter_successful_runs(runs_df, job_name),
        "started_ts",
        "finished_ts",
    )
    wait_seconds = utc.micros_between(
        "arrived_ts", "finished_ts"
    ) / utc.duration_micros(utc.SECOND)
    return published_df.groupBy(
        utc.floor_timestamp("arrived_ts", utc.HOUR).alias("hour_start")
    ).agg(
        count("*").alias("row_count"),
        count_if(col("finished_ts").isNull()).alias("unpublished_rows"),
        avg(wait_seconds).alias("mean_wait_s"),
        F.max(wait_seconds).alias("max_wait_s"),
    )
