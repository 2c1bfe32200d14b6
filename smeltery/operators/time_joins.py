"""Temporal joins that avoid a Cartesian product of rows and candidate matches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    inline,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from smeltery.functions import utc
from smeltery.storage.scratch import materialize_lookup

_ONE_MICROSECOND = timedelta(microseconds=1)


def with_min_upcoming_value(
    df: DataFrame,
    time_col: str,
    schedule_df: DataFrame,
    schedule_time_col: str,
    value_col: str,
) -> DataFrame:
    """Add the minimum `value_col` among the schedule entries at or after each row's `time_col`.

    The value is null if there is no such entry. The schedule (for example, a job's runs) is
    converted to intervals, each with a precomputed minimum. Intervals never cross an hour boundary,
    so each row finds its single matching interval with an equi-join on the hour.
    """
    df = df.withColumn("_hour", utc.slot(time_col, utc.HOUR))
    entries_df = schedule_df.select(
        utc.slot(schedule_time_col, utc.HOUR).alias("_hour"),
        col(schedule_time_col).alias("_until"),
        value_col,
    )
    desc_window = Window.partitionBy("_hour").orderBy(desc("_until"))
    intervals_df = materialize_lookup(
        entries_df.unionByName(
            _build_hour_end_entries(entries_df, df, value_col)
        ).select(
            col("_hour").alias("_interval_hour"),
            lead("_until").over(desc_window).alias("_after"),
            "_until",
            F.min(value_col).over(desc_window).alias(value_col),
        )
    )
    join_condition = (
        (col("_hour") == col("_interval_hour"))
        & (col("_after").isNull() | (col(time_col) > col("_after")))
        & (col(time_col) <= col("_until"))
    )
    return df.join(intervals_df, join_condition, "left").drop(
        "_hour", "_interval_hour", "_after", "_until"
    )


def _build_hour_end_entries(
    entries_df: DataFrame, df: DataFrame, value_col: str
) -> DataFrame:
    """Build a sentinel entry at the end of each hour in use, with the minimum of later hours."""
    hours_df = entries_df.unionByName(df.select("_hour"), allowMissingColumns=True)
    # One row per hour, so this unpartitioned window grows with the time range, not the data volume.
    later_hours_window = Window.orderBy(desc("_hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hour_end = utc.shift_timestamp(
        utc.time_bucket_start(col("_hour") + 1, utc.HOUR), -_ONE_MICROSECOND
    )
    return (
        hours_df.groupBy("_hour")
        .agg(F.min(value_col).alias(value_col))
        .select(
            "_hour",
            hour_end.alias("_until"),
            F.min(value_col).over(later_hours_window).alias(value_col),
        )
    )


def count_nearby_points(
    probes_df: DataFrame,
    points_df: DataFrame,
    key: str,
    time_col: str,
    reach: timedelta,
    crowded: bool = True,
) -> DataFrame:
    """For each probe row, count the points with the same key within `reach` of its timestamp.

    Adds `nearby_count` (0 if no points match) and `nearby_first`, the earliest matching timestamp.
    Probes must be distinct, with non-null keys and timestamps. `reach` applies in both directions
    and must be a whole number of minutes.

    Probes are never joined to individual points. Each probe's range is split into whole minutes,
    computed from the key's per-minute totals, and a partial minute at each end, computed from that
    minute's points. A key's rows therefore only need to share a task if they share a minute.

    Set `crowded` to false when there are no hot keys. All rows of a key then go to one task, and
    each input is read and shuffled only once.
    """
    reach_minutes, remainder = divmod(reach, utc.MINUTE)
    if remainder or reach_minutes < 1:
        raise ValueError(f"the reach must be one or more whole minutes, got {reach}")
    if not crowded:
        return _count_nearby_per_key(probes_df, points_df, key, time_col, reach)
    minute_bucket = utc.slot(time_col, utc.MINUTE).alias("_minute")
    probes_df = probes_df.select("*", minute_bucket)
    points_df = points_df.groupBy(key, minute_bucket, col(time_col).alias("first")).agg(
        count("*").alias("weight")
    )
    partial_minutes_df = _aggregate_partial_minutes(
        probes_df, points_df, key, time_col, reach
    )
    whole_minutes_df = _aggregate_whole_minutes(
        probes_df, points_df, key, reach_minutes - 1
    )
    return (
        partial_minutes_df.join(whole_minutes_df, [key, "_minute"])
        .withColumn("nearby_count", col("_ends.weight") + col("_middle.weight"))
        .withColumn("nearby_first", least("_ends.first", "_middle.first"))
        .drop("_minute", "_ends", "_middle")
    )


def _count_nearby_per_key(
    probes_df: DataFrame,
    points_df: DataFrame,
    key: str,
    time_col: str,
    reach: timedelta,
) -> DataFrame:
    """Count nearby points as those at or after the range start, minus those after the range end.

    Both counts are running totals in descending time order, because Spark would recompute a
    sliding window frame for every row.
    """
    time_micros = unix_micros(time_col).alias("_at")
    reach_micros = utc.duration_micros(reach)
    timeline_df = probes_df.select("*", time_micros).unionByName(
        points_df.select(key, time_micros, col(time_col).alias("_point")),
        allowMissingColumns=True,
    )
    desc_window = Window.partitionBy(key).orderBy(desc("_at"))
    from_start_window = desc_window.rangeBetween(
        Window.unboundedPreceding, reach_micros
    )
    after_end_window = desc_window.rangeBetween(
        Window.unboundedPreceding, -reach_micros - 1
    )
    nearby_count = count("_point").over(from_start_window) - count("_point").over(
        after_end_window
    )
    nearby_first = when(nearby_count > 0, F.min("_point").over(from_start_window))
    return (
        timeline_df.filter(col(key).isNotNull() & col("_at").isNotNull())
        .withColumns({"nearby_count": nearby_count, "nearby_first": nearby_first})
        .filter(col("_point").isNull())
        .drop("_at", "_point")
    )


def _aggregate_partial_minutes(
    probes_df: DataFrame,
    points_df: DataFrame,
    key: str,
    time_col: str,
    reach: timedelta,
) -> DataFrame:
    """Add `_ends` to each probe, aggregating the points in its range's two partial minutes."""
    range_bounds = array(
        struct(
            utc.shift_timestamp(time_col, -reach).alias("at"),
            lit(True).alias("is_start"),
        ),
        struct(
            utc.shift_timestamp(time_col, reach).alias("at"),
            lit(False).alias("is_start"),
        ),
    )
    timeline_df = probes_df.select(
        key, struct("*").alias("probe"), inline(range_bounds)
    ).unionByName(points_df.withColumn("at", col("first")), allowMissingColumns=True)
    minute_window = Window.partitionBy(key, "minute")
    suffix_totals = _aggregate_points(minute_window.orderBy(desc("at")))
    prefix_totals = _aggregate_points(minute_window.orderBy("at"))
    return (
        timeline_df.withColumn("minute", utc.slot("at", utc.MINUTE))
        .withColumn(
            "totals", when(col("is_start"), suffix_totals).otherwise(prefix_totals)
        )
        .filter(col("is_start").isNotNull())
        .select("probe", "totals.*")
        .groupBy("probe")
        .agg(_aggregate_points().alias("_ends"))
        .select("probe.*", "_ends")
    )


def _aggregate_whole_minutes(
    probes_df: DataFrame, points_df: DataFrame, key: str, radius_minutes: int
) -> DataFrame:
    """Aggregate points within `radius_minutes` of each probed key and `_minute` into `_middle`."""
    timeline_df = probes_df.select(
        key, "_minute", lit(True).alias("probed")
    ).unionByName(points_df, allowMissingColumns=True)
    sliding_window = (
        Window.partitionBy(key)
        .orderBy("_minute")
        .rangeBetween(-radius_minutes, radius_minutes)
    )
    return (
        timeline_df.groupBy(key, "_minute")
        .agg(bool_or("probed").alias("probed"), _aggregate_points().alias("totals"))
        .select(key, "_minute", "probed", "totals.*")
        .withColumn("_middle", _aggregate_points(sliding_window))
        .filter("probed")
        .select(key, "_minute", "_middle")
    )


def _aggregate_points(window: WindowSpec | None = None) -> Column:
    """Return a struct of the total `weight` and earliest `first` over a group or `window`."""
    total_weight = F.sum("weight")
    earliest_time = F.min("first")
    if window is not None:
        total_weight = total_weight.over(window)
        earliest_time = earliest_time.over(window)
    return struct(
        coalesce(total_weight, lit(0)).alias("weight"), earliest_time.alias("first")
    )
