"""Anomaly detection and forecasting for the number of rows arriving per UTC hour.

The feed is aggregated by hour first, so every later step works on one row per hour and series.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from smeltery.functions import utc
from smeltery.functions.synthetic import FUNNEL_LABELS
from smeltery.storage.scratch import materialize

SERIES = (*FUNNEL_LABELS, "rest")
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def detect_volume_anomalies(feed_df: DataFrame) -> DataFrame:
    """Compare each hour from the first arrival to the last, including empty hours, to a baseline.

    The baseline is the median row count for the same hour of the week. An hour is `high` above
    twice the baseline, `low` below half of it, and otherwise `normal`.
    """
    counts_df = _hourly_counts(feed_df)
    hours_df = _explode_hours(
        counts_df.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    )
    return _with_anomaly_verdict(_fill_missing_counts(hours_df, counts_df)).select(
        _hour_start(), "row_count", "usual_count", "verdict"
    )


def forecast_volume(
    feed_df: DataFrame, cutoff: datetime, horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return forecast and actual hourly row counts per series, starting at `cutoff`.

    There is one series per funnel event type and one for all other types. Training uses only
    complete hours before `cutoff`, excludes weeks with no rows, and replaces spikes and outages
    with the baseline. The model is a linear trend with hour-of-day and day-of-week seasonal factors.
    """
    event_type = col("event_type")
    cutoff_hour = utc.slot(lit(cutoff), utc.HOUR)
    series = (
        when(event_type.isin(*FUNNEL_LABELS), event_type)
        .otherwise(SERIES[-1])
        .alias("series")
    )
    counts_df = _hourly_counts(feed_df, series)
    bounds_df = counts_df.agg(
        least(F.min("hour"), cutoff_hour).alias("first"),
        (cutoff_hour + horizon_hours - 1).alias("last"),
    )
    timeline_df = _fill_missing_counts(
        _explode_hours(bounds_df).withColumn("series", explode(lit(list(SERIES)))),
        counts_df,
    )

    is_before_cutoff = col("hour") < cutoff_hour
    week_window = Window.partitionBy(
        floor((col("hour") - cutoff_hour) / HOURS_PER_WEEK)
    )
    row_count = col("row_count")
    training_count = when(
        is_before_cutoff & (F.sum(row_count).over(week_window) > 0), row_count
    )
    history_df = timeline_df.withColumns(
        {"actual_count": row_count, "row_count": training_count}
    )
    cleaned_count = when(col("verdict") == "normal", row_count).otherwise(
        col("usual_count")
    )
    return (
        _with_prediction(
            _with_anomaly_verdict(history_df, "series").withColumn(
                "load", cleaned_count
            )
        )
        .filter(~is_before_cutoff)
        .select("series", _hour_start(), "actual_count", "predicted_count")
    )


def _with_prediction(timeline_df: DataFrame) -> DataFrame:
    """Add `predicted_count` by fitting each series' `load`, which is null in the forecast hours."""
    hour = col("hour")
    load = col("load")
    fitted = col("predicted_count")
    series_window = Window.partitionBy("series")
    # Week-over-week differencing keeps seasonality out of the slope estimate.
    weekly_change = load - lag(load, HOURS_PER_WEEK).over(series_window.orderBy(hour))
    slope = coalesce(
        avg("weekly_change").over(series_window) / HOURS_PER_WEEK, lit(0.0)
    )
    mean_hour = avg(when(load.isNotNull(), hour)).over(series_window)
    trend = greatest(
        avg(load).over(series_window) + slope * (hour - mean_hour), lit(0.0)
    )
    timeline_df = timeline_df.withColumn("weekly_change", weekly_change)
    timeline_df = timeline_df.withColumn("predicted_count", trend)

    weekday = floor(pmod(hour, HOURS_PER_WEEK) / HOURS_PER_DAY)
    for season_key in (pmod(hour, HOURS_PER_DAY), weekday):
        season_window = Window.partitionBy("series", season_key)
        fitted_total = F.sum(when(load.isNotNull(), fitted)).over(season_window)
        seasonal_factor = coalesce(
            try_divide(F.sum(load).over(season_window), fitted_total), lit(1.0)
        )
        timeline_df = timeline_df.withColumn(
            "predicted_count", fitted * seasonal_factor
        )
    return timeline_df


def _with_anomaly_verdict(timeline_df: DataFrame, *keys: str) -> DataFrame:
    hour_of_week_window = Window.partitionBy(*keys, pmod("hour", HOURS_PER_WEEK))
    row_count = col("row_count")
    baseline = col("usual_count")
    verdict = (
        when(row_count > baseline * 2, "high")
        .when(row_count < baseline / 2, "low")
        .otherwise("normal")
    )
    baseline_df = timeline_df.withColumn(
        "usual_count", median(row_count).over(hour_of_week_window)
    )
    return baseline_df.withColumn("verdict", verdict)


def _explode_hours(bounds_df: DataFrame) -> DataFrame:
    return bounds_df.select(explode(sequence("first", "last")).alias("hour"))


def _fill_missing_counts(spine_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    return spine_df.join(counts_df, spine_df.columns, "left").fillna(0, "row_count")


def _hourly_counts(feed_df: DataFrame, *keys: Column) -> DataFrame:
    """Count rows per hour. Materialized because it supplies both the hour range and the counts."""
    hour = utc.slot("arrived_ts", utc.HOUR).alias("hour")
    return materialize(feed_df.groupBy(*keys, hour).agg(count("*").alias("row_count")))


def _hour_start() -> Column:
    return utc.time_bucket_start(col("hour"), utc.HOUR).alias("hour_start")
