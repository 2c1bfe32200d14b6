"""Report queries over the datasets in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.reports import amounts, distinct_ids, revenue, traffic
from smeltery.reports.history import build_summary_history
from smeltery.reports.outliers import trim_outliers
from smeltery.reports.tiers import fit_tiers
from smeltery.sources.datasets import FEED, REVISIONS
from smeltery.sources.replay import DEFAULT_CUTOFF
from smeltery.storage.scratch import create_scratch_database


def summary_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the gold summary by hour and event type, day and type, day, type, and overall."""
    return revenue.build_time_rollup(FEED.read(spark, data_dir))


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, clicks, purchases, conversion rates and purchase revenue."""
    return revenue.funnel_by_day(FEED.read(spark, data_dir))


def top_types_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten event types by revenue, with their share of the daily total."""
    return revenue.top_labels_by_revenue(FEED.read(spark, data_dir))


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, trailing seven-day and cumulative revenue per event type."""
    return revenue.compute_running_revenue(FEED.read(spark, data_dir))


def summary_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the end-of-day history of the gold summary, which table overwrites discard."""
    return build_summary_history(REVISIONS.read(spark, data_dir))


def amount_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure the drift in each event type's amount distribution before and after `cutoff`."""
    return amounts.compute_distribution_drift(FEED.read(spark, data_dir), cutoff)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile amount per event type."""
    return amounts.compute_amount_quantiles(FEED.read(spark, data_dir))


def amount_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each event type's amounts after removing outliers."""
    return trim_outliers(FEED.read(spark, data_dir))


def amount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster amounts into five tiers for bucketing revenue reports."""
    return fit_tiers(FEED.read(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly row counts, flagging those far above or below their baseline."""
    return traffic.detect_volume_anomalies(FEED.read(spark, data_dir))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly volume for the week from `cutoff`, for cluster sizing."""
    return traffic.forecast_volume(FEED.read(spark, data_dir), cutoff)


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct events, with row counts to reveal redelivery."""
    database = create_scratch_database(spark)
    distinct_ids.store_daily_sketches(FEED.read(spark, data_dir), database)
    return distinct_ids.distinct_ids_by_day(database)
