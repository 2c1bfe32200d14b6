"""Queries that apply individual operators to the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions import utc
from smeltery.operators import layers
from smeltery.operators.latest import get_latest_deliveries
from smeltery.sources.datasets import FEED, EXTERNAL_EVENTS, EXTERNAL_COLUMN_MAPPING


def entry_events_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map external events to the bronze schema and summarize volume and revenue by event type."""
    bronze_df = layers.to_bronze(
        EXTERNAL_EVENTS.read(spark, data_dir), EXTERNAL_COLUMN_MAPPING
    )
    return layers.summarize(layers.clean(bronze_df))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed events with a positive amount, regardless of event type."""
    return layers.keep_positive_rows(layers.to_bronze(FEED.read(spark, data_dir)))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed events with a non-null event type, regardless of amount."""
    return layers.keep_non_null_rows(layers.to_bronze(FEED.read(spark, data_dir)))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's silver rows, dropping invalid events but keeping duplicates."""
    return layers.clean(layers.to_bronze(FEED.read(spark, data_dir)))


def events_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold from the feed in one scan and one shuffle, without materializing any layer."""
    return layers.summarize(clean_events(spark, data_dir))


def summary_with_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold directly from the feed, including the mean amount per event type."""
    return layers.summarize_with_average(clean_events(spark, data_dir))


def count_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per event type, including invalid rows. Nulls form their own group."""
    return layers.count_by(FEED.read(spark, data_dir))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per UTC arrival day and event type, including invalid rows."""
    keys = [utc.date("arrived_ts").alias("arrival_day"), "event_type"]
    return layers.count_by(FEED.read(spark, data_dir), keys)


def dedup_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest row per event id, with its delivery count."""
    return get_latest_deliveries(FEED.read(spark, data_dir))
