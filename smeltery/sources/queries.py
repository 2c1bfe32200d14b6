"""Synthetic events for load testing, matching the row count of a data directory's feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.datasets import FEED
from smeltery.sources.synthetic import generate_synthetic_events

# Used when generated event timestamps must be reproducible across runs.
FIXED_RUN_TIME = datetime(2025, 4, 7, tzinfo=UTC)


def count_feed_rows(spark: SparkSession, data_dir: str) -> int:
    return FEED.read(spark, data_dir).count()


def synthetic_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic bronze rows with new random amounts on each run."""
    return generate_synthetic_events(
        spark, count_feed_rows(spark, data_dir), FIXED_RUN_TIME
    )
