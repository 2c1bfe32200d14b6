"""Synthetic events for testing a cluster end to end before a real source is connected."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.functions.synthetic import (
    backdated_timestamp,
    round_robin_label,
    random_amount,
)
from smeltery.storage.cluster import core_count

DEFAULT_ROW_COUNT = 10_000
ROWS_PER_TASK = 10_000_000


def id_range(spark: SparkSession, row_count: int = DEFAULT_ROW_COUNT) -> DataFrame:
    """Return the ids in [0, `row_count`), split into partitions of bounded size."""
    if row_count < 0:
        raise ValueError(f"the row count can't be negative, got {row_count}")
    num_partitions = max(core_count(spark), row_count // ROWS_PER_TASK)
    return spark.range(0, row_count, numPartitions=num_partitions)


def generate_synthetic_events(
    spark: SparkSession,
    row_count: int = DEFAULT_ROW_COUNT,
    run_time: datetime | None = None,
    deterministic: bool = False,
) -> DataFrame:
    """Generate events with round-robin funnel event types and random amounts.

    Each event is one second older than the previous one.
    """
    event_id = col("id")
    return id_range(spark, row_count).select(
        event_id,
        round_robin_label(event_id).alias("event_type"),
        random_amount(event_id, deterministic=deterministic).alias("amount"),
        backdated_timestamp(event_id, run_time).alias("event_ts"),
    )
