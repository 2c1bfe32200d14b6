"""Completeness checks: gap detection and reconciliation across sources and layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit, when

from smeltery.functions import utc
from smeltery.functions.rules import rejection_reason
from smeltery.operators.decoding import decode_records
from smeltery.operators.distribution import repartition_small_scan
from smeltery.operators.gaps import (
    build_bitmaps,
    bitmaps_to_ranges,
    find_missing_ranges,
    find_present_ranges,
)
from smeltery.operators.layers import BRONZE, GOLD, SILVER, keep_non_null_rows
from smeltery.sources.datasets import EVENT_COLUMNS
from smeltery.storage import Database
from smeltery.storage.scratch import materialize

CUTOVER_MISMATCHES = "cutover_mismatches"


def find_missing_id_ranges(events_df: DataFrame) -> DataFrame:
    """Return the ranges of missing IDs between the minimum and maximum event ID."""
    return find_missing_ranges(find_present_ranges(events_df, "id"))


def audit_offsets(records_df: DataFrame) -> DataFrame:
    """Return offset coverage, replayed row counts and gap statistics per topic partition."""
    partition_keys = ["partition_id"]
    bitmaps_df = materialize(build_bitmaps(records_df, "record_offset", partition_keys))
    present_ranges_df = bitmaps_to_ranges(bitmaps_df, partition_keys)
    row_counts_df = bitmaps_df.groupBy(partition_keys).agg(
        F.sum("row_count").alias("count")
    )
    coverage_df = present_ranges_df.groupBy(partition_keys).agg(
        F.min("low").alias("first_offset"),
        F.max("high").alias("last_offset"),
        F.sum(col("high") - col("low") + 1).alias("record_count"),
    )
    gaps_df = (
        find_missing_ranges(present_ranges_df, partition_keys)
        .groupBy(partition_keys)
        .agg(
            count("*").alias("gap_count"),
            F.sum("missing_count").alias("missing_offsets"),
            F.max("missing_count").alias("longest_gap"),
        )
    )
    return (
        coverage_df.join(row_counts_df, partition_keys, "left")
        .withColumn("replayed_rows", col("count") - col("record_count"))
        .drop("count")
        .join(gaps_df, partition_keys, "left")
        .fillna(0, gaps_df.columns[1:])
    )


def compare_sources_by_id(feed_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each ID's first UTC arrival date and whether its feed and topic versions match.

    `status` is `feed_only`, `topic_only`, `same` or `differs`. Version sets are compared with a
    two-stage aggregation, which avoids collecting an ID's versions into an array.
    """
    feed_events_df = feed_df.select(
        *EVENT_COLUMNS, "arrived_ts", lit(True).alias("is_feed")
    )
    topic_events_df = decode_records(
        repartition_small_scan(records_df), "payload"
    ).select(
        *EVENT_COLUMNS,
        col("broker_ts").alias("arrived_ts"),
        lit(False).alias("is_feed")
    )
    versions_df = (
        keep_non_null_rows(feed_events_df.unionByName(topic_events_df), "id")
        .groupBy(*EVENT_COLUMNS)
        .agg(
            bool_or("is_feed").alias("in_feed"),
            bool_or(~col("is_feed")).alias("in_topic"),
            F.min("arrived_ts").alias("arrived_ts"),
        )
    )
    status = (
        when(~bool_or("in_topic"), "feed_only")
        .when(~bool_or("in_feed"), "topic_only")
        .when(bool_and(col("in_feed") & col("in_topic")), "same")
        .otherwise("differs")
    )
    return versions_df.groupBy("id").agg(
        utc.date(F.min("arrived_ts")).alias("first_day"), status.alias("status")
    )


def compare_sources(
    feed_df: DataFrame, records_df: DataFrame, database: Database
) -> DataFrame:
    """Write the IDs that differ between sources and return ID counts by first day and status."""
    comparison_df = materialize(compare_sources_by_id(feed_df, records_df))
    database.table(CUTOVER_MISMATCHES).replace(
        comparison_df.filter(col("status") != "same"),
        comment="Ids on which feed and topic disagree",
    )
    return comparison_df.groupBy("first_day", "status").agg(
        count("*").alias("id_count")
    )


def reconcile_layers(database: Database) -> DataFrame:
    """Count the bronze rows dropped, retained, aggregated and duplicated per event type."""
    reason = rejection_reason()
    bronze_metrics = {
        "bronze_rows": count("*"),
        "dropped_for_amount": count_if(reason != "null_type"),
        "dropped_for_type": count_if(reason == "null_type"),
    }
    silver_metrics = {
        "silver_rows": F.sum("count"),
        "repeated_rows": F.sum(col("count") - 1),
    }
    gold_metrics = {"gold_count": F.sum("event_count")}
    layers = [
        (database.read(BRONZE), bronze_metrics),
        (database.read(SILVER).groupBy(*EVENT_COLUMNS).count(), silver_metrics),
        (database.read(GOLD), gold_metrics),
    ]
    metric_dfs = [
        df.groupBy("event_type").agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        for df, metrics in layers
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    metric_names = [*bronze_metrics, "silver_rows", "gold_count", "repeated_rows"]
    return (
        combined_df.groupBy("event_type")
        .agg(*[F.sum(n).alias(n) for n in metric_names])
        .fillna(0, metric_names)
    )
