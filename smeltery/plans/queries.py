"""Batch jobs over a data directory. Each runs in a scratch database and returns the stored results.

Jobs that simulate a change start from the state of the layers at `cutoff`.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit

from smeltery.operators.layers import (
    BRONZE,
    GOLD,
    LAYERS,
    SILVER,
    count_by,
    summarize_with_average,
    to_bronze,
)
from smeltery.plans.compaction import compact_landed_files, summarize_daily_layout
from smeltery.plans.daily_summary import DAILY_SUMMARY, merge_load
from smeltery.plans.flow import InvalidFlowError, TableReader, View, dry_run
from smeltery.plans.inspection import (
    count_events_by_layer,
    get_layer_sizes,
    build_progress_report,
    union_all,
)
from smeltery.plans.markers import refresh_if_marker_present
from smeltery.plans.medallion import (
    run_daily_rebuild,
    events_summary,
    medallion_flow,
    run_synthetic_rebuild,
)
from smeltery.plans.refresh import refresh, run_flow
from smeltery.plans.snapshots import refresh_snapshot
from smeltery.sources.datasets import (
    FEED,
    LANDED_FILES,
    EXTERNAL_EVENTS,
    EXTERNAL_COLUMN_MAPPING,
    REVISIONS,
)
from smeltery.sources.landing import is_loadable
from smeltery.sources.queries import FIXED_RUN_TIME, count_feed_rows
from smeltery.sources.replay import DEFAULT_CUTOFF, filter_by_arrival
from smeltery.storage import Database, Table
from smeltery.storage.scratch import create_scratch_database

_READER_PAUSE_SECONDS = 0.5


def build_scratch_layers(source_df: DataFrame) -> Database:
    """Build bronze, silver and gold from `source_df` in a new scratch database and return it."""
    database = create_scratch_database(source_df.sparkSession)
    return run_daily_rebuild(source_df, database.name, database.root.uri)


def medallion_daily_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the feed and return the gold table."""
    return build_scratch_layers(FEED.read(spark, data_dir)).read(GOLD)


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on events from an external system and return the gold table."""
    return build_scratch_layers(
        to_bronze(EXTERNAL_EVENTS.read(spark, data_dir), EXTERNAL_COLUMN_MAPPING)
    ).read(GOLD)


def synthetic_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on synthetic events and join bronze statistics to gold by event type."""
    database = create_scratch_database(spark)
    row_count = count_feed_rows(spark, data_dir)
    run_synthetic_rebuild(
        spark, row_count, FIXED_RUN_TIME, database.name, database.root.uri
    )
    bronze_stats_df = (
        database.read(BRONZE)
        .groupBy("event_type")
        .agg(
            count("*").alias("bronze_count"),
            F.min("event_ts").alias("oldest_ts"),
            F.max("event_ts").alias("newest_ts"),
        )
    )
    return bronze_stats_df.join(database.read(GOLD), "event_type")


def declared_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job and return each view's counts by event type and its table comment."""
    database = create_scratch_database(spark)
    flow = medallion_flow(FEED.read(spark, data_dir))
    run_flow(spark, flow, "run", database.name, database.root.uri)
    return count_events_by_layer(database)


def refresh_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one refresh and return each table's status, rows read, rows written and duration."""
    flow = medallion_flow(FEED.read(spark, data_dir))
    return build_progress_report(
        spark, refresh(flow, create_scratch_database(spark), count_rows=True)
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table by its unqualified name while the session uses another database."""
    database = create_scratch_database(spark)
    refresh(medallion_flow(FEED.read(spark, data_dir)), database, only=[BRONZE])
    return database.read(BRONZE)


def overwrite_table(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Write the pre-cutoff feed, overwrite its data and schema with all events, and read it."""
    feed_df = FEED.read(spark, data_dir)
    table = create_scratch_database(spark).table(BRONZE)
    table.replace(filter_by_arrival(feed_df, end=cutoff))
    table.replace(to_bronze(feed_df))
    return table.read()


def materialized_view(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return gold and its comment, unchanged after refreshing its inputs from the full feed."""
    feed_df = FEED.read(spark, data_dir)
    database = build_scratch_layers(filter_by_arrival(feed_df, end=cutoff))
    refresh(medallion_flow(feed_df), database, only=[BRONZE, SILVER])
    return database.read(GOLD).withColumn(
        "view_comment", lit(database.table(GOLD).comment())
    )


def selective_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return layer sizes after each of three partial refreshes; gold is stale until the last."""
    feed_df = FEED.read(spark, data_dir)
    database = build_scratch_layers(filter_by_arrival(feed_df, end=cutoff))
    size_dfs = []
    for step, table_names in enumerate([(BRONZE, GOLD), (SILVER,), (GOLD,)], 1):
        refresh(medallion_flow(feed_df), database, only=table_names)
        size_dfs.append(get_layer_sizes(database).select(lit(step).alias("step"), "*"))
    return union_all(size_dfs)


def summary_add_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `avg_amount` to the gold definition, run a regular refresh and return the gold table."""
    feed_df = FEED.read(spark, data_dir)
    database = build_scratch_layers(feed_df)
    view_with_average = replace(
        events_summary, define=lambda read: summarize_with_average(read(SILVER))
    )
    refresh(medallion_flow(feed_df).with_view(view_with_average), database)
    return database.read(GOLD)


def validated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's inputs and columns from a dry run, and its row count after a refresh."""
    database = create_scratch_database(spark)
    flow = medallion_flow(FEED.read(spark, data_dir))
    steps = dry_run(flow, database)
    refresh(flow, database)
    return union_all(
        database.read(step.view.name).agg(
            lit(step.view.name).alias("table_name"),
            lit(", ".join(step.inputs)).alias("input_names"),
            lit(", ".join(step.schema.names)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for step in steps
    )


def validate_then_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Exercise validation with two invalid flows and a valid one, returning gold after each."""

    def from_missing_table(read: TableReader) -> DataFrame:
        return count_by(read("absent_upstream"))

    def from_missing_column(read: TableReader) -> DataFrame:
        return read(SILVER).groupBy("event_type").agg(F.sum("absent_amount"))

    feed_df = FEED.read(spark, data_dir)
    database = build_scratch_layers(filter_by_arrival(feed_df, end=cutoff))
    flow = medallion_flow(feed_df)
    flows_by_attempt = {
        "missing_table": flow.with_view(View("upstream_counts", from_missing_table)),
        "missing_column": flow.with_view(
            replace(events_summary, define=from_missing_column)
        ),
        "valid": flow,
    }
    result_dfs = []
    for attempt, candidate_flow in flows_by_attempt.items():
        try:
            run_flow(spark, candidate_flow, "run", database.name, database.root.uri)
            outcome, unresolved = "refreshed", None
        except InvalidFlowError as error:
            outcome, unresolved = "rejected", error.unresolved
        result_dfs.append(
            database.read(GOLD).select(
                lit(attempt).alias("attempt"),
                "event_type",
                lit(outcome).alias("outcome"),
                lit(unresolved).cast("string").alias("unresolved"),
                "event_count",
                "total_amount",
            )
        )
    return union_all(result_dfs)


def marker_triggered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-triggered job once on a copy of the object store.

    Returns each file's outcome and the number of events summarized in gold.
    """
    files_df = LANDED_FILES.read(spark, data_dir)
    database = create_scratch_database(spark)
    landing_table = _copy_to_landing_table(files_df, database)
    summarized_count = None
    if refresh_if_marker_present(
        landing_table, medallion_flow(FEED.read(spark, data_dir)), database
    ):
        summarized_count = get_layer_sizes(database, [GOLD]).first().covered_events
    remaining_df = landing_table.read().select("object_key", lit(True).alias("remains"))
    return files_df.join(remaining_df, "object_key", "left").select(
        "object_key",
        is_loadable().alias("is_marker"),
        col("remains").isNull().alias("removed"),
        lit(summarized_count).cast("long").alias("summarized_events"),
    )


def overlapping_refreshes(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Run the hourly, validated and file-triggered jobs concurrently while polling their database.

    Returns each layer's final size and `incomplete_reads`, the number of reads that matched
    neither the initial nor the final size.
    """
    feed_df = FEED.read(spark, data_dir)
    database = build_scratch_layers(filter_by_arrival(feed_df, end=cutoff))
    initial_sizes, observed_sizes = get_layer_sizes(database).collect(), []
    flow = medallion_flow(feed_df)
    landing_table = _copy_to_landing_table(LANDED_FILES.read(spark, data_dir), database)

    def run_hourly_job() -> None:
        run_flow(spark, flow, "run", database.name, database.root.uri)

    def run_validated_job() -> None:
        for command in ("dry-run", "run"):
            run_flow(spark, flow, command, database.name, database.root.uri)

    def run_file_triggered_job() -> None:
        refresh_if_marker_present(landing_table, flow, database)

    with ThreadPoolExecutor() as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(wrap_target(job))
            for job in (run_hourly_job, run_validated_job, run_file_triggered_job)
        ]
        while wait(futures, _READER_PAUSE_SECONDS).not_done:
            observed_sizes += get_layer_sizes(database).collect()
    for future in futures:
        future.result()
    final_sizes_df = get_layer_sizes(database)
    valid_sizes = initial_sizes + final_sizes_df.collect()
    incomplete_reads = Counter(
        size.table_name for size in observed_sizes if size not in valid_sizes
    )
    count_map = create_map(
        *[lit(item) for name in LAYERS for item in (name, incomplete_reads[name])]
    )
    return final_sizes_df.withColumn(
        "incomplete_reads", count_map[col("table_name")].cast("long")
    )


def daily_summary_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the daily summary after two loads; `rewritten` flags days updated by the second."""
    feed_df = FEED.read(spark, data_dir)
    database = create_scratch_database(spark)
    merge_load(filter_by_arrival(feed_df, end=cutoff), "history", database)
    merge_load(filter_by_arrival(feed_df, start=cutoff), "newest", database)
    is_rewritten = (col("last_load") == "newest").alias("rewritten")
    return database.read(DAILY_SUMMARY).select(
        "event_day", "event_type", "event_count", "total_amount", is_rewritten
    )


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into bronze and return row and file counts per event day."""
    database = create_scratch_database(spark)
    compact_landed_files(LANDED_FILES.read(spark, data_dir), database)
    return summarize_daily_layout(database.read(BRONZE))


def refresh_change_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return silver rows added, removed or changed by revisions arriving at or after `cutoff`."""
    revisions_df = REVISIONS.read(spark, data_dir)
    database = create_scratch_database(spark)
    refresh_snapshot(filter_by_arrival(revisions_df, end=cutoff), database)
    return refresh_snapshot(revisions_df, database)


def _copy_to_landing_table(files_df: DataFrame, database: Database) -> Table:
    landing_table = database.table("object_store")
    landing_table.replace(files_df.select("object_key", "landed_ts"))
    return landing_table
