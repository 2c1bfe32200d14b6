"""Sessionization of arrivals by event type, used to detect when a producer becomes inactive.

Spark's session windows would send all rows of an event type to one task and emit a session only
after it closes. Instead, rows are pre-aggregated into one partial session per event type and time
bucket, then merged with the stored sessions they may extend.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_from_unix_date, lit

from smeltery.functions import utc
from smeltery.operators.layers import keep_non_null_rows
from smeltery.storage import Database
from smeltery.storage.catalog import Layout
from smeltery.storage.partitions import cluster_by_partition, collect_partition_values
from smeltery.storage.scratch import cached
from smeltery.streaming.job import Batch, StreamJob

ACTIVITY_SPELLS = "activity_spells"
SESSION_GAP = timedelta(minutes=30)


def spells_job(
    feed: DataFrame,
    database: Database,
    progress: str | None = None,
    pause: timedelta = SESSION_GAP,
) -> StreamJob:
    """Build a job that maintains one row per session, including open sessions.

    A gap longer than `pause` ends a session. Sessions are partitioned by end day, so an in-order
    batch rewrites one or two partitions. Out-of-order rows rewrite more but give the same result.
    """
    arrivals = keep_non_null_rows(feed).select("event_type", "arrived_ts")
    min_arrival_ts = F.min("first_arrived_ts")

    def process_batch(batch: Batch) -> None:
        table = database.table(ACTIVITY_SPELLS)
        with cached(_build_partial_sessions(batch.rows, pause)) as new_sessions:
            [first_day] = new_sessions.agg(
                utc.slot(utc.shift_timestamp(min_arrival_ts, -pause), utc.DAY)
            ).first()
            is_merge_candidate = col("end_day") >= date_from_unix_date(lit(first_day))
            existing_sessions = table.read().filter(is_merge_candidate)
            sessions = _merge_adjacent_sessions(
                existing_sessions.drop("end_day").unionByName(new_sessions), pause
            )
            table.replace_partitions(
                cluster_by_partition(sessions, "end_day"),
                clear=collect_partition_values(existing_sessions, "end_day"),
                tag=batch.tag,
            )

    schema = _merge_adjacent_sessions(
        _build_partial_sessions(arrivals, pause), pause
    ).schema
    layouts = {
        ACTIVITY_SPELLS: Layout(
            schema, ("end_day",), "Spells of arrivals by event type"
        )
    }
    return StreamJob(
        "spells", database, layouts, progress, rows=arrivals, store=process_batch
    )


def _build_partial_sessions(arrivals: DataFrame, pause: timedelta) -> DataFrame:
    """Pre-aggregate arrivals by event type and time bucket.

    Buckets are `pause` long, so all rows in a bucket belong to the same session.
    """
    single_row_sessions = arrivals.select(
        "event_type",
        col("arrived_ts").alias("first_arrived_ts"),
        col("arrived_ts").alias("last_arrived_ts"),
        lit(1).alias("row_count"),
        utc.slot("arrived_ts", pause).alias("spell"),
    )
    return _aggregate_sessions(single_row_sessions)


def _merge_adjacent_sessions(sessions: DataFrame, pause: timedelta) -> DataFrame:
    """Merge sessions that are at most `pause` apart.

    The window sorts at most two sessions per event type and time bucket.
    """
    window = Window.partitionBy("event_type").orderBy("first_arrived_ts")
    previous_end_ts = F.max("last_arrived_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_ids = sessions.withColumn(
        "follows_silence",
        col("first_arrived_ts") > utc.shift_timestamp(previous_end_ts, pause),
    ).withColumn("spell", count_if("follows_silence").over(window))
    return _aggregate_sessions(with_session_ids).withColumn(
        "end_day", utc.date("last_arrived_ts")
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy("event_type", "spell")
        .agg(
            F.min("first_arrived_ts").alias("first_arrived_ts"),
            F.max("last_arrived_ts").alias("last_arrived_ts"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("spell")
    )
