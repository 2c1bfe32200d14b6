"""Streaming reconciliation of topic records against feed rows with the same id and a nearby time.

A stream-stream outer join would pair every record of a hot key with every feed row of that key, and
emit an unmatched record only after later data advances the watermark. Instead, each record is
written immediately with its current match count, which is recomputed when nearby feed rows arrive.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, explode, sequence

from smeltery.functions import utc
from smeltery.operators.decoding import decode_records
from smeltery.operators.distribution import apply_with_skew_handling, prefilter_by_keys
from smeltery.operators.layers import keep_non_null_rows
from smeltery.operators.time_joins import count_nearby_points
from smeltery.sources.datasets import EVENT_SCHEMA
from smeltery.storage import Database, Table
from smeltery.storage.catalog import Layout
from smeltery.storage.partitions import (
    cluster_by_partition,
    filter_partitions,
    collect_partition_keys,
    collect_partition_values,
)
from smeltery.storage.scratch import cached
from smeltery.streaming.job import Batch, StreamJob
from smeltery.streaming.sinks import BATCH_COLUMN, append, append_layout
from smeltery.streaming.topic import RECORD_KEY

MATCHES = "topic_feed_matches"
FEED_ARRIVALS = "feed_arrivals"
_RECORD_COLUMNS = [*RECORD_KEY, "id", "seen_ts", "seen_day"]


def matching_job(
    records: DataFrame,
    feed: DataFrame,
    database: Database,
    progress: str | None = None,
    reach: timedelta = utc.HOUR,
) -> StreamJob:
    """Build a job that counts the matching feed rows for each topic record with an id.

    A feed row matches if it has the same id and arrived within `reach` of the record's timestamp.
    One query reads both streams, so they share a checkpoint. Either stream may run ahead.
    """
    topic_events = decode_records(records, "payload", EVENT_SCHEMA[:1]).select(
        *RECORD_KEY, "id", col("broker_ts").alias("seen_ts")
    )
    feed_events = feed.select("id", col("arrived_ts").alias("seen_ts"))
    events = keep_non_null_rows(
        topic_events.unionByName(feed_events, allowMissingColumns=True), "id"
    )
    events = events.withColumn("seen_day", utc.date("seen_ts"))

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows):
            _update_matches(database, batch, reach)

    matches_schema = _count_matches(
        _select_topic_records(events), _select_feed_arrivals(events), reach
    ).schema
    layouts = {
        FEED_ARRIVALS: append_layout(
            _select_feed_arrivals(events), "Ids seen in the feed", ["seen_day"]
        ),
        MATCHES: Layout(
            matches_schema, ("seen_day",), "Feed rows matching each topic record"
        ),
    }
    return StreamJob(
        "matching", database, layouts, progress, rows=events, store=write_batch
    )


def _update_matches(database: Database, batch: Batch, reach: timedelta) -> None:
    """Append the batch's arrivals, recount affected records and overwrite their day partitions."""
    arrivals_table = database.table(FEED_ARRIVALS)
    matches_table = database.table(MATCHES)
    append(
        arrivals_table,
        cluster_by_partition(_select_feed_arrivals(batch.rows), "seen_day"),
        batch,
    )
    # This batch's arrivals are already cached, so read only earlier batches from the table.
    prior_arrivals = (
        arrivals_table.read()
        .filter(col(BATCH_COLUMN) < batch.number)
        .drop(BATCH_COLUMN)
    )
    all_arrivals = prior_arrivals.unionByName(_select_feed_arrivals(batch.rows))
    existing_days = _days_within_tolerance(matches_table, batch.rows, reach)
    existing = filter_partitions(matches_table.read(), "seen_day", existing_days)
    with cached(
        _records_to_match(
            batch.rows, existing.select(_RECORD_COLUMNS), existing_days, reach
        )
    ) as pending:
        if not (
            day_pairs := collect_partition_keys(
                _explode_nearby_days(pending, reach), ["seen_day", "near_day"]
            )
        ):
            return
        record_days, arrival_days = map(set, zip(*day_pairs))
        unchanged = filter_partitions(existing, "seen_day", record_days).join(
            pending, RECORD_KEY, "left_anti"
        )
        nearby_arrivals = filter_partitions(all_arrivals, "seen_day", arrival_days)
        with cached(
            prefilter_by_keys(nearby_arrivals, pending, "id", how="inner")
        ) as candidates:
            match_counts = apply_with_skew_handling(
                partial(_count_matches, reach=reach), "id", pending, candidates
            )
            rows = match_counts.unionByName(unchanged)
            matches_table.replace_partitions(
                cluster_by_partition(rows, "seen_day"), tag=batch.tag
            )


def _records_to_match(
    events: DataFrame, existing: DataFrame, days: list[str], reach: timedelta
) -> DataFrame:
    """Return new records, plus existing ones in `days` with a new nearby arrival for their id."""
    time_bucket = utc.slot("seen_ts", reach)
    records = _select_topic_records(events).distinct()
    if not days:
        return records
    nearby_arrivals = filter_partitions(
        _explode_nearby_days(_select_feed_arrivals(events), reach), "near_day", days
    )
    affected_buckets = nearby_arrivals.withColumn(
        "slot", explode(sequence(time_bucket - 1, time_bucket + 1))
    )
    affected = prefilter_by_keys(
        existing.withColumn("slot", time_bucket), affected_buckets, "id", "slot"
    )
    return records.join(existing, RECORD_KEY, "left_anti").unionByName(
        affected.drop("slot")
    )


def _days_within_tolerance(
    table: Table, events: DataFrame, reach: timedelta
) -> list[str]:
    """Return the table's partition days that are within `reach` of any event."""
    partitions = table.state().partitions
    days = (
        collect_partition_values(_explode_nearby_days(events, reach), "near_day")
        if partitions
        else []
    )
    return [day for day in days if f"seen_day={day}" in partitions]


def _explode_nearby_days(events: DataFrame, reach: timedelta) -> DataFrame:
    """Explode each event into one row per `near_day` within `reach` of its timestamp."""
    first_day, last_day = (
        utc.slot(utc.shift_timestamp("seen_ts", delta), utc.DAY)
        for delta in (-reach, reach)
    )
    exploded = events.withColumn("near_day", explode(sequence(first_day, last_day)))
    return exploded.withColumn(
        "near_day", date_from_unix_date(col("near_day").cast("int"))
    )


def _select_topic_records(events: DataFrame) -> DataFrame:
    return events.filter(col("partition_id").isNotNull()).select(_RECORD_COLUMNS)


def _select_feed_arrivals(events: DataFrame) -> DataFrame:
    return events.filter(col("partition_id").isNull()).drop(*RECORD_KEY)


def _count_matches(
    records: DataFrame, arrivals: DataFrame, reach: timedelta, crowded: bool = True
) -> DataFrame:
    return count_nearby_points(
        records, arrivals, "id", "seen_ts", reach, crowded
    ).select(
        *_RECORD_COLUMNS,
        col("nearby_count").alias("feed_rows"),
        col("nearby_first").alias("first_arrived_ts"),
    )
