"""Enforce a retention period on bronze and silver while gold keeps its all-time totals.

Gold is updated incrementally and never recomputed from stored rows, so expiry doesn't affect it.
Bronze and silver are partitioned by day: partitions before the cutoff day are cleared without
writing any rows, and only the cutoff day is rewritten.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from smeltery.functions import utc
from smeltery.operators.layers import BRONZE, GOLD, SILVER
from smeltery.storage import Database, Table
from smeltery.storage.catalog import Layout
from smeltery.storage.partitions import cluster_by_partition, collect_partition_keys
from smeltery.storage.scratch import cached
from smeltery.streaming.job import StreamJob, latest_batch_ids
from smeltery.streaming.layers import UpperLayers, medallion_job
from smeltery.streaming.sinks import BATCH_COLUMN

EXPIRED_EVENTS = "expired_events"
DAY_COLUMN = "retention_day"

_PARTITION_COLUMNS = (DAY_COLUMN, BATCH_COLUMN)
_EXPIRY_TAG_PREFIX = "expiry-"


def expiring_medallion_job(
    events: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a `medallion_job` partitioned by day for `expire`. Events must have `arrived_ts`."""
    events_with_day = events.withColumn(DAY_COLUMN, utc.date(_retention_time()))
    return medallion_job(
        events_with_day, database, progress, UpperLayers(partition_by=[DAY_COLUMN])
    )


def expire(database: Database, retention: timedelta, run_time: datetime) -> None:
    """Delete bronze and silver rows that are more than `retention` older than `run_time`.

    Age is based on `event_ts`, falling back to `arrived_ts`. Batches not yet committed to gold are
    deferred to the next expiry run. If a run is interrupted, any later run completes the work.

    No files are deleted, since readers may still have them open. Afterwards, the tables'
    `superseded_folders` cover every file with an expired row, for the storage layer to clean up.
    """
    bronze = database.table(BRONZE)
    silver = database.table(SILVER)
    if retention < timedelta(0):
        raise ValueError("the retention period can't be negative")
    for table in (bronze, silver):
        if (
            not (layout := table.state().layout())
            or layout.partition_by != _PARTITION_COLUMNS
        ):
            raise ValueError(f"{table.name} isn't laid out for expiry")

    cutoff = run_time.astimezone(UTC) - retention
    last_gold_batch_id = max(
        latest_batch_ids(database.table(GOLD).state().writes).values(), default=-1
    )
    partition_filter = (col(BATCH_COLUMN) <= last_gold_batch_id) & (
        col(DAY_COLUMN) <= cutoff.date()
    )
    is_expired = partition_filter & (_retention_time() < cutoff)
    _delete_expired_rows(
        silver,
        collect_partition_keys(silver.read().filter(is_expired), _PARTITION_COLUMNS),
        cutoff,
    )
    with cached(
        bronze.read()
        .filter(is_expired)
        .groupBy(*_PARTITION_COLUMNS, "event_type")
        .count()
    ) as expired_counts:
        # The bronze write commits the expiry. Until then, a retry reuses the same ID and
        # overwrites its audit log entries.
        expiry_id = _count_completed_expiries(bronze) + 1
        audit_log = database.table(EXPIRED_EVENTS)
        partitions = collect_partition_keys(expired_counts, _PARTITION_COLUMNS)
        entries = expired_counts.groupBy("event_type").agg(
            F.sum("count").alias("expired_rows")
        )
        entries = entries.withColumns(
            {"expired_before": lit(cutoff), "expiry": lit(expiry_id)}
        )
        audit_log.prepare(
            Layout(entries.schema, ("expiry",), "Bronze rows that each expiry removed")
        )
        if partitions:
            audit_log.replace_partitions(entries)
            _delete_expired_rows(
                bronze, partitions, cutoff, f"{_EXPIRY_TAG_PREFIX}{expiry_id}"
            )


def expired_events(database: Database) -> DataFrame:
    """Return bronze's `expired_rows` count per `event_type` and completed `expiry` run."""
    last_expiry_id = _count_completed_expiries(database.table(BRONZE))
    return database.read(EXPIRED_EVENTS).filter(col("expiry") <= last_expiry_id)


def _retention_time() -> Column:
    return coalesce("event_ts", "arrived_ts")


def _count_completed_expiries(bronze: Table) -> int:
    tags = [
        write.tag
        for write in bronze.state().writes
        if write.tag.startswith(_EXPIRY_TAG_PREFIX)
    ]
    return max((int(tag.removeprefix(_EXPIRY_TAG_PREFIX)) for tag in tags), default=0)


def _delete_expired_rows(
    table: Table, partitions: list[tuple], cutoff: datetime, tag: str = ""
) -> None:
    """Delete rows before `cutoff` from `partitions`. Only the cutoff day can have rows to keep."""
    if not partitions:
        return
    unexpired = table.read().filter(
        (col(DAY_COLUMN) == cutoff.date()) & (_retention_time() >= cutoff)
    )
    batch_ids = [
        int(batch_id)
        for day, batch_id in partitions
        if day == cutoff.date().isoformat()
    ]
    retained = cluster_by_partition(
        unexpired.filter(col(BATCH_COLUMN).isin(batch_ids)), BATCH_COLUMN
    )
    table.replace_partitions(retained, clear=partitions, tag=tag)
