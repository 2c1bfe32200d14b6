"""Deduplicate redelivered events into a silver table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.functions import utc
from smeltery.operators.distribution import prefilter_by_keys, null_safe_anti_join
from smeltery.operators.layers import SILVER, clean, to_bronze
from smeltery.sources.datasets import EVENT_COLUMNS
from smeltery.storage import Database
from smeltery.storage.partitions import cluster_by_partition, read_affected_time_ranges
from smeltery.storage.scratch import cached
from smeltery.streaming.job import Batch, StreamJob
from smeltery.streaming.sinks import append, append_layout


def deduplication_job(
    feed: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a job that appends cleaned events to silver, dropping exact duplicates.

    Rows with a null id can't be identified and are always kept. Duplicates may arrive arbitrarily
    late, so batches are checked against silver itself rather than an unbounded state store. A
    duplicate has the same event time as its original, so only the batch's time range is read from
    each daily partition, and existing rows are prefiltered by id and event time before comparison.
    """
    events = clean(to_bronze(feed)).withColumn("event_day", utc.date("event_ts"))
    has_id = col("id").isNotNull()

    def write_batch(batch: Batch) -> None:
        silver = database.table(SILVER)
        with cached(batch.rows) as batch_df:
            new_df = batch_df.filter(has_id).distinct()
            if not silver.is_new():
                existing_df = read_affected_time_ranges(
                    silver, batch_df.filter(has_id), "event_day", "event_ts"
                )
                candidates_df = prefilter_by_keys(
                    existing_df, batch_df.filter(has_id), "id", "event_ts"
                )
                new_df = null_safe_anti_join(new_df, candidates_df, EVENT_COLUMNS)
            append(
                silver,
                cluster_by_partition(
                    new_df.unionByName(batch_df.filter(~has_id)), "event_day"
                ),
                batch,
            )

    layouts = {SILVER: append_layout(events, "Clean events, each once", ["event_day"])}
    return StreamJob(
        "deduplication", database, layouts, progress, rows=events, store=write_batch
    )
