"""Idempotent micro-batch sinks. Each write takes effect once per batch."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from smeltery.storage import Table, Write
from smeltery.storage.catalog import Layout
from smeltery.streaming.job import Batch, StreamJob

BATCH_COLUMN = "batch_id"
# Partition column that separates the batches of different jobs appending to the same table.
SOURCE_COLUMN = "source"


def append_layout(
    df: DataFrame, comment: str, partition_by: Sequence[str] = ()
) -> Layout:
    """Return the layout of an append-only table for `df`, partitioned by `partition_by` and batch id."""
    return Layout(_with_batch_id(df, 0).schema, (*partition_by, BATCH_COLUMN), comment)


def append(table: Table, df: DataFrame, batch: Batch) -> Write:
    """Append rows to a table created with `append_layout`."""
    return table.replace_partitions(_with_batch_id(df, batch.number), tag=batch.tag)


def append_job(
    name: str,
    df: DataFrame,
    table: Table,
    comment: str,
    progress: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Build a job that appends a stream to a table."""

    def process_batch(batch: Batch) -> None:
        append(table, batch.rows, batch)

    layouts = {table.name: append_layout(df, comment, partition_by)}
    return StreamJob(
        name, table.database, layouts, progress, rows=df, store=process_batch
    )


def totals_job(
    name: str,
    totals: DataFrame,
    table: Table,
    comment: str,
    progress: str | None = None,
) -> StreamJob:
    """Build a job that overwrites a table with a fixed-size streaming aggregation after each batch."""

    def process_batch(batch: Batch) -> None:
        # Use a unique tag so the write is never skipped: Spark saves its state only if the rows are read.
        table.replace(batch.rows, tag=f"{batch.tag}-{uuid.uuid4().hex[:8]}")

    layouts = {table.name: Layout(totals.schema, comment=comment)}
    return StreamJob(
        name,
        table.database,
        layouts,
        progress,
        rows=totals,
        store=process_batch,
        output_mode="complete",
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
