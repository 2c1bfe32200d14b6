"""Incrementally consume a bronze table that another job appends to."""

import json
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from smeltery.storage import Database, Table
from smeltery.streaming.job import Checkpoint, PolledJob, CheckpointMismatchError
from smeltery.streaming.layers import STANDARD_LAYERS, UpperLayers
from smeltery.streaming.sinks import BATCH_COLUMN, SOURCE_COLUMN, append, append_layout

FOLLOWED_BATCHES = "followed_batches"


def follow_job(
    bronze: Table,
    database: Database,
    progress: str | None = None,
    upper_layers: UpperLayers = STANDARD_LAYERS,
) -> PolledJob:
    """Build a job that updates silver and gold with batches appended to `bronze` since it last ran.

    Only committed bronze batches are read, and all pending ones are processed together. The offset
    tracks each source's range of batch ids. If bronze is rebuilt, the job must be reset.
    """
    layout = bronze.state().layout()
    if layout is None or BATCH_COLUMN not in layout.partition_by:
        raise ValueError(f"{bronze.name} isn't a table that a job appends to")

    def get_next_offset(previous_offset: str | None) -> str | None:
        offset = _get_current_offset(bronze)
        if previous_offset and json.loads(previous_offset)["base"] != offset["base"]:
            raise CheckpointMismatchError(
                f"{bronze.name} was rebuilt; reset the job that follows it"
            )
        has_new_data = offset["loads"] != (
            json.loads(previous_offset)["loads"] if previous_offset else {}
        )
        return json.dumps(offset) if has_new_data else None

    def read_batch(previous_offset: str | None, offset: str) -> DataFrame:
        return (
            bronze.read()
            .filter(_is_within_offset(offset) & ~_is_within_offset(previous_offset))
            .drop(BATCH_COLUMN)
        )

    def poll(checkpoint: Checkpoint) -> None:
        for batch in checkpoint.batches(get_next_offset, read_batch):
            upper_layers.update(database, batch.rows, batch)
            append(
                database.table(FOLLOWED_BATCHES), _count_bronze_rows(batch.rows), batch
            )

    events = bronze.read().drop(BATCH_COLUMN)
    row_counts_layout = append_layout(
        _count_bronze_rows(events), "Bronze rows that each batch took"
    )
    layouts = {**upper_layers.layouts(events), FOLLOWED_BATCHES: row_counts_layout}
    return PolledJob("follow", database, layouts, progress, poll=poll)


def _count_bronze_rows(events: DataFrame) -> DataFrame:
    return events.agg(count("*").alias("bronze_rows"))


def _get_current_offset(table: Table) -> dict:
    """Return the table's base write token and the min and max batch id of each source.

    A single-source table uses "" as its source name.
    """
    state, batch_ranges = table.state(), {}
    for partition in state.partitions:
        partition_spec = dict(segment.split("=") for segment in partition.split("/"))
        source = unquote(partition_spec.get(SOURCE_COLUMN, ""))
        batch_id = int(partition_spec[BATCH_COLUMN])
        batch_ids = [batch_id, *batch_ranges.get(source, ())]
        batch_ranges[source] = [min(batch_ids), max(batch_ids)]
    return {"base": state.base and state.base.token, "loads": batch_ranges}


def _is_within_offset(offset: str | None) -> Column:
    """Return a predicate matching bronze rows in the batch ranges covered by `offset`."""
    conditions = [
        col(BATCH_COLUMN).between(*batch_range)
        & (col(SOURCE_COLUMN) == source if source else True)
        for source, batch_range in (
            json.loads(offset)["loads"] if offset else {}
        ).items()
    ]
    return reduce(or_, conditions, lit(False))
