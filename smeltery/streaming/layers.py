"""Incremental bronze, silver and gold streaming jobs whose cost scales with new rows only."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from smeltery.operators.layers import (
    BRONZE,
    EVENT_TYPE_KEYS,
    LAYER_COMMENTS,
    GOLD,
    SILVER,
    clean,
)
from smeltery.storage import Database
from smeltery.storage.catalog import Layout
from smeltery.streaming.job import Batch, StreamJob
from smeltery.streaming.sinks import append, append_job, append_layout
from smeltery.streaming.summaries import StoredSummary


@dataclass(frozen=True)
class UpperLayers:
    """Derives silver and gold from new bronze rows using a cleaning `rule` and grouping `keys`.

    Keys other than the event type may be added between runs; existing totals get null for them.
    `partition_by` lists the columns that partition each batch in the append tables.
    """

    rule: Callable[[DataFrame], DataFrame] = clean
    keys: Sequence[str] = EVENT_TYPE_KEYS
    partition_by: Sequence[str] = ()

    def layouts(self, bronze: DataFrame) -> dict[str, Layout]:
        silver = self.rule(bronze)
        return {
            SILVER: append_layout(silver, LAYER_COMMENTS[SILVER], self.partition_by),
            GOLD: StoredSummary(self.keys).layout(silver, LAYER_COMMENTS[GOLD]),
        }

    def update(self, database: Database, new_bronze: DataFrame, batch: Batch) -> None:
        """Append the cleaned rows to silver and add them to gold's unrounded sums."""
        new_silver = append(database.table(SILVER), self.rule(new_bronze), batch).rows()
        StoredSummary(self.keys).add(database.table(GOLD), new_silver, batch.tag)


STANDARD_LAYERS = UpperLayers()


def bronze_job(
    events: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a job that appends a stream of raw events to bronze."""
    return append_job(
        "bronze", events, database.table(BRONZE), LAYER_COMMENTS[BRONZE], progress
    )


def medallion_job(
    events: DataFrame,
    database: Database,
    progress: str | None = None,
    upper: UpperLayers = STANDARD_LAYERS,
) -> StreamJob:
    """Build a job that appends raw events to bronze and incrementally updates silver and gold."""

    def write_batch(batch: Batch) -> None:
        upper.update(
            database, append(database.table(BRONZE), batch.rows, batch).rows(), batch
        )

    bronze_layout = append_layout(events, LAYER_COMMENTS[BRONZE], upper.partition_by)
    layouts = {BRONZE: bronze_layout, **upper.layouts(events)}
    return StreamJob(
        "medallion", database, layouts, progress, rows=events, store=write_batch
    )


def summary_job(
    events: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a job that aggregates raw events into gold without storing the events.

    Late rows are never dropped. To aggregate rows that another job appends to a bronze table,
    use `following.follow_job`.
    """
    clean_events = clean(events).select("event_type", "amount")
    summary = StoredSummary()

    def write_batch(batch: Batch) -> None:
        summary.add(database.table(GOLD), batch.rows, batch.tag)

    layouts = {GOLD: summary.layout(clean_events, LAYER_COMMENTS[GOLD])}
    return StreamJob(
        "summary", database, layouts, progress, rows=clean_events, store=write_batch
    )
