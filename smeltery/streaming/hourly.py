"""Streaming hourly gold aggregates by event time, with a side table for out-of-tolerance events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_seconds

from smeltery.functions import utc
from smeltery.operators.layers import clean
from smeltery.storage import Database
from smeltery.streaming.job import Batch, StreamJob
from smeltery.streaming.sinks import append_job
from smeltery.streaming.summaries import StoredSummary

HOURLY_SUMMARY = "hourly_events_summary"
LATE_EVENTS = "late_events"
LATENESS_TOLERANCE = timedelta(hours=2)


def is_on_time(tolerance: timedelta = LATENESS_TOLERANCE) -> Column:
    """Return whether the event time is within `tolerance` of the arrival time; never null."""
    abs_delay_micros = F.abs(utc.micros_between("event_ts", "arrived_ts"))
    return coalesce(abs_delay_micros <= utc.duration_micros(tolerance), lit(False))


def hourly_summary_job(
    feed: DataFrame,
    database: Database,
    progress: str | None = None,
    tolerance: timedelta = LATENESS_TOLERANCE,
) -> StreamJob:
    """Build a job that counts and sums clean, on-time events by UTC hour and event type.

    Each batch is merged into the stored aggregates, so open windows are visible too. There is no
    watermark: rows may arrive out of order, and a far-future timestamp can't make other rows late.
    """
    hour = utc.floor_timestamp("event_ts", utc.HOUR).alias("hour_start")
    on_time_events = (
        clean(feed).filter(is_on_time(tolerance)).select(hour, "event_type", "amount")
    )
    summary = StoredSummary(
        ["hour_start", "event_type"], position=unix_seconds("hour_start")
    )

    def write_batch(batch: Batch) -> None:
        summary.add(database.table(HOURLY_SUMMARY), batch.rows, batch.tag)

    layouts = {
        HOURLY_SUMMARY: summary.layout(
            on_time_events, "Revenue and volume by hour and event type"
        )
    }
    return StreamJob(
        "hourly_summary",
        database,
        layouts,
        progress,
        rows=on_time_events,
        store=write_batch,
    )


def late_events_job(
    feed: DataFrame,
    database: Database,
    progress: str | None = None,
    tolerance: timedelta = LATENESS_TOLERANCE,
) -> StreamJob:
    """Build a job that stores the clean events excluded by `hourly_summary_job`.

    These events are late, early or missing a timestamp.
    """
    late_events = clean(feed).filter(~is_on_time(tolerance))
    table = database.table(LATE_EVENTS)
    return append_job(
        "late_events",
        late_events,
        table,
        "Clean events left out of hourly gold",
        progress,
    )
