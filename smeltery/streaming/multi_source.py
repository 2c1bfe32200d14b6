"""Ingest the loader feed, the topic and the landing folder into a single bronze table.

Each source is a separate job with its own checkpoint and table partitions, so it can run, fail
and resume independently.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from smeltery.operators.decoding import decode_records
from smeltery.operators.layers import BRONZE, LAYER_COMMENTS
from smeltery.sources.datasets import EVENT_COLUMNS
from smeltery.sources.landing import Landing
from smeltery.storage import Database
from smeltery.streaming.files import lines_job
from smeltery.streaming.job import Batch, Job, StreamJob
from smeltery.streaming.sinks import SOURCE_COLUMN, append, append_job, append_layout
from smeltery.streaming.topic import RecordLog, decode_payloads

SOURCES = ("feed", "topic", "file")
LOADED_RECORDS = "loaded_topic_records"


def feed_source_job(
    feed: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a job that appends every row of the loader feed to bronze with source `feed`."""
    return _source_job(
        "feed", _tag_with_source(feed, "feed", "arrived_ts"), database, progress
    )


def file_source_job(
    landing: Landing, database: Database, progress: str | None = None
) -> Job:
    """Build a job that appends every line of each landed file to bronze with source `file`."""
    return lines_job(
        landing,
        lambda lines: _tag_with_source(
            decode_records(lines, "line"), "file", "landed_ts"
        ),
        lambda events: _source_job("file", events, database, progress),
    )


def topic_source_job(
    records: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a job that appends deduplicated topic records to bronze with source `topic`."""
    record_log = RecordLog(database.table(LOADED_RECORDS), decode_payloads)

    def write_batch(batch: Batch) -> None:
        append(
            database.table(BRONZE),
            _tag_with_source(record_log.add_new(batch), "topic", "broker_ts"),
            batch,
        )

    events = _tag_with_source(decode_payloads(records), "topic", "broker_ts")
    layouts = {
        LOADED_RECORDS: record_log.layout(records, "Topic records loaded into bronze"),
        BRONZE: append_layout(events, LAYER_COMMENTS[BRONZE], [SOURCE_COLUMN]),
    }
    return StreamJob(
        "topic", database, layouts, progress, SOURCES, rows=records, store=write_batch
    )


def _source_job(
    source: str, events: DataFrame, database: Database, progress: str | None
) -> StreamJob:
    bronze = database.table(BRONZE)
    job = append_job(
        source, events, bronze, LAYER_COMMENTS[BRONZE], progress, [SOURCE_COLUMN]
    )
    return replace(job, partners=SOURCES)


def _tag_with_source(events: DataFrame, source: str, arrival_column: str) -> DataFrame:
    return events.select(
        lit(source).alias(SOURCE_COLUMN),
        *EVENT_COLUMNS,
        col(arrival_column).alias("arrived_ts")
    )
