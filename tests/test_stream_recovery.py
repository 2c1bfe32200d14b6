"""Test that streaming jobs match their batch results despite split input and repeated crashes."""

import random
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smeltery.operators.layers import BRONZE, GOLD, SILVER, clean
from smeltery.registry import Query
from smeltery.sources.datasets import FEED, LANDED_FILES, REVISIONS, TOPIC, Dataset
from smeltery.sources.landing import PackedLanding
from smeltery.storage.files import Location
from smeltery.streaming import queries
from smeltery.streaming.deduplication import deduplication_job
from smeltery.streaming.files import ingest_job
from smeltery.streaming.hourly import (
    HOURLY_SUMMARY,
    LATE_EVENTS,
    hourly_summary_job,
    late_events_job,
)
from smeltery.streaming.job import run_concurrently
from smeltery.streaming.layers import summary_job
from smeltery.streaming.matching import MATCHES, matching_job
from smeltery.streaming.revisions import merge_job, revised_summary_job
from smeltery.streaming.spells import ACTIVITY_SPELLS, spells_job
from smeltery.streaming.topic import JUNK_RATES, junk_rate_job, topic_medallion_job
from smeltery.streaming.versions import EVENT_VERSIONS, history_job
from tests.awkward import generate_edge_case_tables
from tests.inbox import Inbox

DELIVERY_ROUNDS = 3


@dataclass(frozen=True)
class RecoveryCase:
    query: Query
    build: Callable
    datasets: list[Dataset]
    table: str


def packed_ingest_job(files, database):
    return ingest_job(PackedLanding(files), database)


CASES = [
    RecoveryCase(queries.incremental_summary, summary_job, [FEED], GOLD),
    RecoveryCase(queries.file_arrival_ingest, packed_ingest_job, [LANDED_FILES], GOLD),
    RecoveryCase(queries.topic_medallion_stream, topic_medallion_job, [TOPIC], GOLD),
    RecoveryCase(queries.stream_sliding_junk_rate, junk_rate_job, [TOPIC], JUNK_RATES),
    RecoveryCase(queries.stream_dedup_events, deduplication_job, [FEED], SILVER),
    RecoveryCase(
        queries.stream_hourly_summary, hourly_summary_job, [FEED], HOURLY_SUMMARY
    ),
    RecoveryCase(queries.stream_activity_spells, spells_job, [FEED], ACTIVITY_SPELLS),
    RecoveryCase(queries.stream_topic_feed_match, matching_job, [TOPIC, FEED], MATCHES),
    RecoveryCase(queries.revisions_upsert, merge_job, [REVISIONS], BRONZE),
    RecoveryCase(
        queries.stream_summary_from_revisions, revised_summary_job, [REVISIONS], GOLD
    ),
    RecoveryCase(
        queries.event_version_history, history_job, [REVISIONS], EVENT_VERSIONS
    ),
]


def split(rows):
    """Split rows into random batches so duplicates and events close in time span batches."""
    rows = random.Random(2).sample(rows, len(rows))
    return [
        rows[len(rows) * n // DELIVERY_ROUNDS : len(rows) * (n + 1) // DELIVERY_ROUNDS]
        for n in range(DELIVERY_ROUNDS)
    ]


def run_with_crashes(job, monkeypatch):
    """Run the job with two crashes per table, just before and after writing the commit marker.

    Both occur after the data files are written and before the catalog is updated.
    """
    write_text = Location.write_text
    triggered_crash_points = set()

    def crash_once(crash_point):
        if crash_point not in triggered_crash_points:
            triggered_crash_points.add(crash_point)
            raise OSError("crash made up for the test")

    def flaky_write_text(commit_marker, text):
        table_uri = commit_marker.uri.rpartition("/")[0]
        crash_once((table_uri, "before"))
        write_text(commit_marker, text)
        crash_once((table_uri, "after"))

    with monkeypatch.context() as patch:
        patch.setattr(Location, "write_text", flaky_write_text)
        for _ in range(2 * len(job.layouts)):
            with pytest.raises(StreamingQueryException, match="crash made up"):
                job.run()
        job.run()


def test_hourly_and_late_event_counts_sum_to_clean_row_count(spark, database, tmp_path):
    inbox = Inbox(spark, FEED, tmp_path)
    jobs = hourly_summary_job(inbox.stream, database), late_events_job(
        inbox.stream, database
    )
    for batch in split(generate_edge_case_tables()[FEED]):
        inbox.add(*batch)
        run_concurrently(*jobs)
    on_time_count = sum(
        row.event_count for row in database.read(HOURLY_SUMMARY).collect()
    )
    late_count = database.read(LATE_EVENTS).count()
    assert (
        on_time_count
        and late_count
        and on_time_count + late_count == clean(FEED.read(spark, str(tmp_path))).count()
    )
