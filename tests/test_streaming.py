"""Test job resets and the behaviour of individual streaming jobs across micro-batches."""

import random
import shutil
import time
from collections import Counter

import pytest

from smeltery.operators.layers import BRONZE, GOLD, SILVER
from smeltery.plans.medallion import medallion_flow
from smeltery.plans.refresh import refresh
from smeltery.sources.datasets import FEED, REVISIONS, TOPIC
from smeltery.sources.replay import Replay
from smeltery.streaming.frequent import FREQUENT_TYPES, frequent_types_job
from smeltery.streaming.hourly import (
    HOURLY_SUMMARY,
    LATE_EVENTS,
    hourly_summary_job,
    late_events_job,
)
from smeltery.streaming.job import (
    CheckpointMismatchError,
    find_orphaned_checkpoints,
    run_concurrently,
)
from smeltery.streaming.layers import bronze_job, medallion_job
from smeltery.streaming.multi_source import feed_source_job, topic_source_job
from smeltery.streaming.revisions import merge_job, revised_summary_job, seed_bronze
from smeltery.streaming.sinks import totals_job
from smeltery.streaming.spells import ACTIVITY_SPELLS, spells_job
from tests.frames import (
    START,
    at,
    collect_multiset,
    collect_by_key,
    event,
    feed,
    collect_tuples,
)
from tests.inbox import Inbox, line, revision


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, FEED, tmp_path)


def wait_until(condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_state_store_uses_session_shuffle_partitions(spark, database, tmp_path):
    session = spark.newSession()
    num_partitions = spark.sparkContext.defaultParallelism + 3
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    inbox = Inbox(session, FEED, tmp_path)
    inbox.add(event())
    counts_df = inbox.stream.groupBy("event_type").count()
    query = totals_job(
        "counts", counts_df, database.table("counts"), "Rows by label"
    ).start()
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == num_partitions


def test_job_keeps_running_with_processing_time_trigger(database, inbox):
    query = medallion_job(inbox.stream, database).start(every="200 milliseconds")
    try:
        for total in (1, 2):
            inbox.add(event())
            wait_until(
                lambda total=total: collect_tuples(database.read(GOLD), "event_count")
                == [(total,)]
            )
    finally:
        query.stop()


@pytest.mark.parametrize("drop_database", [False, True])
def test_reset_reprocesses_all_input_then_resumes_incrementally(
    spark, database, inbox, tmp_path, drop_database
):
    job = bronze_job(inbox.stream, database, str(tmp_path / "progress"))
    job.reset(drop_database)
    database.table("unrelated").replace(spark.range(1))
    inbox.add(event(1))
    job.run()
    job.reset(drop_database)
    assert not database.table(BRONZE).exists()
    job.run()
    inbox.add(event(2))
    job.run()
    assert collect_multiset(database.read(BRONZE), "id") == {(1,): 1, (2,): 1}
    assert database.table("unrelated").exists() != drop_database


def test_checkpoint_is_listed_as_orphaned_after_reset(database, inbox):
    job = bronze_job(inbox.stream, database)
    job.run()
    [checkpoint_name] = database.progress_home.children()
    assert find_orphaned_checkpoints(database) == []
    job.reset()
    job.run()
    assert find_orphaned_checkpoints(database) == [
        (database.progress_home / checkpoint_name).uri
    ]


def test_job_resumes_from_checkpoint_with_empty_catalog(spark, database, inbox):
    inbox.add(event(1))
    medallion_job(inbox.stream, database).run()
    spark.sql(f"DROP DATABASE {database.name} CASCADE")
    inbox.add(event(2))
    medallion_job(inbox.stream, database).run()
    assert collect_multiset(database.read(SILVER), "id", "batch_id") == {
        (1, 0): 1,
        (2, 1): 1,
    }
    assert collect_tuples(database.read(GOLD), "event_count") == [(2,)]


def test_rejects_mismatched_tables_and_checkpoint(database, inbox, tmp_path):
    inbox.add(event())
    medallion_job(inbox.stream, database).run()
    with pytest.raises(CheckpointMismatchError):
        medallion_job(inbox.stream, database, str(tmp_path / "elsewhere")).run()
    with pytest.raises(CheckpointMismatchError):
        bronze_job(inbox.stream, database).run()
    database.table(GOLD).drop()
    with pytest.raises(CheckpointMismatchError):
        medallion_job(inbox.stream, database).run()


def test_rejects_checkpoint_restored_from_stale_backup(database, inbox, tmp_path):
    job = bronze_job(inbox.stream, database, str(tmp_path / "progress"))
    inbox.add(event(1))
    job.run()
    shutil.copytree(tmp_path / "progress", tmp_path / "backup")
    inbox.add(event(2))
    job.run()
    inbox.add(event(3))
    with pytest.raises(CheckpointMismatchError):
        bronze_job(inbox.stream, database, str(tmp_path / "backup")).run()


def test_streaming_job_rejects_tables_written_by_batch_job(spark, database, inbox):
    refresh(medallion_flow(feed(spark, event())), database)
    with pytest.raises(ValueError, match="another job"):
        medallion_job(inbox.stream, database).run()


def test_sources_load_independently_into_shared_table(spark, database, inbox, tmp_path):
    topic_inbox = Inbox(spark, TOPIC, tmp_path)
    record = (0, 5, START, None, line(7))
    feed_job = feed_source_job(inbox.stream, database)
    topic_job = topic_source_job(topic_inbox.stream, database)
    inbox.add(event(7))
    topic_inbox.add(record)
    topic_job.run()
    assert collect_multiset(database.read(BRONZE), "source") == {("topic",): 1}
    topic_inbox.add(record, (0, 6, START, None, line(7)))
    for _ in range(2):
        run_concurrently(feed_job, topic_job)
    assert collect_multiset(database.read(BRONZE), "source", "id") == {
        ("topic", 7): 2,
        ("feed", 7): 1,
    }


def test_far_future_event_is_quarantined_without_making_other_events_late(
    database, inbox
):
    jobs = hourly_summary_job(inbox.stream, database), late_events_job(
        inbox.stream, database
    )
    inbox.add(event(1, event_ts=at(days=3650)), event(2, event_ts=at(hours=2)))
    run_concurrently(*jobs)
    inbox.add(
        event(3, event_ts=at(hours=-2)),
        event(4, event_ts=None),
        event(5, None, 1.0, None),
    )
    run_concurrently(*jobs)
    hourly_counts = collect_by_key(
        database.read(HOURLY_SUMMARY), "hour_start", "event_count"
    )
    assert hourly_counts == {at(hours=2): 1, at(hours=-2): 1}
    assert collect_multiset(database.read(LATE_EVENTS), "id") == {(1,): 1, (4,): 1}


def test_on_time_events_are_counted_regardless_of_delivery_order(database, inbox):
    for day in (3, 2, 0, 3):
        inbox.add(event(event_ts=at(days=day), arrived_ts=at(days=day)))
        hourly_summary_job(inbox.stream, database).run()
    hourly_counts = collect_by_key(
        database.read(HOURLY_SUMMARY), "hour_start", "event_count"
    )
    assert hourly_counts == {at(days=3): 2, at(days=2): 1, START: 1}


def test_open_session_window_extends_across_midnight_and_restart(database, inbox):
    for minutes in (-10, 20):
        inbox.add(event(arrived_ts=at(minutes=minutes)))
        spells_job(inbox.stream, database).run()
    session_windows = collect_tuples(
        database.read(ACTIVITY_SPELLS).drop("event_type", "end_day")
    )
    assert session_windows == [(at(minutes=-10), at(minutes=20), 2)]


def test_stale_revision_does_not_restore_deleted_event(spark, database, tmp_path):
    revisions_inbox = Inbox(spark, REVISIONS, tmp_path)
    seed_bronze(feed(spark, event(1), event(1), event(None)), database)
    for revision_row in (revision(5, 1, is_deleted=True), revision(4, 1)):
        revisions_inbox.add(revision_row)
        merge_job(revisions_inbox.stream, database).run()
        assert collect_tuples(database.read(BRONZE), "id") == [(None,)]


def test_gold_drops_event_type_when_its_only_event_changes_type(
    spark, database, tmp_path
):
    revisions_inbox = Inbox(spark, REVISIONS, tmp_path)
    for revision_row in (revision(1, 1, "view", 1e18), revision(2, 1, "click", 0.25)):
        revisions_inbox.add(revision_row)
        revised_summary_job(revisions_inbox.stream, database).run()
        assert collect_tuples(database.read(GOLD), "event_type", "total_amount") == [
            revision_row[2:4]
        ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(database, inbox):
    event_types = [f"once_{i}" for i in range(80_000)] + [None] * 500
    for count in (16_000, 2000, 520, 505, 450, 390, 135):
        event_types += [f"often_{count}"] * count
    random.Random(19).shuffle(event_types)
    for batch in (event_types[:50_000], sorted(event_types[50_000:], key=str)):
        inbox.add(*[event(event_type=event_type) for event_type in batch])
        frequent_types_job(inbox.stream, database).run()
    exact_counts = Counter(filter(None, event_types))
    estimates = collect_by_key(
        database.read(FREQUENT_TYPES), "event_type", "estimated_count", "total_rows"
    )
    total = exact_counts.total()
    assert {
        event_type
        for event_type, count in exact_counts.items()
        if count >= 0.005 * total
    } <= estimates.keys()
    for event_type, (estimate, total_rows) in estimates.items():
        assert exact_counts[event_type] >= 0.004 * total and total_rows == total
        assert abs(estimate - exact_counts[event_type]) <= 0.0005 * total


def test_replay_delivers_each_row_exactly_once(spark, database):
    replay = Replay(
        feed(spark, *[event(day, arrived_ts=at(days=day)) for day in range(3)])
    )
    for cutoff, expected_count in [(at(days=1), 1), (at(), 1), (None, 3), (None, 3)]:
        replay.deliver(cutoff)
        bronze_job(replay.stream(), database).run()
        assert sorted(row.id for row in database.read(BRONZE).collect()) == list(
            range(expected_count)
        )
