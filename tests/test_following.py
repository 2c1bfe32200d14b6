"""Tests for incrementally reading a bronze table that another job appends to."""

import pytest
from pyspark.errors import AnalysisException

from smeltery.operators.layers import BRONZE, GOLD, SILVER, clean, summarize
from smeltery.sources.datasets import FEED, TOPIC
from smeltery.storage.files import Location
from smeltery.streaming.following import FOLLOWED_BATCHES, follow_job
from smeltery.streaming.job import CheckpointMismatchError
from smeltery.streaming.layers import bronze_job
from smeltery.streaming.multi_source import feed_source_job, topic_source_job
from smeltery.streaming.summaries import StoredSummary
from tests.comparison import assert_same_rows
from tests.frames import START, collect_multiset, collect_by_key, event
from tests.inbox import Inbox, line, rows_written


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, FEED, tmp_path)


@pytest.fixture
def load(inbox, database):
    def append_to_bronze(*events):
        inbox.add(*events)
        bronze_job(inbox.stream, database).run()

    return append_to_bronze


def make_follow_job(database):
    return follow_job(database.table(BRONZE), database)


def crash(*_):
    raise OSError("crash made up for the test")


def test_runs_process_only_new_loads_and_match_full_rebuild(database, load):
    load(event(1, amount=0.005), event(2, amount=-1.0))
    make_follow_job(database).run()
    load(event(3, amount=0.005))
    load(event(4, "click"), event(4, "click"), event(5, None))
    make_follow_job(database).run()
    assert rows_written(make_follow_job(database), GOLD) == 0
    assert collect_by_key(
        database.read(FOLLOWED_BATCHES), "batch_id", "bronze_rows"
    ) == {0: 2, 1: 4}
    assert_same_rows(database.read(GOLD), summarize(clean(database.read(BRONZE))))


def test_failed_batch_is_retried_before_later_loads(database, load, monkeypatch):
    load(event(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(StoredSummary, "add", crash)
        make_follow_job(database).run()
    load(event(2))
    make_follow_job(database).run()
    assert collect_multiset(database.read(SILVER), "id") == {(1,): 1, (2,): 1}
    assert collect_by_key(database.read(GOLD), "event_type", "event_count") == {
        "view": 2
    }


def test_partially_written_load_is_skipped_until_committed(database, load, monkeypatch):
    load(event(1))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(Location, "write_text", crash)
        load(event(2))
    assert rows_written(make_follow_job(database), SILVER) == 1
    load()
    assert rows_written(make_follow_job(database), SILVER) == 1


def test_progress_is_tracked_per_source_in_shared_bronze(
    spark, database, inbox, tmp_path
):
    topic = Inbox(spark, TOPIC, tmp_path)
    for event_id in (1, 2):
        inbox.add(event(event_id))
        feed_source_job(inbox.stream, database).run()
    make_follow_job(database).run()
    topic.add((0, 0, START, None, line(3)))
    topic_source_job(topic.stream, database).run()
    make_follow_job(database).run()
    assert collect_multiset(database.read(SILVER), "id") == {(1,): 1, (2,): 1, (3,): 1}


def test_rebuilt_bronze_raises_checkpoint_mismatch(database, inbox, load):
    load(event(1))
    make_follow_job(database).run()
    bronze_job(inbox.stream, database).reset()
    load(event(2))
    with pytest.raises(CheckpointMismatchError, match="rebuilt"):
        make_follow_job(database).run()


def test_direct_read_stream_on_bronze_raises_instead_of_returning_no_rows(
    spark, database, load
):
    load(event())
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.readStream.table(f"{database.name}.{BRONZE}")
