"""Tests for expiring old bronze and silver rows while gold keeps its all-time totals."""

import shutil
from datetime import timedelta
from urllib.parse import urlparse

import pytest

from smeltery.operators.layers import BRONZE, GOLD, SILVER
from smeltery.sources.datasets import FEED
from smeltery.storage import Table
from smeltery.streaming.layers import medallion_job
from smeltery.streaming.retention import (
    EXPIRED_EVENTS,
    expire,
    expired_events,
    expiring_medallion_job,
)
from tests.frames import at, collect_by_key, event, collect_tuples
from tests.inbox import Inbox

DAY = timedelta(days=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, FEED, tmp_path)


@pytest.fixture
def load(inbox, database):
    def ingest_events(*events):
        inbox.add(*events)
        expiring_medallion_job(inbox.stream, database).run()

    return ingest_events


def ids(database, table_name):
    return sorted(id for (id,) in collect_tuples(database.read(table_name), "id"))


def count_expired_rows(database):
    return sum(
        row_count
        for (row_count,) in collect_tuples(expired_events(database), "expired_rows")
    )


def read_gold_totals(database):
    return collect_by_key(
        database.read(GOLD), "event_type", "event_count", "total_amount"
    )


def crash_before_writing(patch, table_name):
    original_replace_partitions = Table.replace_partitions

    def failing_replace_partitions(table, *args, **kwargs):
        if table.name == table_name:
            raise OSError("crash made up for the test")
        return original_replace_partitions(table, *args, **kwargs)

    patch.setattr(Table, "replace_partitions", failing_replace_partitions)


def test_expiry_deletes_rows_before_cutoff_and_rewrites_only_cutoff_partition(
    database, load
):
    load(
        event(1, event_ts=at(days=-3)),
        event(2, None, event_ts=at(hours=12, microseconds=-1)),
        event(3, event_ts=None, arrived_ts=at(hours=1)),
        event(4, event_ts=at(hours=12)),
        event(5, amount=0.0, event_ts=None, arrived_ts=at(days=1)),
    )
    load(event(6, event_ts=at(hours=13)))
    expire(database, DAY, at(days=1, hours=12))
    assert (ids(database, BRONZE), ids(database, SILVER)) == ([4, 5, 6], [4, 6])
    assert (count_expired_rows(database), read_gold_totals(database)) == (
        3,
        {"view": (4, 4.0)},
    )
    assert collect_tuples(database.table(BRONZE).writes()[-1].rows(), "id") == [(4,)]

    writes_before = [table.writes() for table in database.tables()]
    expire(database, DAY, at(days=1, hours=12))
    assert [table.writes() for table in database.tables()] == writes_before


def test_loads_continue_after_superseded_files_are_deleted(
    spark, database, load, tmp_path
):
    load(event(1, amount=0.004), event(2, amount=0.004, event_ts=at(hours=2)))
    expire(database, DAY, at(days=1, hours=1))
    for name in (BRONZE, SILVER):
        for folder in database.table(name).superseded_folders():
            shutil.rmtree(urlparse(folder).path)
        files = map(str, tmp_path.glob(f"tables/*/{name}/**/*.parquet"))
        assert collect_tuples(spark.read.parquet(*files), "id") == [(2,)]
    load(
        event(3, amount=0.004, event_ts=at(days=-9)),
        event(4, amount=0.004, event_ts=at(days=2)),
    )
    expire(database, DAY, at(days=2))
    assert ids(database, BRONZE) == ids(database, SILVER) == [4]
    assert (count_expired_rows(database), read_gold_totals(database)) == (
        3,
        {"view": (4, 0.02)},
    )


@pytest.mark.parametrize("table", [SILVER, EXPIRED_EVENTS, BRONZE])
def test_next_expiry_completes_interrupted_expiry(database, load, monkeypatch, table):
    load(*(event(day, event_ts=at(days=day)) for day in range(3)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        crash_before_writing(patch, table)
        expire(database, DAY, at(days=2))
    expire(database, DAY, at(days=3))
    assert ids(database, BRONZE) == ids(database, SILVER) == [2]
    assert (count_expired_rows(database), read_gold_totals(database)) == (
        2,
        {"view": (3, 3.0)},
    )


def test_expiry_skips_batch_not_yet_committed_to_gold(database, load, monkeypatch):
    load(event(1))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        crash_before_writing(patch, GOLD)
        load(event(2))
    expire(database, DAY, at(days=5))
    assert ids(database, BRONZE) == ids(database, SILVER) == [2]
    load(event(3, amount=None))
    expire(database, DAY, at(days=5))
    assert ids(database, BRONZE) == []
    assert (count_expired_rows(database), read_gold_totals(database)) == (
        3,
        {"view": (2, 2.0)},
    )


def test_expiry_rejects_unsupported_layout_and_negative_retention(database, inbox):
    inbox.add(event())
    medallion_job(inbox.stream, database).run()
    with pytest.raises(ValueError, match="laid out"):
        expire(database, DAY, at(days=5))
    with pytest.raises(ValueError, match="negative"):
        expire(database, -DAY, at(days=5))
