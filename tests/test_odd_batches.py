"""Keyed update jobs tested with nulls, duplicates, late rows and empty batches."""

from collections import Counter

import pytest

from smeltery.operators import distribution
from smeltery.operators.layers import BRONZE
from smeltery.sources.datasets import FEED, REVISIONS, TOPIC
from smeltery.streaming.matching import MATCHES, matching_job
from smeltery.streaming.revisions import merge_job, seed_bronze
from smeltery.streaming.versions import EVENT_VERSIONS, history_job
from tests.frames import NAN, at, collect_multiset, collect_by_key, event, feed
from tests.inbox import Inbox, line, revision


@pytest.fixture(params=["sparse", "crowded"])
def crowding(request, monkeypatch):
    """Run a test with the default skew threshold, then with ids of over three rows as hot keys."""
    if request.param == "crowded":
        monkeypatch.setattr(distribution, "CROWD_ROWS", 3)


def test_history_job_handles_edge_case_revisions(spark, database, tmp_path, crowding):
    inbox = Inbox(spark, REVISIONS, tmp_path)
    job = history_job(inbox.stream, database)
    large_revision_id = 2**50
    unchanged = [
        revision(revision_id, 1, None, NAN)
        for revision_id in (1, 1, 2, 4, large_revision_id)
    ]
    edge_cases = [
        revision(7, None),
        revision(8, None, "click"),
        revision(None, 2),
        revision(9, 2),
    ]
    late = [revision(3, 1, is_deleted=True), unchanged[0], edge_cases[0]]
    for batch in ([], [*unchanged, *edge_cases], [], late):
        inbox.add(*batch)
        job.run()
    assert collect_multiset(
        database.read(EVENT_VERSIONS), "id", "from_revision", "to_revision"
    ) == Counter([(1, 1, 3), (1, 4, None), (None, 7, 8), (None, 8, None), (2, 9, None)])


def test_matching_job_handles_edge_case_records_around_midnight(
    spark, database, tmp_path, crowding
):
    topic_inbox = Inbox(spark, TOPIC, tmp_path)
    feed_inbox = Inbox(spark, FEED, tmp_path)
    job = matching_job(topic_inbox.stream, feed_inbox.stream, database)
    day_start = at()
    day_end = at(days=1, microseconds=-1)
    # Synthetic edge cases: a null id, a null payload, a truncated payload and a null timestamp.
    messages = [
        (day_start, line(1)),
        (day_end, line(1)),
        (day_end, line(2)),
        (day_start, line(None)),
    ]
    messages += [(day_start, None), (day_start, line(1)[:-1]), (None, line(1))]
    records = [
        (0, offset, ts, None, payload) for offset, (ts, payload) in enumerate(messages)
    ]
    earliest = at(hours=-1)
    latest = at(hours=25, microseconds=-1)
    batches = [
        ([], []),
        (
            [*records, records[0]],
            [(1, day_start), (1, day_start), (None, day_start), (1, None)],
        ),
        ([], [(1, earliest), (1, at(hours=-1, microseconds=-1))]),
        ([records[1], records[-1]], [(1, latest), (2, at(hours=25))]),
    ]
    for topic_batch, feed_batch in batches:
        topic_inbox.add(*topic_batch)
        feed_inbox.add(*[event(id, arrived_ts=ts) for id, ts in feed_batch])
        job.run()
    actual = collect_by_key(
        database.read(MATCHES), "record_offset", "feed_rows", "first_arrived_ts"
    )
    assert actual == {0: (3, earliest), 1: (1, latest), 2: (0, None)}


@pytest.mark.parametrize("seeded", [[], [None, None, 1, 1, 2, 2, 3, 3]])
def test_merge_job_handles_edge_case_revisions(spark, database, tmp_path, seeded):
    seed_bronze(feed(spark, *map(event, seeded)), database)
    inbox = Inbox(spark, REVISIONS, tmp_path)
    job = merge_job(inbox.stream, database)
    first_batch = [
        revision(5, 1, None),
        revision(5, 1, None),
        revision(6, 2, is_deleted=True),
    ]
    late_batch = [
        first_batch[0],
        revision(3, 1),
        revision(4, 2),
        revision(2, 4, "click"),
    ]
    for batch in ([], first_batch, [], late_batch):
        inbox.add(*batch)
        job.run()
    unchanged_rows = [(id, "view", None) for id in seeded if id in (None, 3)]
    assert collect_multiset(
        database.read(BRONZE), "id", "event_type", "revision_id"
    ) == Counter([*unchanged_rows, (1, None, 5), (4, "click", 2)])
