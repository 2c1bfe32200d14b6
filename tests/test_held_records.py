"""The malformed payloads are made up for the test."""

import pytest

from smeltery.operators.layers import BRONZE, GOLD
from smeltery.sources.datasets import TOPIC
from smeltery.storage.files import Location
from smeltery.streaming.held_records import (
    HELD_RECORDS,
    parse_quoted_amounts,
    replay_held_records,
    screening_job,
)
from tests.frames import START, collect_multiset, collect_tuples
from tests.inbox import Inbox, line


def test_replay_recovers_each_record_exactly_once_despite_repeated_failures(
    spark, database, tmp_path, monkeypatch
):
    topic = Inbox(spark, TOPIC, tmp_path)
    original_write_text = Location.write_text

    def ingest(*payloads):
        topic.add(
            *[
                (0, offset, START, None, payload)
                for offset, payload in enumerate(payloads)
            ]
        )
        screening_job(topic.stream, database).run()

    def crash_after_write(location, text):
        original_write_text(location, text)
        raise OSError("crash made up for the test")

    def run_failing_replay():
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(Location, "write_text", crash_after_write)
            replay_held_records(database, parse_quoted_amounts)

    unrecoverable = [None, "{", line(3, amount="1e2"), line(4, amount="2.5\n")]
    first_load = [line(1), line("mistyped", amount="2.25"), *unrecoverable]
    ingest(*first_load)
    run_failing_replay()
    ingest(*first_load, line(5, amount="10"))
    for _ in range(3):
        run_failing_replay()
    for _ in range(2):
        replay_held_records(database, parse_quoted_amounts)
    assert collect_multiset(database.read(BRONZE), "id") == {
        (1,): 1,
        (None,): 1,
        (5,): 1,
    }
    assert collect_tuples(database.read(GOLD)) == [("view", 3, 13.75)]
    assert collect_multiset(database.read(HELD_RECORDS), "payload") == {
        (payload,): 1 for payload in unrecoverable
    }
