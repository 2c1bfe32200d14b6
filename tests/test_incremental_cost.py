"""Tests that small incremental batches on large tables limit I/O and match a full rebuild."""

import pytest
from pyspark.sql.functions import col, udf, xxhash64

from smeltery.operators.distribution import prefilter_by_keys
from smeltery.operators.layers import BRONZE, GOLD, SILVER, clean, summarize
from smeltery.sources.datasets import FEED, REVISIONS, TOPIC
from smeltery.storage import Table
from smeltery.storage.key_ranges import RANGE_COLUMN, KeyRanges
from smeltery.streaming.deduplication import deduplication_job
from smeltery.streaming.hourly import HOURLY_SUMMARY, hourly_summary_job
from smeltery.streaming.layers import medallion_job, summary_job
from smeltery.streaming.matching import FEED_ARRIVALS, MATCHES, matching_job
from smeltery.streaming.revisions import merge_job, revised_summary_job, seed_bronze
from tests.comparison import assert_same_rows
from tests.frames import (
    at,
    collect_multiset,
    collect_by_key,
    event,
    feed,
    make_df,
    collect_tuples,
)
from tests.inbox import Inbox, line, revision, rows_written


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing the accumulator each time a row is read."""

    def count_row(_):
        accumulator.add(1)
        return True

    return df.filter(udf(count_row, "boolean")("id"))


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that starts counting rows read from a named table in an accumulator."""

    def track_reads(table_name):
        accumulator = spark.sparkContext.accumulator(0)
        original_read = Table.read

        def counting_read(table, **options):
            df = original_read(table, **options)
            return (
                with_read_counter(df, accumulator) if table.name == table_name else df
            )

        monkeypatch.setattr(Table, "read", counting_read)
        return accumulator

    return track_reads


@pytest.mark.parametrize("build", [summary_job, medallion_job])
def test_single_event_type_update_rewrites_small_part_of_gold(
    spark, database, tmp_path, build
):
    inbox = Inbox(spark, FEED, tmp_path)
    job = build(inbox.stream, database)
    inbox.add(*[event(event_type=f"label {n}") for n in range(5000)])
    assert rows_written(job, GOLD) == 5000
    inbox.add(event(event_type="label 7", amount=0.005))
    assert 0 < rows_written(job, GOLD) < 1000
    assert_same_rows(
        database.read(GOLD), summarize(clean(FEED.read(spark, str(tmp_path))))
    )


def test_single_event_rewrites_only_a_few_hours_of_hourly_summary(
    spark, database, tmp_path
):
    inbox = Inbox(spark, FEED, tmp_path)
    hours = [at(hours=hour) for hour in range(50)]
    job = hourly_summary_job(inbox.stream, database)
    inbox.add(
        *[event(1, f"label {n}", 1.0, hour, hour) for hour in hours for n in range(200)]
    )
    assert rows_written(job, HOURLY_SUMMARY) == 10_000
    inbox.add(event(event_ts=hours[20], arrived_ts=hours[20]))
    assert 200 < rows_written(job, HOURLY_SUMMARY) < 1500


def test_merge_rewrites_few_rows_and_skips_duplicate_or_stale_revisions(
    spark, database, tmp_path
):
    revisions = Inbox(spark, REVISIONS, tmp_path)
    seed_bronze(
        feed(spark, event()).drop("id").crossJoin(spark.range(400_000)), database
    )
    job = merge_job(revisions.stream, database)
    revisions.add(revision(5, 123_456, amount=2.0))
    assert 0 < rows_written(job, BRONZE) < 50_000
    revisions.add(revision(5, 123_456, amount=2.0), revision(4, 123_456))
    assert rows_written(job, BRONZE) == 0
    assert collect_multiset(database.read(BRONZE), "amount") == {
        (1.0,): 399_999,
        (2.0,): 1,
    }


def test_gold_from_revisions_has_standard_schema_and_ignores_duplicates(
    spark, database, tmp_path
):
    revisions = Inbox(spark, REVISIONS, tmp_path)
    for expected in (1, 0):
        revisions.add(revision(1, 1))
        assert (
            rows_written(revised_summary_job(revisions.stream, database), GOLD)
            == expected
        )
    assert_same_rows(database.read(GOLD), summarize(feed(spark, event())))


def test_key_ranges_split_as_they_grow_regardless_of_key_distribution(spark, database):
    table = database.table("keys")
    extreme_keys = [(None,), (-(2**63),), (2**63 - 1,)]
    load_dfs = [spark.range(2000).select(xxhash64("id").alias("id")), spark.range(2000)]
    table.prepare(KeyRanges.layout(load_dfs[0], "Keys"))
    for i, load_df in enumerate([*load_dfs, make_df(spark, "id LONG", extreme_keys)]):
        KeyRanges(table, col("id"), grain=8).rewrite(
            load_df, load_df.union, f"load-{i}"
        )
    assert table.read().count() == 4003
    assert max(collect_multiset(table.read(internal=True), RANGE_COLUMN).values()) < 500
    for key in [*extreme_keys, (1234,)]:
        range_df = KeyRanges(table, col("id")).around(make_df(spark, "id LONG", [key]))
        assert key in collect_tuples(range_df)


def test_seed_bronze_scans_input_once_for_range_bounds_and_once_to_write(
    spark, database
):
    accumulator = spark.sparkContext.accumulator(0)
    seed_bronze(
        with_read_counter(feed(spark, *map(event, range(5000))), accumulator), database
    )
    assert accumulator.value == 2 * 5000
    assert len(database.table(BRONZE).state().partitions) > 1


def test_range_lookup_on_empty_table_does_not_scan_input(spark, database):
    table = database.table("keys")
    accumulator = spark.sparkContext.accumulator(0)
    table.prepare(KeyRanges.layout(spark.range(0), "Keys"))
    assert (
        KeyRanges(table, col("id"))
        .around(with_read_counter(spark.range(10), accumulator))
        .count()
        == 0
    )
    assert accumulator.value == 0


def test_scattered_changes_read_most_stored_rows_only_once(spark, database, rows_read):
    table = database.table("keys")
    changes_df = spark.range(0, 50_000, 500)
    KeyRanges(table, col("id"), grain=64).replace(spark.range(50_000), "Keys")
    read_counter = rows_read("keys")
    KeyRanges(table, col("id"), grain=64).rewrite(changes_df, changes_df.union, "load")
    assert 50_000 <= read_counter.value < 60_000


def test_key_range_splits_after_many_small_writes(spark, database):
    table = database.table("keys")
    table.prepare(KeyRanges.layout(spark.range(0), "Keys"))
    for start in range(0, 400, 20):
        load_df = spark.range(start, start + 20)
        KeyRanges(table, col("id"), grain=100).rewrite(
            load_df, load_df.union, f"load-{start}"
        )
    range_sizes = collect_multiset(table.read(internal=True), RANGE_COLUMN).values()
    assert sum(range_sizes) == 400 and len(range_sizes) > 1


def test_matching_rewrites_only_date_partitions_with_changes(spark, database, tmp_path):
    topic = Inbox(spark, TOPIC, tmp_path)
    arrivals = Inbox(spark, FEED, tmp_path)
    job = matching_job(topic.stream, arrivals.stream, database)
    records = [(0, n, at(days=n // 3, hours=12), None, line(n)) for n in range(15)]
    topic.add(*records)
    assert rows_written(job, MATCHES) == 15

    topic.add(records[0], records[-1])
    arrivals.add(event(99, arrived_ts=at(days=2, hours=12)))
    assert rows_written(job, MATCHES) == 0
    topic.add((1, 0, at(days=2, hours=11), None, line(99)))
    assert rows_written(job, MATCHES) == 4
    arrivals.add(event(3, arrived_ts=at(days=1, hours=13)))
    assert rows_written(job, MATCHES) == 3
    match_counts = collect_by_key(database.read(MATCHES), "id", "feed_rows")
    assert match_counts == {**dict.fromkeys(range(15), 0), 3: 1, 99: 1}


def test_matching_rereads_only_arrivals_from_earlier_batches(
    spark, database, tmp_path, rows_read
):
    topic = Inbox(spark, TOPIC, tmp_path)
    arrivals = Inbox(spark, FEED, tmp_path)
    job = matching_job(topic.stream, arrivals.stream, database)
    read_counter = rows_read(FEED_ARRIVALS)
    for batch in range(2):
        topic.add((0, batch, at(), None, line(7)))
        arrivals.add(*[event(7)] * 50)
        job.run()
        assert read_counter.value == 50 * batch
    assert collect_multiset(database.read(MATCHES), "feed_rows") == {(100,): 2}


def test_deduplication_does_not_shuffle_entire_stored_partitions(
    spark, database, tmp_path, monkeypatch
):
    inbox = Inbox(spark, FEED, tmp_path)
    plans = []
    original_replace = Table.replace_partitions
    job = deduplication_job(inbox.stream, database)
    inbox.add(
        *[event(n, event_ts=at(minutes=n)) for n in range(3000)],
        event(1, event_ts=None),
    )
    job.run()

    def capture_plan(table, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_replace(table, df, **options)

    monkeypatch.setattr(Table, "replace_partitions", capture_plan)
    inbox.add(event(5, event_ts=at(minutes=5)), event(1, event_ts=None))
    inbox.add(event(5, event_ts=at(days=2)))
    assert rows_written(job, SILVER) == 1
    plan_nodes = plans[0].splitlines()
    scan_index = next(i for i, node in enumerate(plan_nodes) if SILVER in node)
    join_or_exchange = next(
        node
        for node in reversed(plan_nodes[:scan_index])
        if "Join" in node or "Exchange" in node
    )
    assert "BroadcastHashJoin" in join_or_exchange and "LeftSemi" in join_or_exchange


def test_prefilter_still_applies_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("smeltery.operators.distribution.BROADCAST_KEYS", 1)
    assert prefilter_by_keys(spark.range(100), spark.range(98, 105), "id").count() == 2


@pytest.mark.parametrize("limit", [1, 100])
def test_prefilter_on_union_uses_single_join(spark, monkeypatch, limit):
    monkeypatch.setattr("smeltery.operators.distribution.BROADCAST_KEYS", limit)
    df = spark.range(5).union(spark.range(4))
    keys_df = spark.range(3, 9).union(spark.range(3, 5))
    filtered_df = prefilter_by_keys(df, keys_df, "id", how="inner")
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    )
    assert collect_multiset(filtered_df) == {(3,): 2, (4,): 1}
