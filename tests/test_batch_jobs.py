"""Tests for the table state written by batch jobs, beyond what their query results cover."""

import json
import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, to_timestamp

from smeltery.operators.layers import BRONZE, GOLD, SILVER, to_bronze
from smeltery.plans.compaction import compact_landed_files, summarize_daily_layout
from smeltery.plans.daily_summary import DAILY_SUMMARY, merge_load
from smeltery.plans.flow import Flow, InvalidFlowError, View
from smeltery.plans.markers import refresh_if_marker_present, refresh_on_new_markers
from smeltery.plans.medallion import medallion_flow
from smeltery.plans.refresh import refresh
from smeltery.plans.snapshots import refresh_snapshot
from smeltery.quality import quarantine
from smeltery.quality.completeness import (
    CUTOVER_MISMATCHES,
    compare_sources,
    reconcile_layers,
)
from smeltery.sources.datasets import FEED, LANDED_FILES, REVISIONS, TOPIC
from smeltery.sources.landing import read_loadable_lines
from smeltery.storage.catalog import CatalogEntry
from tests.comparison import assert_same_rows
from tests.frames import (
    NAN,
    START,
    at,
    collect_multiset,
    collect_by_key,
    event,
    feed,
    make_df,
    collect_tuples,
)

BROKEN_FLOW = Flow([View("broken", lambda read: read("nowhere"))])


@pytest.fixture
def small_flow(spark):
    return Flow([View("numbers", lambda read: spark.range(1))])


def keys(spark, *object_keys):
    return make_df(spark, "object_key STRING", [(key,) for key in object_keys])


def test_markers_trigger_one_refresh_and_are_cleared_only_on_success(
    spark, database, small_flow
):
    store = database.table("store")
    landed_keys = ["incoming/a.json", "incoming/x/b.json", "incoming/c.txt"]
    store.replace(keys(spark, *landed_keys, "incoming-old/d.json"))
    with pytest.raises(InvalidFlowError):
        refresh_if_marker_present(store, BROKEN_FLOW, database)
    assert store.read().count() == 4
    assert refresh_if_marker_present(store, small_flow, database)
    assert not refresh_if_marker_present(store, small_flow, database)
    assert collect_tuples(store.read()) == [("incoming-old/d.json",)]
    assert len(database.table("numbers").writes()) == 1


def test_missing_marker_skips_refresh_and_cleanup(spark, database):
    store = database.table("store")
    store.replace(keys(spark, "incoming/a.JSON", "incoming/a.json.tmp"))
    assert not refresh_if_marker_present(store, BROKEN_FLOW, database)
    assert store.read().count() == 2


def test_marker_added_during_refresh_is_kept_for_next_run(spark, database):
    store = database.table("store")
    store.replace(keys(spark, "incoming/first.json"))

    def add_second_marker(read):
        store.replace(keys(spark, "incoming/first.json", "incoming/second.json"))
        return spark.range(1)

    refresh_if_marker_present(
        store, Flow([View("numbers", add_second_marker)]), database
    )
    assert collect_tuples(store.read()) == [("incoming/second.json",)]


def test_marker_files_are_processed_once(spark, database, small_flow, tmp_path):
    landing = tmp_path / "incoming"
    (landing / "deep").mkdir(parents=True)
    landing_path = str(landing)
    (landing / "notes.txt").write_text("no marker")
    assert not refresh_on_new_markers(landing_path, small_flow, database)
    (landing / "deep" / "a.json").touch()
    (landing / "b.json").touch()
    with pytest.raises(InvalidFlowError):
        refresh_on_new_markers(landing_path, BROKEN_FLOW, database)
    (landing / "c.json").touch()
    assert refresh_on_new_markers(landing_path, small_flow, database)
    assert not refresh_on_new_markers(landing_path, small_flow, database)
    assert len(database.table("numbers").writes()) == 1


def test_reuploaded_marker_triggers_another_refresh(
    spark, database, small_flow, tmp_path
):
    marker = tmp_path / "incoming" / "ready.json"
    marker.parent.mkdir()
    marker.touch()
    for upload_time in (1e9, 1e9 + 60):
        os.utime(marker, (upload_time, upload_time))
        assert refresh_on_new_markers(str(marker.parent), small_flow, database)


def test_deleting_processed_marker_does_not_trigger_refresh(
    database, small_flow, tmp_path
):
    (landing := tmp_path / "incoming").mkdir()
    for name in ("a.json", "_b.json"):
        (landing / name).touch()
    assert refresh_on_new_markers(str(landing), small_flow, database)
    (landing / "a.json").unlink()
    assert not refresh_on_new_markers(str(landing), small_flow, database)


def test_landing_folder_is_archived_only_on_success(database, small_flow, tmp_path):
    landing = tmp_path / "incoming"
    archive = tmp_path / "archive"
    landing.mkdir()
    for name in ("a.json", "notes.txt"):
        (landing / name).touch()
    with pytest.raises(InvalidFlowError):
        refresh_on_new_markers(str(landing), BROKEN_FLOW, database, str(archive))
    assert len(list(landing.iterdir())) == 2
    assert refresh_on_new_markers(str(landing), small_flow, database, str(archive))
    assert (len(list(landing.iterdir())), len(list(archive.glob("*/*")))) == (0, 2)
    assert not refresh_on_new_markers(str(landing), small_flow, database, str(archive))


def test_merge_load_is_idempotent_and_rewrites_only_affected_partitions(
    spark, database
):
    other_day_events = [event(event_ts=at(days=1)), event(event_ts=None)]
    first_df = feed(spark, event(), event(1, "click"), *other_day_events)
    second_df = feed(
        spark, event(amount=0.005), event(amount=-1.0, event_ts=at(days=1))
    )
    merge_load(first_df, "first", database)
    old_files = set(database.read(DAILY_SUMMARY).inputFiles())
    for _ in range(2):
        merge_load(second_df, "second", database)
    gold_df = database.read(DAILY_SUMMARY)
    assert set(
        collect_tuples(gold_df, "event_day", "event_type", "total_amount", "last_load")
    ) == {
        (date(2025, 3, 30), "view", 1.01, "second"),
        (date(2025, 3, 30), "click", 1.0, "second"),
        (date(2025, 3, 31), "view", 1.0, "first"),
        (None, "view", 1.0, "first"),
    }
    assert old_files & set(gold_df.inputFiles()) == {
        file for file in old_files if "2025-03-30" not in file
    }


def test_merge_load_accumulates_counts_for_edge_case_dates(spark, database):
    days = ["0000-12-31", "0001-01-01", "1582-10-10", "+10000-01-01"]
    rows = [("view", 1.0, f"{day}T12:00:00Z") for day in days]
    events_df = make_df(spark, "event_type STRING, amount DOUBLE, time STRING", rows)
    for load_id in ("first", "second"):
        merge_load(
            events_df.withColumn("event_ts", to_timestamp("time")), load_id, database
        )
    gold_df = database.read(DAILY_SUMMARY).withColumn(
        "day", col("event_day").cast("string")
    )
    assert collect_by_key(gold_df, "day", "event_count") == dict.fromkeys(days, 2)


def test_interrupted_load_is_not_lost_when_next_load_precedes_retry(
    spark, database, monkeypatch
):
    def crash(*_):
        raise OSError("crash made up for the test")

    merge_load(feed(spark, event()), "first", database)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(CatalogEntry, "update", crash)
        merge_load(feed(spark, event()), "second", database)
    for load_id in ("third", "second"):
        merge_load(feed(spark, event()), load_id, database)
    assert collect_tuples(database.read(DAILY_SUMMARY), "event_count") == [(3,)]


def test_compaction_scales_file_count_with_partition_size(spark, database):
    def make_body(event_ts, num_lines):
        return "\n".join(
            json.dumps({"id": n, "event_ts": event_ts}) for n in range(num_lines)
        )

    rows = [(f"incoming/{n}.json", START, make_body(None, 1)) for n in range(20)]
    rows.append(("incoming/big.json", START, make_body(START.isoformat(), 600)))
    for _ in range(2):
        compact_landed_files(
            make_df(spark, LANDED_FILES.schema, rows), database, rows_per_file=100
        )
    stats_by_day = collect_by_key(
        summarize_daily_layout(database.read(BRONZE)),
        "event_day",
        "row_count",
        "data_files",
    )
    assert stats_by_day[None] == (20, 1)
    assert (
        stats_by_day[START.date()][0] == 600 and 2 <= stats_by_day[START.date()][1] <= 6
    )


def test_snapshot_diff_ignores_revision_with_unchanged_values(spark, database):
    def make_revisions(*versions):
        rows = [
            (revision_id, id, "view", amount, None, is_deleted, START, START)
            for revision_id, id, amount, is_deleted in versions
        ]
        return make_df(spark, REVISIONS.schema, rows)

    old = [
        (1, 1, NAN, False),
        (2, 2, 1.0, False),
        (3, 3, 1.0, False),
        (4, 4, 1.0, True),
    ]
    new = [
        (5, 1, NAN, False),
        (6, 2, 2.0, False),
        (7, 3, 1.0, True),
        (8, 4, 1.0, False),
    ]
    assert collect_multiset(
        refresh_snapshot(make_revisions(*old), database), "change_kind"
    ) == {("added",): 3}
    changes = collect_by_key(
        refresh_snapshot(make_revisions(*old, *new), database), "id", "change_kind"
    )
    assert changes == {2: "changed", 3: "removed", 4: "added"}


def test_each_line_is_routed_to_bronze_or_quarantine(spark, database, awkward_dir):
    files_df = LANDED_FILES.read(spark, awkward_dir)
    quarantine.quarantine_lines(files_df, database)
    valid_count = database.read(BRONZE).count()
    bad_count = database.read(quarantine.BAD_LINES).count()
    assert (
        valid_count
        and bad_count
        and valid_count + bad_count == read_loadable_lines(files_df).count()
    )


def test_union_of_silver_and_rejects_matches_feed_after_rerun(
    spark, database, awkward_dir
):
    events_df = FEED.read(spark, awkward_dir)
    for _ in range(2):
        quarantine.quarantine_events(events_df, database)
    stored_df = database.read(SILVER).union(
        to_bronze(database.read(quarantine.REJECTED_EVENTS))
    )
    assert_same_rows(stored_df, to_bronze(events_df))


def test_entire_load_is_quarantined_above_invalid_row_threshold(spark, database):
    at_limit = [event(amount=0.0), *[event()] * 4]
    over_limit = [
        event(2, event_type, arrived_ts=at(hours=1))
        for event_type in (None, "view", "view", "view")
    ]
    quarantine.publish_valid_loads(feed(spark, *at_limit, *over_limit), database)
    assert collect_multiset(
        database.read(quarantine.HELD_EVENTS).drop("hour_start")
    ) == Counter(over_limit)
    assert collect_tuples(database.read(GOLD)) == [("view", 4, 4.0)]


def test_compare_sources_stores_only_mismatched_ids(spark, database):
    def make_record(offset, id, amount):
        event_ts = "2025-03-30T02:00:00+02:00"
        payload = json.dumps(
            {"id": id, "event_type": None, "amount": amount, "event_ts": event_ts}
        )
        return 0, offset, START, None, payload

    records_df = make_df(
        spark,
        TOPIC.schema,
        [make_record(0, 1, 1), make_record(1, 2, 1), make_record(2, 4, 1)],
    )
    events_df = feed(
        spark, *[event(id, None) for id in (1, 1, 2, 3)], event(2, None, 5.0)
    )
    counts = collect_by_key(
        compare_sources(events_df, records_df, database), "status", "id_count"
    )
    assert counts == dict.fromkeys(["same", "differs", "feed_only", "topic_only"], 1)
    mismatches = collect_by_key(database.read(CUTOVER_MISMATCHES), "id", "status")
    assert mismatches == {2: "differs", 3: "feed_only", 4: "topic_only"}


def test_reconciliation_detects_stale_gold_table(spark, database):
    refresh(medallion_flow(feed(spark, event())), database)
    refresh(
        medallion_flow(feed(spark, event(), event())), database, only=[BRONZE, SILVER]
    )
    metrics = reconcile_layers(database).filter(col("event_type") == "view").first()
    assert (metrics.silver_rows, metrics.gold_count, metrics.repeated_rows) == (2, 1, 1)
