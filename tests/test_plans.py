"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql.functions import col

from smeltery.functions import utc
from smeltery.operators import queries as operators
from smeltery.operators.decoding import decode_records
from smeltery.operators.distribution import repartition_small_scan
from smeltery.operators.layers import clean, summarize
from smeltery.operators.time_joins import count_nearby_points
from smeltery.quality import queries as quality
from smeltery.reports import queries as reports
from smeltery.sources.datasets import FEED, REVISIONS, TOPIC
from smeltery.storage import scratch
from smeltery.storage.partitions import read_affected_partitions
from smeltery.streaming.versions import version_history


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_gold_uses_column_pruning_filter_pushdown_and_one_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(operators.events_summary(spark, sample_dir))
    assert "ReadSchema: struct<event_type:string,amount:double>" in plan
    assert "PushedFilters: [IsNotNull(amount), IsNotNull(event_type)]" in plan
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_sum" in plan


def test_amount_range_filter_is_pushed_down_when_nan_is_excluded(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.running_revenue(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(amount,0.0\).*LessThan\(amount,Inf", plan
    )


def test_payload_is_parsed_once_regardless_of_field_usage(spark, sample_dir, plan_of):
    plan = plan_of(
        summarize(clean(decode_records(TOPIC.read(spark, sample_dir), "payload")))
    )
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_only_small_scans_are_repartitioned_before_parsing(spark, plan_of):
    assert (
        count_plan_nodes(
            plan_of(repartition_small_scan(spark.range(0, 100, 1, 9))), "Exchange"
        )
        == 0
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(operators.dedup_latest_events(spark, sample_dir))
    assert "partial_max" in plan and count_plan_nodes(plan, "Window") == 0


def test_top_n_uses_partial_window_group_limit(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        reports.top_types_by_day(spark, sample_dir)
    )


def test_rollup_expands_subtotals_not_raw_events(spark, sample_dir, plan_of):
    plan = plan_of(reports.summary_time_rollup(spark, sample_dir))
    assert count_plan_nodes(plan, "Scan") == 1 and plan.index(
        ") Exchange"
    ) < plan.index(") Expand")


@pytest.mark.parametrize(
    "query",
    [
        quality.refresh_freshness,
        quality.landing_cleanup_audit,
        reports.summary_as_of_day,
    ],
)
def test_time_joins_are_equi_joins(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_only_small_lookup_tables_are_broadcast(
    spark, plan_of, monkeypatch, limit, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", limit)
    assert join in plan_of(
        session.range(100).join(scratch.materialize_lookup(session.range(5)), "id")
    )


def test_batch_reads_only_affected_partitions(spark, database, plan_of):
    df = spark.range(3).withColumn("part", col("id"))
    database.table("parts").replace(df, partition_by=["part"])
    plan = plan_of(
        read_affected_partitions(database.table("parts"), df.filter("id = 1"), "part")
    )
    assert re.search(r"PartitionFilters: .*part#\w+ = 1", plan)


def test_version_history_scans_revisions_once(spark, sample_dir, plan_of):
    revisions_df = REVISIONS.read(spark, sample_dir)
    skewed_plan = plan_of(version_history(revisions_df))
    assert count_plan_nodes(skewed_plan, "Scan") == 1 and "shiftright" in skewed_plan
    unskewed_plan = plan_of(version_history(revisions_df, crowded=False))
    assert [
        count_plan_nodes(unskewed_plan, name) for name in ("Scan", "Exchange", "Sort")
    ] == [1, 1, 1]


def test_nearby_count_uses_one_shuffle_for_unskewed_keys(spark, sample_dir, plan_of):
    probes_df = REVISIONS.read(spark, sample_dir)
    points_df = FEED.read(spark, sample_dir)
    plan = plan_of(
        count_nearby_points(
            probes_df, points_df, "id", "arrived_ts", utc.HOUR, crowded=False
        )
    )
    assert [count_plan_nodes(plan, name) for name in ("Scan", "Exchange", "Sort")] == [
        2,
        1,
        1,
    ]
