import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from smeltery.operators.layers import (
    BRONZE,
    LAYER_COMMENTS,
    GOLD,
    LAYERS,
    SILVER,
    count_by,
)
from smeltery.plans.flow import Flow, InvalidFlowError, View, dry_run
from smeltery.plans.inspection import get_layer_sizes
from smeltery.plans.medallion import (
    DAILY_TASKS,
    clean_events,
    run_daily_rebuild,
    medallion_flow,
    run_synthetic_rebuild,
)
from smeltery.plans.queries import refresh_metrics, synthetic_medallion_run
from smeltery.plans.refresh import RefreshError, TableStatus, refresh, run_flow
from smeltery.sources.datasets import FEED
from smeltery.sources.queries import FIXED_RUN_TIME, count_feed_rows
from smeltery.sources.synthetic import generate_synthetic_events
from smeltery.storage import Database
from tests.comparison import run_sql
from tests.frames import collect_by_key, event, feed, collect_tuples


def make_flow(spark, valid_row_count):
    """Build a medallion flow over `valid_row_count` valid rows and one invalid row."""
    return medallion_flow(feed(spark, event(amount=0.0), *[event()] * valid_row_count))


def layer_row_counts(database):
    sizes = collect_by_key(get_layer_sizes(database), "table_name", "covered_events")
    return tuple(sizes[name] for name in LAYERS)


def writes(database):
    return {table.name: table.writes() for table in database.tables()}


def with_failing_silver(flow):
    def divide_by_zero(read):
        return read(BRONZE).withColumn("amount", 1 / col("amount"))

    return flow.with_view(replace(clean_events, define=divide_by_zero))


def test_views_are_ordered_by_dependency_regardless_of_declaration_order(
    spark, database
):
    flow = make_flow(spark, 1)
    for views in permutations(flow.views):
        steps = dry_run(replace(flow, views=views), database)
        assert tuple(step.view.name for step in steps) == LAYERS


def test_refresh_overwrites_every_layer_and_preserves_comments(spark, database):
    refresh(make_flow(spark, 5), database)
    flow = make_flow(spark, 2)
    refresh(
        replace(flow, views=[replace(view, comment=None) for view in flow.views]),
        database,
    )
    assert layer_row_counts(database) == (3, 2, 2)
    assert {name: database.table(name).comment() for name in LAYERS} == LAYER_COMMENTS


def test_unqualified_names_resolve_in_target_database(spark, database):
    session = spark.newSession()
    other_db = Database(session, f"{database.name}_other", database.root.uri)
    other_db.table("input").replace(session.range(9))
    session.catalog.setCurrentDatabase(other_db.name)
    target_db = Database(session, database.name, database.root.uri)
    target_db.table("input").replace(session.range(2))
    union_view = View(
        "both", lambda read: read("Input").union(read(f"{other_db.name}.input"))
    )
    refresh(Flow([union_view]), target_db)
    assert target_db.read("both").count() == 11


def test_dry_run_starts_no_jobs_and_creates_nothing(spark, database, sample_dir):
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        flow = medallion_flow(FEED.read(spark, sample_dir))
        outcomes = run_flow(spark, flow, "dry-run", database.name, database.root.uri)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [outcome.status for outcome in outcomes] == [TableStatus.VALID] * 3
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id) == []
    assert not database.root.exists() and not spark.catalog.databaseExists(
        database.name
    )


def test_invalid_flow_reports_unresolved_name_and_writes_nothing(spark, database):
    refresh(make_flow(spark, 1), database)
    writes_before = writes(database)
    invalid_views = {
        "nowhere": View("counts", lambda read: count_by(read("nowhere"))),
        "price": View(GOLD, lambda read: read(SILVER).select("price")),
        GOLD: View(SILVER, lambda read: read(GOLD)),
    }
    for unresolved, view in invalid_views.items():
        with pytest.raises(InvalidFlowError, match=unresolved) as exc_info:
            refresh(make_flow(spark, 7).with_view(view), database, full=True)
        assert (exc_info.value.view, exc_info.value.unresolved) == (
            view.name,
            unresolved,
        )
    assert writes(database) == writes_before


def test_views_are_validated_against_new_definitions_not_stored_tables(spark, database):
    flow = make_flow(spark, 1)
    refresh(flow, database)
    with pytest.raises(InvalidFlowError, match="amount"):
        dry_run(
            flow.with_view(View(SILVER, lambda read: read(BRONZE).drop("amount"))),
            database,
        )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"command": "deploy"}, "unknown command"),
        ({"only": [BRONZE, "platinum"]}, "platinum"),
        ({"only": [BRONZE], "full": True}, "full refresh"),
        ({"only": [BRONZE, GOLD]}, "has not been built"),
    ],
)
def test_invalid_options_are_rejected_before_any_write(
    spark, database, options, message
):
    database_options = {"database": database.name, "storage_root": database.root.uri}
    with pytest.raises(ValueError, match=message):
        run_flow(spark, make_flow(spark, 1), **database_options, **options)
    assert not database.root.exists()


def test_duplicate_names_are_rejected(spark):
    with pytest.raises(ValueError, match="only once"):
        Flow([clean_events], {SILVER: spark.range(1)})


def test_selective_refresh_does_not_write_other_tables(spark, database):
    refresh(make_flow(spark, 1), database)
    writes_before = writes(database)
    refresh(make_flow(spark, 4), database, only=[SILVER, BRONZE])
    assert layer_row_counts(database) == (5, 4, 1)
    assert writes(database)[GOLD] == writes_before[GOLD]


def test_full_refresh_recreates_flow_tables_and_preserves_others(spark, database):
    database.table("unrelated").replace(spark.range(1))
    refresh(make_flow(spark, 1), database, full=True)
    refresh(make_flow(spark, 2), database, full=True)
    assert layer_row_counts(database) == (3, 2, 2)
    assert [len(history) for history in writes(database).values()] == [1, 1, 1, 1]


def test_failed_run_can_be_resumed_with_empty_catalog(spark, database):
    refresh(make_flow(spark, 1), database)
    with pytest.raises(RefreshError) as exc_info:
        refresh(with_failing_silver(make_flow(spark, 4)), database)
    assert [entry.status for entry in exc_info.value.progress] == [
        "COMPLETED",
        "FAILED",
        "SKIPPED",
    ]
    assert layer_row_counts(database) == (5, 1, 1)

    spark.sql(f"DROP DATABASE {database.name} CASCADE")
    resumed = refresh(make_flow(spark, 9), database, run_id=exc_info.value.run_id)
    assert [entry.status for entry in resumed] == ["KEPT", "COMPLETED", "COMPLETED"]
    assert layer_row_counts(database) == (5, 4, 4)


def test_resumed_full_refresh_keeps_completed_layers(spark, database):
    with pytest.raises(RefreshError):
        refresh(
            with_failing_silver(make_flow(spark, 4)),
            database,
            full=True,
            run_id="nightly",
        )
    resumed = refresh(make_flow(spark, 9), database, full=True, run_id="nightly")
    assert [entry.status for entry in resumed] == ["KEPT", "COMPLETED", "COMPLETED"]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, database):
    def fail_first_attempt_after_output(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task failure made up for the test")

    events_df = generate_synthetic_events(spark, deterministic=True)
    flow = medallion_flow(
        events_df.mapInArrow(fail_first_attempt_after_output, events_df.schema)
    )
    outcomes = refresh(flow, database, count_rows=True)
    assert layer_row_counts(database) == (10_000, 9_998, 9_998)
    assert [outcome.rows_written for outcome in outcomes] == [10_000, 9_998, 3]


def test_superseded_run_reads_its_own_writes_and_does_not_overwrite_newer_run(
    spark, database
):
    def run_competing_refresh(progress):
        if (progress.table_name, progress.status) == (SILVER, TableStatus.RUNNING):
            refresh(make_flow(spark, 7), database)

    refresh(make_flow(spark, 2), database, run_id="slow", report=run_competing_refresh)
    assert layer_row_counts(database) == (8, 7, 7)
    assert database.table(GOLD).write_tagged("slow").rows().first().event_count == 2


def test_concurrent_runs_can_start_in_empty_database(spark, database):
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda row_count: refresh(make_flow(spark, row_count), database),
                [1, 2, 3],
            )
        )
    assert layer_row_counts(database) in [(2, 1, 1), (3, 2, 2), (4, 3, 3)]


def test_progress_is_reported_during_run(spark, database):
    updates = []

    def record_progress(progress):
        table_exists = database.table(progress.table_name).exists()
        updates.append(
            (progress.status, table_exists, progress.rows_read, progress.rows_written)
        )

    refresh(make_flow(spark, 2), database, count_rows=True, report=record_progress)
    assert updates[0::2] == [("RUNNING", False, None, None)] * 3
    assert updates[1::2] == [
        ("COMPLETED", True, *counts) for counts in [(3, 3), (3, 2), (2, 1)]
    ]


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_metrics_report_row_counts_per_layer(spark, request, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    counts_sql = """SELECT count(*), count(event_type) FILTER (amount > 0),
                       count(DISTINCT event_type) FILTER (amount > 0) FROM event_feed"""
    raw_count, valid_count, type_count = (
        run_sql(counts_sql, data_dir).to_pylist()[0].values()
    )
    metrics = collect_tuples(refresh_metrics(spark, data_dir))
    assert [row[:-1] for row in metrics] == [
        (BRONZE, 1, "COMPLETED", raw_count, raw_count),
        (SILVER, 2, "COMPLETED", raw_count, valid_count),
        (GOLD, 3, "COMPLETED", valid_count, type_count),
    ]
    assert all(row[-1] >= 0 for row in metrics)


def test_rows_are_counted_when_plan_is_optimized_to_empty_relation(spark, database):
    flow = medallion_flow(feed(spark, event()).filter(lit(False)))
    empty_view = View("never", lambda read: read(BRONZE).filter(lit(False)))
    outcomes = refresh(flow.with_view(empty_view), database, count_rows=True)
    assert [(outcome.rows_read, outcome.rows_written) for outcome in outcomes] == [
        (0, 0)
    ] * 4


def test_daily_tasks_can_be_run_and_retried_individually(spark, database):
    source_df = feed(spark, event(), event(amount=None))
    for task_index, task in enumerate(DAILY_TASKS):
        for _ in range(2):
            run_daily_rebuild(source_df, database.name, database.root.uri, [task])
        table_names = {table.name for table in spark.catalog.listTables(database.name)}
        assert table_names == set(LAYERS[:task_index])
    assert layer_row_counts(database) == (2, 1, 1)


def test_synthetic_bronze_and_gold_totals_reconcile(spark, database):
    run_synthetic_rebuild(spark, database=database.name, storage_root=database.root.uri)
    bronze_totals = database.read(BRONZE).agg(count("*"), F.sum("amount")).first()
    gold_total = database.read(GOLD).agg(F.sum("total_amount")).first()[0]
    assert tuple(bronze_totals) == (10_000, pytest.approx(gold_total, abs=1e-6))


def test_synthetic_run_matches_feed_row_count(spark, sample_dir):
    feed_row_count = count_feed_rows(spark, sample_dir)
    stats_by_type = {
        row[0]: row[1:]
        for row in collect_tuples(synthetic_medallion_run(spark, sample_dir))
    }
    for first_id, event_type in enumerate(["view", "click", "purchase"]):
        ids = range(first_id, feed_row_count, 3)
        row_count, min_ts, max_ts, valid_count, total = stats_by_type.pop(event_type)
        assert row_count == len(ids) and row_count - 12 <= valid_count <= row_count
        assert [min_ts, max_ts] == [
            FIXED_RUN_TIME - timedelta(seconds=ids[i]) for i in (-1, 0)
        ]
        assert total == pytest.approx(50 * row_count, abs=175 * row_count**0.5)
    assert not stats_by_type
