import json

import pytest

from smeltery import cli
from smeltery.operators.layers import BRONZE, GOLD, count_by
from smeltery.plans.flow import Flow, View
from tests.frames import collect_tuples


@pytest.fixture
def run(spark, database, monkeypatch):
    """Return a function that runs a CLI command against the test Spark session and database."""
    monkeypatch.setattr(cli, "get_session", lambda settings: spark)
    database_args = ["--database", database.name, "--storage-root", database.root.uri]
    return lambda *args: cli.main(
        [*map(str, args), *([] if args[0] == "query" else database_args)]
    )


def broken_flow(source):
    return Flow([View("counts", lambda read: count_by(read("nowhere")))])


def test_daily_job_accepts_synthetic_input_or_renamed_columns(
    run, database, awkward_dir, capsys
):
    assert run("daily", "--synthetic", 30, "--run-time", "2025-01-01") == 0
    assert database.read(BRONZE).count() == 30
    rename_args = [
        "--rename=event_id=id",
        "--rename=value=amount",
        "--rename=ts=event_ts",
    ]
    assert run("daily", "--source", f"{awkward_dir}/events.parquet", *rename_args) == 0
    assert run("show", GOLD) == 0 and "purchase" in capsys.readouterr().out
    assert run("superseded") == 0 and len(capsys.readouterr().out.splitlines()) == 3
    assert run("drop-database") == 0 and not database.table(GOLD).exists()


def test_dry_run_fails_for_invalid_flow(run, capsys):
    assert run("views", "dry-run", "--synthetic") == 0
    assert (
        run("views", "dry-run", "--synthetic", "--flow", f"{__name__}:broken_flow") == 2
    )
    assert "nowhere" in capsys.readouterr().err


def test_run_reports_row_counts(run, capsys):
    assert run("views", "run", "--synthetic", 5, "--only", BRONZE, "--count-rows") == 0
    assert "5 rows read, 5 written" in capsys.readouterr().out


def test_landed_file_can_be_used_as_marker_or_input(run, database, tmp_path, capsys):
    landing = tmp_path / "incoming"
    landing.mkdir()
    (landing / "a.json").write_text(json.dumps({"event_type": "view", "amount": 2}))
    assert run("on-marker", "--landing", landing, "--synthetic", 3) == 0
    assert capsys.readouterr().out == "refreshed\n"
    assert run("ingest", "--landing", landing) == 2
    assert run("ingest", "--landing", landing, "--full") == 0
    assert collect_tuples(database.read(GOLD), "total_amount") == [(2.0,)]


@pytest.mark.parametrize("job", cli.STREAMS)
def test_every_streaming_job_starts(run, database, empty_dir, job):
    assert run("stream", job, "--data", empty_dir, "--batch-bytes", 1000) == 0
    assert database.tables()


def test_revisions_are_merged_into_seeded_bronze(run, database, awkward_dir):
    assert run("seed-bronze", "--synthetic", 1000) == 0
    assert run("stream", "merge-revisions", "--data", awkward_dir) == 0
    is_revised = [
        revision_id is not None
        for (revision_id,) in collect_tuples(database.read(BRONZE), "revision_id")
    ]
    assert any(is_revised) and not all(is_revised)


def test_expire_empties_bronze_and_retains_gold(run, database, sample_dir):
    assert run("expire", "--keep-days", 14) == 2
    assert run("stream", "expiring-medallion", "--data", sample_dir) == 0
    gold_count = database.read(GOLD).count()
    assert run("expire", "--keep-days", 14, "--run-time", "2100-01-01") == 0
    assert (
        database.read(BRONZE).isEmpty()
        and database.read(GOLD).count() == gold_count > 0
    )


def test_query_writes_result_to_output_path(spark, run, sample_dir, tmp_path):
    output = tmp_path / "result"
    assert (
        run("query", "medallion_refresh", "--data", sample_dir, "--output", output) == 0
    )
    assert spark.read.parquet(str(output)).count() == 5
