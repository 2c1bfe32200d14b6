"""Tests for ingesting, archiving and draining files in a landing folder."""

import os

import pytest
from pyspark.sql.types import StructType

from smeltery.operators.layers import BRONZE, GOLD, LAYERS, SILVER
from smeltery.sources.datasets import EVENT_SCHEMA, LANDED_FILES
from smeltery.sources.landing import LandingFolder
from smeltery.storage.files import Location
from smeltery.storage.loose_files import list_files, move_files, read_text
from smeltery.streaming.files import consume_job, ingest_job
from smeltery.streaming.layers import UpperLayers
from smeltery.streaming.queries import consume_once
from smeltery.streaming.summaries import StoredSummary
from tests.comparison import assert_same_rows
from tests.frames import collect_multiset, collect_tuples
from tests.inbox import line


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "100% incoming"
    (folder / "deep").mkdir(parents=True)
    return folder


def list_file_names(folder):
    return sorted(path.name for path in folder.rglob("*") if path.is_file())


def test_json_files_are_ingested_once_and_other_files_ignored(
    spark, database, landing, tmp_path
):
    job = ingest_job(
        LandingFolder(spark, str(landing)), database, str(tmp_path / "progress")
    )
    # The malformed line is synthetic test data.
    (landing / "a (1).json").write_bytes(
        f"{line(1)}\r\n \t\r\nnot\rjson\n{line(1)}".encode()
    )
    (landing / "empty.json").touch()
    for ignored_name in ("b.txt", "b.JSON", "b.json.tmp"):
        (landing / ignored_name).write_text(line(9))
    job.run()
    (landing / "deep" / "moved.json").write_text(line(2))
    os.utime(landing / "deep" / "moved.json", (1e9, 1e9))
    job.run()
    job.run()
    assert collect_multiset(database.read(BRONZE), "id") == {
        (1,): 2,
        (2,): 1,
        (None,): 1,
    }
    assert collect_multiset(database.read(SILVER), "id") == {(1,): 2, (2,): 1}
    assert collect_tuples(database.read(GOLD), "event_count", "total_amount") == [
        (3, 4.5)
    ]
    assert len([path for path in landing.rglob("*") if path.is_file()]) == 6


def test_landing_folder_and_landed_files_dataset_produce_same_bronze(
    spark, database, sample_dir, tmp_path
):
    for key, body in collect_tuples(
        LANDED_FILES.read(spark, sample_dir), "object_key", "body"
    ):
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(body.encode())
    consume_job(LandingFolder(spark, str(tmp_path / "incoming")), database).run()
    assert_same_rows(
        database.read(BRONZE).drop("batch_id"), consume_once(spark, sample_dir)
    )


def test_schema_evolution_adds_column_to_all_layers_without_backfill(
    spark, database, landing
):
    folder = LandingFolder(spark, str(landing))
    (landing / "old.json").write_text(line(1, channel="web"))
    ingest_job(folder, database).run()
    (landing / "new.json").write_text(line(2, channel="web"))
    evolved_schema = StructType([*EVENT_SCHEMA]).add("channel", "string")
    layers_by_channel = UpperLayers(keys=["event_type", "channel"])
    ingest_job(folder, database, schema=evolved_schema, upper=layers_by_channel).run()
    for layer in LAYERS:
        assert collect_multiset(database.read(layer), "channel") == {
            (None,): 1,
            ("web",): 1,
        }


def test_files_spark_treats_as_hidden_are_ingested(spark, database, landing):
    object_keys = ["a.json", "_b.json", ".c.json", "_d/e.json", "{f}*.json"]
    (landing / "_d").mkdir()
    for key in object_keys:
        (landing / key).write_text(line(1))
    ingest_job(
        LandingFolder(spark, str(landing)), database, origin=["object_key"]
    ).run()
    assert collect_multiset(database.read(SILVER), "object_key") == {
        (key,): 1 for key in object_keys
    }


def test_backlog_is_ingested_in_multiple_batches(spark, database, landing):
    for event_id in range(10, 22):
        (landing / f"{event_id}.json").write_text(line(event_id))
    consume_job(
        LandingFolder(spark, str(landing), batch_bytes=6 * len(line(10))), database
    ).run()
    assert sorted(collect_tuples(database.read(BRONZE), "id")) == [
        (event_id,) for event_id in range(10, 22)
    ]
    assert len(collect_multiset(database.read(BRONZE), "batch_id")) > 1


def test_only_consumed_files_are_archived(spark, database, landing, tmp_path):
    archive = tmp_path / "archive"
    job = consume_job(LandingFolder(spark, str(landing), str(archive)), database)
    (landing / "notes.txt").write_text(line(9))
    for event_id in (1, 2):
        (landing / "same name.json").write_text(line(event_id))
        job.run()
    assert (list_file_names(landing), list_file_names(archive)) == (
        ["notes.txt"],
        ["same name.json"] * 2,
    )
    assert collect_multiset(database.read(BRONZE), "id") == {(1,): 1, (2,): 1}


def test_drain_clears_folder_only_on_success_and_keeps_concurrent_uploads(
    spark, database, landing, tmp_path, monkeypatch
):
    folder = LandingFolder(spark, str(landing), str(tmp_path / "archive"), drain=True)
    job = ingest_job(folder, database)
    original_add = StoredSummary.add

    def crash(*_):
        raise OSError("crash made up for the test")

    def add_with_concurrent_upload(*args):
        (landing / "late.json").write_text(line(2))
        original_add(*args)

    (landing / "notes.txt").touch()
    job.run()
    (landing / "early.json").write_text(line(1))
    monkeypatch.setattr(StoredSummary, "add", crash)
    with pytest.raises(OSError, match="made up"):
        job.run()
    assert list_file_names(landing) == ["early.json", "notes.txt"]
    for add_fn, remaining_files in (
        (add_with_concurrent_upload, ["late.json"]),
        (original_add, []),
    ):
        monkeypatch.setattr(StoredSummary, "add", add_fn)
        job.run()
        assert list_file_names(landing) == remaining_files
    assert collect_multiset(database.read(BRONZE), "id") == {(1,): 1, (2,): 1}
    assert collect_tuples(database.read(GOLD), "event_count") == [(2,)]


@pytest.mark.parametrize("split_bytes", [3, 7, 1000])
def test_input_splits_contain_each_complete_line_exactly_once(
    spark, landing, split_bytes
):
    lines = ["é1\r\n", "\n", "a longer line\n", "22\n", "no ending"]
    (landing / "text").write_bytes("".join(lines).encode())
    folder = Location(spark, str(landing))
    blocks = collect_tuples(read_text(folder, list_files(folder), split_bytes), "block")
    assert sorted(
        block_line for (block,) in blocks for block_line in block.splitlines(True)
    ) == sorted(lines)


def test_file_modified_after_listing_is_not_moved(spark, landing, tmp_path):
    for name in ("same", "changed"):
        (landing / name).touch()
    folder = Location(spark, str(landing))
    listed_files = list_files(folder)
    (landing / "changed").write_text("new")
    with pytest.raises(ValueError, match="outside the folder"):
        move_files(folder, listed_files, folder / "archive")
    move_files(folder, listed_files, Location(spark, str(tmp_path / "archive")))
    assert list_file_names(landing) == ["changed"]
