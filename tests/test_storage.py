import re
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

import smeltery
from smeltery.storage import Database, scratch
from smeltery.storage.catalog import Layout
from tests.frames import collect_multiset, make_df

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def ids(df):
    return sorted(row.id for row in df.collect())


def reset_catalog(database):
    """Drop the catalog entries to simulate a new process with an empty in-memory catalog."""
    database.spark.sql(f"DROP DATABASE {database.name} CASCADE")


@pytest.fixture
def table(database):
    return database.table("numbers")


@pytest.fixture
def by_day(spark, table):
    df = make_df(spark, "id INT, day DATE", [(1, MONDAY), (2, TUESDAY), (3, None)])
    table.replace(df, partition_by=["day"], comment="By day")
    return table


def test_replace_overwrites_data_and_registers_table_in_catalog(spark, database, table):
    table.replace(spark.range(3))
    table.replace(spark.range(5, 7))
    assert ids(spark.table(f"{database.name}.numbers")) == [5, 6]
    assert [entry.name for entry in spark.catalog.listTables(database.name)] == [
        "numbers"
    ]


def test_replace_updates_schema_and_preserves_comment(spark, table):
    comment = "It's a \\ ${comment}"
    table.replace(spark.range(1), comment=comment)
    for columns in (["id", "'x' AS added"], ["'y' AS id"], ["1 AS other", "id"]):
        df = spark.range(1).selectExpr(*columns)
        table.replace(df)
        assert (table.read().dtypes, collect_multiset(table.read())) == (
            df.dtypes,
            collect_multiset(df),
        )
        assert table.comment() == comment


def test_failed_write_preserves_existing_data(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(ArithmeticException):
        table.replace(spark.range(100).selectExpr("1 div (id - 99) AS id"))
    assert ids(table.read()) == [0, 1, 2]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(table.read().filter("id > 0"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [1, 2])


def test_replace_is_visible_to_other_sessions(spark, database, table):
    table.replace(spark.range(1))
    other_session_db = Database(spark.newSession(), database.name, database.root.uri)
    assert ids(other_session_db.read("numbers")) == [0]
    table.replace(spark.range(2))
    assert ids(other_session_db.read("numbers")) == [0, 1]


def test_stale_write_does_not_overwrite_newer_write(spark, table):
    earlier_start = table.next_start()
    table.replace(spark.range(2))
    stale_write = table.replace(spark.range(1), started=earlier_start)
    assert (ids(table.read()), ids(stale_write.rows())) == ([0, 1], [0])


def test_latest_write_wins_despite_clock_skew(spark, table):
    table.replace(spark.range(1), started=table.next_start() * 2)
    table.replace(spark.range(2))
    assert ids(table.read()) == [0, 1]


def test_tagged_write_is_idempotent_until_table_is_dropped(spark, table):
    tag = "run 1/2: 2025-03-03T00:00.5"
    assert table.replace(spark.range(1), tag=tag) == table.replace(
        spark.range(2), tag=tag
    )
    assert ids(table.read()) == [0]
    table.drop()
    table.replace(spark.range(2), tag=tag)
    assert ids(table.read()) == [0, 1]


def test_replace_overwrites_spark_managed_table(spark, database, table):
    database.create()
    spark.range(9).write.format("json").saveAsTable(f"{database.name}.numbers")
    table.replace(spark.range(1))
    assert ids(table.read()) == [0]


def test_replace_partitions_changes_only_written_or_cleared_partitions(spark, by_day):
    by_day.replace_partitions(
        make_df(spark, "id INT, day DATE", [(4, None)]), clear=[TUESDAY]
    )
    assert collect_multiset(by_day.read()) == {(1, MONDAY): 1, (4, None): 1}


def test_retried_partition_write_does_not_overwrite_newer_write(spark, by_day):
    for row_id in (4, 5, 4):
        df = make_df(spark, "id INT, day DATE", [(row_id, MONDAY)])
        by_day.replace_partitions(df, tag=f"load {row_id}")
    assert ids(by_day.read()) == [2, 3, 5]


def test_replace_overwrites_all_partitions(spark, by_day):
    by_day.replace(
        make_df(spark, "id INT, day DATE", [(4, MONDAY)]), partition_by=["day"]
    )
    assert ids(by_day.read()) == [4]


def test_partition_values_support_special_characters(spark, table):
    df = make_df(
        spark, "id INT, p STRING", [(1, "a/b=c"), (2, "it's 100%"), (3, "x:y")]
    )
    table.replace(df, partition_by=["p"])
    table.replace_partitions(df.withColumn("id", col("id") + 3))
    assert collect_multiset(table.read()) == {
        (4, "a/b=c"): 1,
        (5, "it's 100%"): 1,
        (6, "x:y"): 1,
    }


def test_replace_partitions_allows_new_columns_but_rejects_type_changes(spark, by_day):
    by_day.replace_partitions(
        make_df(spark, "id INT, day DATE, note STRING", [(4, None, "new")])
    )
    assert collect_multiset(by_day.read(), "id", "note") == {
        (1, None): 1,
        (2, None): 1,
        (4, "new"): 1,
    }
    with pytest.raises(ValueError, match="stored as int"):
        by_day.replace_partitions(make_df(spark, "id STRING, day DATE", [("5", None)]))


def test_catalog_recovery_restores_tables_except_dropped_ones(spark, database, by_day):
    by_day.replace_partitions(
        make_df(spark, "id INT, day DATE, note STRING", [(4, None, "new")])
    )
    by_day.replace_partitions(make_df(spark, "id INT, day DATE", []), clear=[TUESDAY])
    database.table("dropped").replace(spark.range(1))
    database.table("dropped").drop()
    reset_catalog(database)
    assert collect_multiset(by_day.read(), "id", "note") == {
        (1, None): 1,
        (4, "new"): 1,
    }
    assert by_day.comment() == "By day"
    assert not database.table("dropped").exists()


def test_prepare_keeps_compatible_table_and_rejects_layout_mismatch(by_day):
    schema = by_day.read().schema
    by_day.prepare(Layout(schema, ("day",)))
    assert ids(by_day.read()) == [1, 2, 3]
    with pytest.raises(ValueError, match="another job"):
        by_day.prepare(Layout(schema))


def test_superseded_folders_contain_exactly_the_unreferenced_files(
    spark, by_day, tmp_path
):
    by_day.replace(by_day.read(), partition_by=["day"])
    by_day.replace_partitions(make_df(spark, "id INT, day DATE", [(4, MONDAY)]))
    folders = [Path(uri.removeprefix("file:")) for uri in by_day.superseded_folders()]
    superseded_files = {
        file for folder in folders for file in folder.rglob("*.parquet")
    }
    active_files = {
        Path(uri.removeprefix("file://")) for uri in by_day.read().inputFiles()
    }
    assert (
        len(superseded_files) == 4
        and superseded_files == set(tmp_path.rglob("*.parquet")) - active_files
    )


def test_failed_write_folder_is_superseded_only_after_grace_period(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(ArithmeticException):
        table.replace(spark.range(100).selectExpr("1 div (id - 99) AS id"))
    assert table.superseded_folders() == []
    assert len(table.superseded_folders(longest_write=timedelta(0))) == 1


def test_only_storage_package_uses_classic_spark_apis():
    package_dir = Path(smeltery.__file__).parent
    classic_api_pattern = re.compile(r"sparkContext|\.rdd\b|_jvm|_jsc|_jdf")
    matching_files = [
        file
        for file in package_dir.rglob("*.py")
        if classic_api_pattern.search(file.read_text())
    ]
    assert {file.parent.name for file in matching_files} == {"storage"}


def test_drop_database_removes_tables_and_is_idempotent(spark, database, table):
    table.replace(spark.range(1))
    database.drop()
    database.drop()
    assert not table.exists() and not spark.catalog.databaseExists(database.name)


def test_root_path_supports_spaces_and_quotes(spark, database, tmp_path):
    table = Database(spark, database.name, str(tmp_path / "it's a root")).table(
        "numbers"
    )
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert ids(table.read()) == [0, 1]


@pytest.mark.parametrize("name", ["", "a.b", "a`b", "../up", "_hidden"])
def test_rejects_invalid_table_names(database, name):
    with pytest.raises(ValueError, match="not a valid name"):
        database.table(name)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
