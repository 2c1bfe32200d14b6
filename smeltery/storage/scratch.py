"""Temporary storage for intermediate results that survives executor loss, until the app exits."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from smeltery.storage.database import Database
from smeltery.storage.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 8 * 2**20

_scratch_databases: list[Database] = []
_materialized_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a folder in the shared checkpoint folder, deleted when the application exits."""
    folder = Location(spark, _get_shared_folder(spark)) / f"smeltery-{uuid.uuid4().hex}"
    folder.make_temporary_folder()
    return folder


def create_scratch_database(spark: SparkSession) -> Database:
    """Return a uniquely named database backed by a new scratch folder."""
    database = Database(
        spark, f"scratch_{uuid.uuid4().hex}", create_scratch_folder(spark).uri
    )
    _scratch_databases.append(database)
    return database


def drop_scratch_databases() -> None:
    """Drop this process's scratch databases, which would otherwise stay in a persistent catalog."""
    while _scratch_databases:
        _scratch_databases.pop().drop()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to a scratch folder, which survives executor loss."""
    if rows in _materialized_folders:
        return rows
    folder = create_scratch_folder(rows.sparkSession) / "rows"
    rows.write.parquet(folder.uri)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, with a broadcast hint if its files are small enough.

    Above `BROADCAST_LIMIT_BYTES` no hint is added, and the join shuffles both sides.
    """
    materialized_df = materialize(rows)
    return broadcast_if_small(materialized_df, _materialized_folders[materialized_df])


def broadcast_if_small(rows: DataFrame, folder: Location) -> DataFrame:
    """Add a broadcast hint to `rows` if their source folder is within `BROADCAST_LIMIT_BYTES`."""
    return broadcast(rows) if folder.size_bytes() <= BROADCAST_LIMIT_BYTES else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block; lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder := configured_folder or spark.sparkContext.getCheckpointDir():
        return folder
    if spark.sparkContext.master.startswith("local"):
        return f"file:{Path(tempfile.gettempdir())}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
