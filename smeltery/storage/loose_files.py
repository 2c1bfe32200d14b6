"""List, read and move a folder's files on the executors, regardless of file name.

Spark's built-in readers skip names starting with `_` or `.`, and keep the listing in one process.
These tasks use PyArrow instead, so the folder may be on a shared disk, HDFS, S3, GCS or Azure.
"""

import io
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence

from smeltery.storage.cluster import core_count
from smeltery.storage.files import Location
from smeltery.storage.scratch import materialize

# All three columns identify a file, so a re-upload under the same name counts as a new file.
FILE_SCHEMA = "object_key STRING, modified_micros BIGINT, size_bytes BIGINT"
FILE_COLUMNS = ["object_key", "modified_micros", "size_bytes"]
SPLIT_BYTES = 2**26

_READ_BYTES = 2**22
_FILES_PER_TASK = 256

# Pickle this module by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for an absolute, unescaped Hadoop URI."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def list_files(folder: Location) -> DataFrame:
    """Return a materialized, recursive listing of a folder's files, with schema `FILE_SCHEMA`.

    `object_key` is the path relative to `folder`. The subfolders at each depth are listed in
    parallel. A missing folder gives an empty result.
    """
    uri = folder.qualified().uri

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for row in _iter_rows(batches):
            selector = FileSelector(
                posixpath.join(root, row["object_key"]), allow_not_found=True
            )
            if entries := file_system.get_file_info(selector):
                yield pa.RecordBatch.from_pylist(
                    [_to_file_record(entry, root) for entry in entries]
                )

    folders = folder.spark.range(1, numPartitions=1).select(lit("").alias("object_key"))
    listings = []
    while True:
        listings.append(
            materialize(
                folders.mapInArrow(list_entries, f"{FILE_SCHEMA}, is_folder BOOLEAN")
            )
        )
        folders = listings[-1].filter("is_folder")
        if not (folder_count := folders.count()):
            return (
                reduce(DataFrame.union, listings)
                .filter("NOT is_folder")
                .drop("is_folder")
            )
        folders = folders.repartition(min(folder_count, core_count(folder.spark)))


def read_text(
    folder: Location, files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the listed files as text, with one `block` of a few megabytes of whole lines per row.

    Large files are split across tasks, and each task reads the lines that start in its split.
    """
    uri = folder.qualified().uri

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for split in _iter_rows(batches):
            with file_system.open_input_file(
                posixpath.join(root, split["object_key"])
            ) as file:
                end = min(split["start"] + split_bytes, split["size_bytes"])
                for block in _read_line_blocks(
                    io.BufferedReader(file), split["start"], end
                ):
                    yield pa.RecordBatch.from_pylist([{**split, "block": block}])

    offsets = sequence(lit(0), col("size_bytes") - 1, lit(split_bytes))
    splits = files.filter("size_bytes > 0").select(
        *FILE_COLUMNS, explode(offsets).alias("start")
    )
    block_schema = f"{FILE_SCHEMA}, start BIGINT, block BINARY"
    blocks_df = _repartition_work(splits, files, split_bytes).mapInArrow(
        read_blocks, block_schema
    )
    return blocks_df.select(*FILE_COLUMNS, col("block").cast("string"))


def move_files(folder: Location, files: DataFrame, archive: Location) -> None:
    """Move the listed files to a new subfolder of `archive`, except any modified since listing."""
    uri = folder.qualified().uri
    target_uri = (archive.qualified() / uuid.uuid4().hex).uri
    if f"{target_uri}/".startswith(f"{uri}/") or not folder.shares_store_with(archive):
        raise ValueError(
            "the archive must be on the folder's file system, but outside the folder"
        )

    def move_unchanged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, root), (_, target_root) = resolve_filesystem(
            uri
        ), resolve_filesystem(target_uri)
        for file in _iter_rows(batches):
            source_path, target_path = (
                posixpath.join(base, file["object_key"]) for base in (root, target_root)
            )
            if (
                _to_file_record(file_system.get_file_info(source_path), root).items()
                >= file.items()
            ):
                file_system.create_dir(posixpath.dirname(target_path))
                file_system.move(source_path, target_path)
        yield from ()

    _repartition_work(files.select(FILE_COLUMNS), files, SPLIT_BYTES).mapInArrow(
        move_unchanged, FILE_SCHEMA
    ).count()


def _repartition_work(
    work_df: DataFrame, files: DataFrame, bytes_per_task: int
) -> DataFrame:
    file_count, total_bytes = files.agg(
        count("*"), coalesce(F.sum("size_bytes"), lit(0))
    ).first()
    min_tasks = min(file_count, core_count(files.sparkSession))
    return work_df.repartition(
        max(1, min_tasks, file_count // _FILES_PER_TASK, total_bytes // bytes_per_task)
    )


def _read_line_blocks(file: io.BufferedReader, start: int, end: int) -> Iterator[bytes]:
    """Yield blocks of the whole lines that start in the byte range [`start`, `end`)."""
    if start:
        file.seek(start - 1)
        file.readline()
    while (remaining := end - file.tell()) > 0 and (
        block := file.read(min(remaining, _READ_BYTES))
    ):
        yield block if block.endswith(b"\n") else block + file.readline()


def _to_file_record(entry: FileInfo, root: str) -> dict:
    return {
        "object_key": posixpath.relpath(entry.path, root),
        "modified_micros": (entry.mtime_ns or 0) // 1000,
        "size_bytes": entry.size or 0,
        "is_folder": entry.type == FileType.Directory,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
