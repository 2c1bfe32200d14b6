"""Read and write WARC archives as a DataFrame with one row per record chunk.

Reads and writes are streamed chunk by chunk, so a record can exceed a task's memory or Spark's row
size limit. See `warc_format.Chunk` for the columns. Tasks open the archives directly through
PyArrow, so any file system it supports works: shared disks, HDFS, S3, GCS or Azure.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, first, get, lit, lower, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.batches import map_batches, slice_batches
from smeltery.llm.warc_format import Chunk, WarcError, read_archive, write_record
from smeltery.storage.files import Location
from smeltery.storage.loose_files import list_files, resolve_filesystem

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**28

_CHUNK_SCHEMA = """
    record_id string, chunk_number int, payload_bytes long,
    headers array<struct<name: string, value: string>>, http_head binary, data binary,
    is_last boolean, running_sha1 string, digest_ok boolean"""
_WRITE_COLUMNS = [name for name in Chunk._fields if name not in Chunk._field_defaults]
_MANIFEST_NAME = "manifest"
_BATCH_BYTES = 2**22
_BATCH_ROWS = 2**10
_BUFFER_BYTES = 2**18


def write_archives(
    chunks_df: DataFrame,
    directory: str,
    *,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int = 4,
) -> DataFrame:
    """Write chunk rows to a new directory and return each archive's `uri`, `records` and `bytes`.

    The writer rolls over to a new archive once the current one reaches `archive_bytes`. Rows are
    repartitioned and sorted by record unless `in_order` is set. Duplicate chunks are written once,
    and a record with a missing chunk fails the job.

    Each task attempt writes its own files, and Spark commits a manifest listing only the files from
    successful attempts. Orphaned files from a lost executor are therefore never read.
    """
    spark = chunks_df.sparkSession
    root = Location(spark, directory).qualified()
    base_uri = root.uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for _, record in groupby(
                _batches_to_chunks(batches), attrgetter("record_id")
            )
        )
        for first_record in records:
            uri = f"{base_uri}/{uuid.uuid4().hex}.warc.gz"
            file_system, path = resolve_filesystem(uri)
            with file_system.open_output_stream(path, None, _BUFFER_BYTES) as file:
                for n_records, record in enumerate(
                    chain([first_record], records), start=1
                ):
                    write_record(file, record, gzip_level)
                    if (size := file.tell()) >= archive_bytes:
                        break
            yield pa.record_batch(
                {"uri": [uri], "records": [n_records], "bytes": [size]}
            )

    output_df = chunks_df.select(*_WRITE_COLUMNS)
    if not in_order:
        output_df = output_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_number"
        )
    manifest_df = map_batches(
        output_df, write_partition, "uri string, records long, bytes long"
    )
    manifest_df.write.parquet((root / _MANIFEST_NAME).uri)
    return list_archives(spark, directory)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return each archive's `uri` from the directory's manifest, falling back to a recursive listing."""
    root = Location(spark, directory).qualified()
    if (root / _MANIFEST_NAME).exists():
        return spark.read.parquet((root / _MANIFEST_NAME).uri)
    files_df = list_files(root).where(col("object_key").rlike(r"\.warc(\.gz)?\z"))
    uri = concat(lit(f"{root.uri}/"), "object_key")
    return files_df.select(uri.alias("uri"), col("size_bytes").alias("bytes"))


def read_chunks(
    archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES, *, with_data: bool = True
) -> DataFrame:
    """Read the archive at each `uri` into chunk rows, using roughly one task per archive.

    Payloads are always read and hashed, but the `data` column is included only if `with_data` is
    set. A corrupt archive fails the job with an error that includes its URI.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk must hold at least one byte")
    chunk_schema = StructType.fromDDL(_CHUNK_SCHEMA)
    row_type = pa.struct(to_arrow_schema(chunk_schema))
    output_columns = [name for name in Chunk._fields if with_data or name != "data"]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            for chunks in _batch_chunks(_read_archive_chunks(uri, chunk_bytes)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(chunks, row_type)
                ).select(output_columns)

    uris_df = archives_df.select("uri").dropna().distinct()
    output_schema = StructType([chunk_schema[name] for name in output_columns])
    return uris_df.repartition(max(uris_df.count(), 1)).mapInArrow(
        read_partition, output_schema
    )


def summarize_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row of metadata per `record_id`, taken from the record's first and last chunks."""
    is_first = col("chunk_number") == 0
    is_last = col("is_last")

    def first_where(condition: Column, column_name: str) -> Column:
        return first(when(condition, col(column_name)), ignorenulls=True)

    return (
        chunks_df.where(is_first | is_last)
        .groupBy("record_id")
        .agg(
            first_where(is_first, "headers").alias("headers"),
            first_where(is_first, "http_head").alias("http_head"),
            first_where(is_first, "payload_bytes").alias("payload_bytes"),
            (first_where(is_last, "chunk_number") + 1).alias("n_chunks"),
            first_where(is_last, "running_sha1").alias("payload_sha1"),
            first_where(is_last, "digest_ok").alias("digest_ok"),
        )
    )


def get_header(name: str) -> Column:
    """Return the first value for `name` (case-insensitive) in the `headers` column, or null if absent."""
    matches = F.filter("headers", lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def _batches_to_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in slice_batches(batches):
        for row in batch.to_pylist():
            headers = [
                (field["name"], field["value"]) for field in row.pop("headers") or ()
            ]
            yield Chunk(headers=headers, **row)


def _read_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    file_system, path = resolve_filesystem(uri)
    with file_system.open_input_stream(path, compression=None) as file:
        try:
            yield from read_archive(io.BufferedReader(file, _BUFFER_BYTES), chunk_bytes)
        except WarcError as error:
            raise WarcError(f"{uri}: {error}") from error


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    batch, size = [], 0
    for chunk in chunks:
        batch.append(chunk)
        size += len(chunk.data)
        if size >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
