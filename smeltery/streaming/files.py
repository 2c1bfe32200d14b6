"""Incrementally ingest JSON Lines files from a landing folder, loading each file exactly once."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from smeltery.operators.decoding import decode_records
from smeltery.operators.distribution import repartition_small_scan
from smeltery.sources.datasets import EVENT_SCHEMA
from smeltery.sources.landing import Landing, LandingFolder, is_json
from smeltery.storage import Database
from smeltery.storage.loose_files import FILE_SCHEMA, FILE_COLUMNS
from smeltery.streaming.job import Batch, Checkpoint, Job, PolledJob, StreamJob
from smeltery.streaming.layers import (
    STANDARD_LAYERS,
    UpperLayers,
    bronze_job,
    medallion_job,
)
from smeltery.streaming.sinks import append, append_layout

LOADED_FILES = "loaded_files"

_LINE_SCHEMA = "object_key STRING, landed_ts TIMESTAMP, line STRING"

Decoder = Callable[[DataFrame], DataFrame]


def lines_job(
    landing: Landing, decode: Decoder, build_job: Callable[[DataFrame], StreamJob]
) -> Job:
    """Build a job over a landing folder's decoded lines using `build_job`.

    Decoding is deferred to each micro-batch, so a batch with few files isn't decoded by one task.
    """
    if isinstance(landing, LandingFolder):
        empty_df = landing.spark.createDataFrame([], _LINE_SCHEMA)
        return _loose_files_job(build_job(decode(empty_df)), landing, decode)
    lines = landing.lines()
    job = build_job(decode(lines))

    def write_batch(batch: Batch) -> None:
        job.store(replace(batch, rows=decode(repartition_small_scan(batch.rows))))

    return replace(job, rows=lines, store=write_batch)


def consume_job(
    landing: Landing, database: Database, progress: str | None = None
) -> Job:
    """Build a job that appends each landed file to bronze exactly once, even across restarts."""
    job = lines_job(
        landing, _parse_events, lambda events: bronze_job(events, database, progress)
    )
    return replace(job, name="consume_files")


def ingest_job(
    landing: Landing,
    database: Database,
    progress: str | None = None,
    schema: StructType = EVENT_SCHEMA,
    upper: UpperLayers = STANDARD_LAYERS,
    origin: Sequence[str] = (),
) -> Job:
    """Build a job that appends each landed file to bronze exactly once and updates silver and gold.

    Fields may be added to `schema` between runs. The table schemas evolve without reprocessing old
    files, so existing rows have nulls in the new columns. `origin` lists the source file metadata
    columns to keep in bronze and silver: `object_key`, `landed_ts` or both.
    """
    job = lines_job(
        landing,
        lambda lines: _parse_events(lines, schema, origin),
        lambda events: medallion_job(events, database, progress, upper),
    )
    return replace(job, name="ingest_files")


def _loose_files_job(
    job: StreamJob, folder: LandingFolder, decode: Decoder
) -> PolledJob:
    """Adapt a job to poll a folder, tracking loaded files in a table rather than in memory.

    Each batch's offset is the name of a manifest listing its files. A run processes only the files
    present when it starts, and archives them only after all its batches are written to every table.
    """
    loaded_files = job.database.table(LOADED_FILES)
    spark = folder.spark

    def poll(checkpoint: Checkpoint) -> None:
        current_files = folder.files()
        manifest_folder = checkpoint.folder / "files"

        def write_next_manifest(_: str | None) -> str | None:
            new_files = current_files.filter(is_json()).join(
                loaded_files.read(), FILE_COLUMNS, "left_anti"
            )
            if (batch_files := folder.first_batch(new_files)) is None:
                return None
            batch_files.write.parquet(
                (manifest_folder / (manifest_name := uuid.uuid4().hex)).uri
            )
            return manifest_name

        def read_manifest(_: str | None, manifest_name: str) -> DataFrame:
            return spark.read.schema(FILE_SCHEMA).parquet(
                (manifest_folder / manifest_name).uri
            )

        for batch in checkpoint.batches(write_next_manifest, read_manifest):
            # Files are archived only after the last write, so a replayed batch can still read them.
            job.store(replace(batch, rows=decode(folder.lines(batch.rows))))
            append(loaded_files, batch.rows, batch)
        folder.clear(current_files)

    loaded_files_layout = append_layout(
        spark.createDataFrame([], FILE_SCHEMA), "Landed files that have been loaded"
    )
    layouts = {**job.layouts, LOADED_FILES: loaded_files_layout}
    return PolledJob(
        job.name, job.database, layouts, job.progress, job.partners, poll=poll
    )


def _parse_events(
    lines: DataFrame, schema: StructType = EVENT_SCHEMA, origin: Sequence[str] = ()
) -> DataFrame:
    """Parse each line into one row. Malformed lines produce nulls instead of failing the load."""
    return decode_records(lines, "line", schema).select(*schema.fieldNames(), *origin)
