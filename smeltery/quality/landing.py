"""Audits of the files in the object store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, size, struct, when

from smeltery.functions import json_tokens
from smeltery.operators.decoding import explode_json_fields
from smeltery.operators.distribution import (
    repartition_small_scan,
    with_group_aggregates,
)
from smeltery.operators.time_joins import with_min_upcoming_value
from smeltery.quality.timeliness import filter_successful_runs
from smeltery.sources.datasets import EVENT_COLUMNS
from smeltery.sources.landing import (
    in_landing_folder,
    is_blank,
    is_loadable,
    read_loadable_lines,
    split_lines,
)
from smeltery.storage.scratch import materialize


def build_file_manifest(files_df: DataFrame) -> DataFrame:
    """Return each file's size, line counts and the earlier upload it duplicates, if any.

    Among non-empty files with identical content, the original is the first to land, with ties
    broken by lowest key. Contents are read once and compared by SHA-256, so only digests are
    shuffled.
    """
    non_blank_lines = F.filter(split_lines("body"), lambda line: ~is_blank(line))
    malformed_lines = F.filter("lines", lambda line: json_tokens.record(line).isNull())
    with_lines_df = repartition_small_scan(files_df).withColumn(
        "lines", non_blank_lines
    )
    file_stats_df = with_lines_df.select(
        "object_key",
        is_loadable().alias("is_loadable"),
        octet_length("body").cast("long").alias("size_bytes"),
        size("lines").cast("long").alias("line_count"),
        size(malformed_lines).cast("long").alias("broken_lines"),
        "landed_ts",
        sha2("body", 256).alias("digest"),
    )
    aggregates = {"original": (F.min, struct("landed_ts", "object_key"))}
    original_key = col("original.object_key")
    is_duplicate = (col("size_bytes") > 0) & (original_key != col("object_key"))
    return (
        with_group_aggregates(
            materialize(file_stats_df), ["digest"], "object_key", aggregates
        )
        .withColumn("duplicate_of", when(is_duplicate, original_key))
        .drop("landed_ts", "digest", "original")
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Return counts and first/last seen times by top-level field and JSON type (loadable files)."""
    fields_df = explode_json_fields(
        repartition_small_scan(read_loadable_lines(files_df)), "line"
    )
    file_counts_df = fields_df.groupBy(
        "field_name", "json_kind", "object_key", "landed_ts"
    ).count()
    return file_counts_df.groupBy("field_name", "json_kind").agg(
        F.sum("count").alias("line_count"),
        count("*").alias("file_count"),
        F.min("landed_ts").alias("first_landed_ts"),
        F.max("landed_ts").alias("last_landed_ts"),
        col("field_name").isin(*EVENT_COLUMNS).alias("is_declared"),
    )


def audit_cleanup(
    files_df: DataFrame, runs_df: DataFrame, job_name: str = "on_file"
) -> DataFrame:
    """Return the run that deleted each landing folder file and whether the file was processed.

    Intended for a job that empties the whole folder on success. That cleanup also deletes files of
    other formats and files that landed after the run listed its input.
    """
    cleanups_df = filter_successful_runs(runs_df, job_name).withColumn(
        "cleanup", struct("finished_ts", "run_id", "started_ts")
    )
    landed_df = files_df.filter(in_landing_folder()).select("object_key", "landed_ts")
    status = (
        when(col("cleanup").isNull(), "pending")
        .when(~is_loadable(), "not_json")
        .when(col("landed_ts") > col("cleanup.started_ts"), "landed_mid_run")
        .otherwise("processed")
    )
    return with_min_upcoming_value(
        landed_df, "landed_ts", cleanups_df, "finished_ts", "cleanup"
    ).select("object_key", "cleanup.run_id", status.alias("verdict"))
