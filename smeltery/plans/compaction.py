"""Compact small landed files into one bronze table with a few large files per event day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, pmod, xxhash64

from smeltery.functions import utc
from smeltery.operators.decoding import decode_records
from smeltery.operators.distribution import (
    get_shuffle_partitions,
    repartition_small_scan,
)
from smeltery.operators.layers import BRONZE, LAYER_COMMENTS
from smeltery.sources.datasets import EVENT_COLUMNS
from smeltery.sources.landing import read_loadable_lines
from smeltery.storage import Database
from smeltery.storage.scratch import cached, materialize_lookup

ROWS_PER_FILE = 5_000_000


def compact_landed_files(
    files_df: DataFrame, database: Database, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite bronze with every line of the loadable files, partitioned by UTC `event_day`.

    Each row keeps its source `object_key`. Rows are counted per day first to determine each day's
    file count, so a low-volume day gets one file and a high-volume day is written by many tasks.
    """
    events_df = decode_records(
        repartition_small_scan(read_loadable_lines(files_df)), "line"
    ).select(
        *EVENT_COLUMNS, "object_key", "line_no", utc.date("event_ts").alias("event_day")
    )
    with cached(events_df):
        file_counts_df = materialize_lookup(
            events_df.groupBy(col("event_day").alias("day")).agg(
                ceil(count("*") / rows_per_file).alias("file_count")
            )
        )
        file_index = pmod(xxhash64("object_key", "line_no"), col("file_count"))
        repartitioned_df = (
            events_df.join(file_counts_df, col("event_day").eqNullSafe(col("day")))
            .repartition(get_shuffle_partitions(events_df), "event_day", file_index)
            .select(*EVENT_COLUMNS, "object_key", "event_day")
        )
        database.table(BRONZE).replace(
            repartitioned_df, comment=LAYER_COMMENTS[BRONZE], partition_by=["event_day"]
        )


def summarize_daily_layout(bronze_df: DataFrame) -> DataFrame:
    """Return a compacted table's row count, id range, and source and data file counts per day."""
    file_stats_df = bronze_df.groupBy(
        "event_day", col("_metadata.file_name"), "object_key"
    ).agg(
        count("*").alias("rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return file_stats_df.groupBy("event_day").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("object_key").alias("source_files"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        count_distinct("file_name").alias("data_files"),
    )
