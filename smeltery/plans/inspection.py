"""Reports on the stored layers and the runs that built them."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, inline, lit, struct

from smeltery.operators.layers import GOLD, LAYERS
from smeltery.plans.refresh import TableProgress
from smeltery.storage import Database

_PROGRESS_SCHEMA = (
    "ARRAY<STRUCT<table_name STRING, run_order INT, status STRING, "
    "rows_read BIGINT, rows_written BIGINT, seconds DOUBLE>>"
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def get_layer_sizes(database: Database, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Return each stored layer's `row_count` and `covered_events`, the events it represents."""
    return union_all(
        _read_layer_with_weights(database, name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum("event_count"), lit(0)).alias("covered_events"),
        )
        for name in layers
    )


def count_events_by_layer(database: Database) -> DataFrame:
    """Return the event count per layer and event type, with the layer's catalog comment."""
    return union_all(
        _read_layer_with_weights(database, name)
        .groupBy(lit(name).alias("view_name"), "event_type")
        .agg(
            lit(database.table(name).comment()).alias("view_comment"),
            F.sum("event_count").alias("event_count"),
        )
        for name in LAYERS
    )


def build_progress_report(
    spark: SparkSession, progress: Iterable[TableProgress]
) -> DataFrame:
    """Return a run's progress as a DataFrame with one row per table."""
    row_structs = [
        struct(*[lit(value) for value in astuple(entry)]) for entry in progress
    ]
    return spark.range(1, numPartitions=1).select(
        inline(array(*row_structs).cast(_PROGRESS_SCHEMA))
    )


def _read_layer_with_weights(database: Database, layer: str) -> DataFrame:
    """Read a layer with `event_count`, the number of events each row represents."""
    df = database.read(layer)
    return df if layer == GOLD else df.withColumn("event_count", lit(1))
