"""Approximate distinct event counts per day or date range, from stored daily HLL sketches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from smeltery.functions import utc
from smeltery.storage import Database

ID_SKETCHES = "daily_id_sketches"

# HyperLogLog with 2**16 registers: at most 64 KB a day, with a standard error of 0.4%.
_REGISTER_BITS = 16


def store_daily_sketches(feed_df: DataFrame, database: Database) -> None:
    """Upsert one id sketch per UTC arrival day. `feed_df` must contain complete days.

    Sketches for other days are preserved, so history is never rescanned.
    """
    sketches_df = feed_df.groupBy(utc.date("arrived_ts").alias("arrival_day")).agg(
        count("*").alias("row_count"), hll_sketch_agg("id", _REGISTER_BITS).alias("ids")
    )
    table = database.table(ID_SKETCHES)
    if table.exists():
        sketches_df = (
            table.read()
            .join(sketches_df, "arrival_day", "left_anti")
            .unionByName(sketches_df)
        )
    table.replace(
        sketches_df, comment="HyperLogLog sketch of the ids arriving each day"
    )


def distinct_ids_by_day(database: Database) -> DataFrame:
    """Return each day's exact row count and estimated daily and cumulative distinct id counts."""
    cumulative_sketch = hll_union_agg("ids").over(Window.orderBy("arrival_day"))
    return database.read(ID_SKETCHES).select(
        "arrival_day",
        "row_count",
        hll_sketch_estimate("ids").alias("day_ids"),
        hll_sketch_estimate(cumulative_sketch).alias("ids_to_date"),
    )


def distinct_ids_between(
    database: Database, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the exact row count and estimated distinct ids in an inclusive range."""
    sketches_df = database.read(ID_SKETCHES).filter(
        col("arrival_day").between(start_date, end_date)
    )
    return sketches_df.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_ids"),
    )
