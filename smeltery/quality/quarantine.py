"""Jobs that quarantine invalid input with a rejection reason instead of dropping it."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from smeltery.functions import utc
from smeltery.functions.rules import is_clean, rejection_reason
from smeltery.operators.decoding import decode_records
from smeltery.operators.distribution import repartition_small_scan
from smeltery.operators.layers import (
    BRONZE,
    LAYER_COMMENTS,
    GOLD,
    SILVER,
    clean,
    summarize,
    to_bronze,
)
from smeltery.sources.datasets import EVENT_COLUMNS
from smeltery.sources.landing import read_loadable_lines
from smeltery.storage import Database
from smeltery.storage.scratch import broadcast_if_small, cached

BAD_LINES = "quarantined_lines"
REJECTED_EVENTS = "rejected_events"
HELD_EVENTS = "held_events"
LOAD_VERDICTS = "load_verdicts"


def quarantine_lines(files_df: DataFrame, database: Database) -> None:
    """Overwrite bronze with the valid lines of loadable files, and `BAD_LINES` with the rest."""
    is_invalid = col("reason").isNotNull()
    decoded_df = (
        decode_records(repartition_small_scan(read_loadable_lines(files_df)), "line")
        .withColumnRenamed("problem", "reason")
        .withColumn("raw_line", when(is_invalid, col("line")))
    )
    quarantine_columns = ["object_key", "line_no", "reason", "raw_line"]
    with cached(decoded_df.select(*EVENT_COLUMNS, *quarantine_columns)) as lines_df:
        database.table(BAD_LINES).replace(
            lines_df.filter(is_invalid).select(quarantine_columns),
            comment="Landed lines that break the schema",
        )
        database.table(BRONZE).replace(
            to_bronze(lines_df.filter(~is_invalid)), comment=LAYER_COMMENTS[BRONZE]
        )


def quarantine_events(events_df: DataFrame, database: Database) -> None:
    """Overwrite silver with valid events, and `REJECTED_EVENTS` with the rest and their reasons."""
    rejected_df = events_df.filter(~is_clean()).withColumn("reason", rejection_reason())
    database.table(REJECTED_EVENTS).replace(
        rejected_df, comment="Events that silver drops"
    )
    database.table(SILVER).replace(
        clean(to_bronze(events_df)), comment=LAYER_COMMENTS[SILVER]
    )


def publish_valid_loads(
    feed_df: DataFrame, database: Database, max_invalid_ratio: Fraction = Fraction(1, 5)
) -> None:
    """Rebuild silver and gold from loads whose invalid row ratio is at most `max_invalid_ratio`.

    A load consists of the rows arriving in one UTC hour. Its status is stored before any of its
    rows are written. A load above the threshold is quarantined in full in `HELD_EVENTS`.
    """
    events_df = feed_df.withColumn(
        "hour_start", utc.floor_timestamp("arrived_ts", utc.HOUR)
    )
    load_stats_df = events_df.groupBy("hour_start").agg(
        count("*").alias("row_count"), count_if(~is_clean()).alias("junk_rows")
    )
    invalid_count = col("junk_rows")
    row_count = col("row_count")
    exceeds_threshold = (
        invalid_count * max_invalid_ratio.denominator
        > row_count * max_invalid_ratio.numerator
    )
    status_write = database.table(LOAD_VERDICTS).replace(
        load_stats_df.withColumn(
            "status", when(exceeds_threshold, "held").otherwise("published")
        ),
        comment="Whether each hourly load was published",
    )
    held_loads_df = broadcast_if_small(
        status_write.rows().filter(col("status") == "held"), status_write.folder
    )
    database.table(HELD_EVENTS).replace(
        events_df.join(held_loads_df, "hour_start", "left_semi"),
        comment="Loads held for too much junk",
    )
    published_df = clean(events_df).join(held_loads_df, "hour_start", "left_anti")
    silver_write = database.table(SILVER).replace(
        published_df.select(*EVENT_COLUMNS, "hour_start"),
        comment=LAYER_COMMENTS[SILVER],
    )
    database.table(GOLD).replace(
        summarize(silver_write.rows()), comment=LAYER_COMMENTS[GOLD]
    )


def build_load_report(database: Database) -> DataFrame:
    """Return each load's status from `publish_valid_loads` with its actual row count in silver."""
    silver_counts_df = (
        database.read(SILVER)
        .groupBy("hour_start")
        .agg(count("*").alias("published_rows"))
    )
    report_df = database.read(LOAD_VERDICTS).join(
        silver_counts_df, "hour_start", "left"
    )
    return report_df.fillna(0, "published_rows")
