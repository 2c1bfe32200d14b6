"""Jobs that consume a message topic whose records may be replayed at any later time.

A watermark would evict a record that can still be replayed, and without one the state is unbounded.
Records are therefore deduplicated against a table. A replayed record keeps its broker timestamp, so
a batch is compared only with stored records in the same day partitions and time range.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from smeltery.functions import utc
from smeltery.functions.rules import is_clean
from smeltery.operators.decoding import decode_records
from smeltery.operators.layers import BRONZE, LAYER_COMMENTS, to_bronze
from smeltery.storage import Database, Table
from smeltery.storage.catalog import Layout
from smeltery.storage.partitions import (
    cluster_by_partition,
    read_affected_partitions,
    read_affected_time_ranges,
)
from smeltery.storage.scratch import cached
from smeltery.streaming.job import Batch, StreamJob
from smeltery.streaming.layers import STANDARD_LAYERS
from smeltery.streaming.sinks import append, append_layout

RECORD_KEY = ["partition_id", "record_offset"]
JUNK_RATES = "producer_junk_rates"
COUNTED_RECORDS = "counted_records"


@dataclass(frozen=True)
class RecordLog:
    """A deduplicated table of topic records, each transformed by `convert`.

    `convert` must preserve the partition, offset and broker timestamp columns.
    """

    table: Table
    convert: Callable[[DataFrame], DataFrame]

    def layout(self, records: DataFrame, comment: str) -> Layout:
        return append_layout(
            _with_broker_day(self.convert(records)), comment, ["broker_day"]
        )

    def add_new(self, batch: Batch) -> DataFrame:
        """Append the batch's records that are not yet in the log, and return the written rows."""
        existing = read_affected_time_ranges(
            self.table, _with_broker_day(batch.rows), "broker_day", "broker_ts"
        )
        new_records = self.convert(
            batch.rows.distinct().join(existing, RECORD_KEY, "left_anti")
        )
        return append(
            self.table,
            cluster_by_partition(_with_broker_day(new_records), "broker_day"),
            batch,
        ).rows()


def decode_payloads(records: DataFrame) -> DataFrame:
    """Parse each record's payload into event columns, which are null for a malformed payload."""
    return decode_records(records, "payload")


def topic_medallion_job(
    records: DataFrame, database: Database, progress: str | None = None
) -> StreamJob:
    """Build a job that loads bronze, silver and gold from a topic.

    Bronze retains each record's partition, offset and raw payload.
    """
    bronze = RecordLog(database.table(BRONZE), decode_payloads)

    def process_batch(batch: Batch) -> None:
        STANDARD_LAYERS.update(database, to_bronze(bronze.add_new(batch)), batch)

    layouts = {
        BRONZE: bronze.layout(records, LAYER_COMMENTS[BRONZE]),
        **STANDARD_LAYERS.layouts(to_bronze(decode_payloads(records))),
    }
    return StreamJob(
        "topic_medallion",
        database,
        layouts,
        progress,
        rows=records,
        store=process_batch,
    )


def junk_rate_job(
    records: DataFrame,
    database: Database,
    progress: str | None = None,
    length: timedelta = utc.HOUR,
    slide: timedelta = timedelta(minutes=15),
) -> StreamJob:
    """Build a job that tracks each producer's invalid record rate per sliding window of broker time.

    Stored counts are updated as records arrive, so open windows are visible immediately.
    """
    log = RecordLog(database.table(COUNTED_RECORDS), _flag_invalid_records)

    def process_batch(batch: Batch) -> None:
        rates_table = database.table(JUNK_RATES)
        with cached(_count_by_window(log.add_new(batch), length, slide)) as counts:
            combined = (
                read_affected_partitions(rates_table, counts, "window_day")
                .select(counts.columns)
                .unionByName(counts)
            )
            rates_table.replace_partitions(
                cluster_by_partition(_compute_invalid_rates(combined), "window_day"),
                tag=batch.tag,
            )

    rates_schema = _compute_invalid_rates(
        _count_by_window(_flag_invalid_records(records), length, slide)
    ).schema
    layouts = {
        COUNTED_RECORDS: log.layout(records, "Topic records counted in the junk rates"),
        JUNK_RATES: Layout(
            rates_schema, ("window_day",), "Junk per producer and sliding window"
        ),
    }
    return StreamJob(
        "junk_rate", database, layouts, progress, rows=records, store=process_batch
    )


def _with_broker_day(records: DataFrame) -> DataFrame:
    return records.withColumn("broker_day", utc.date("broker_ts"))


def _flag_invalid_records(records: DataFrame) -> DataFrame:
    is_invalid = (~is_clean()).alias("is_junk")
    return decode_payloads(records).select(
        *RECORD_KEY, "broker_ts", "record_key", is_invalid
    )


def _count_by_window(
    flagged_records: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    window = F.window(
        "broker_ts", utc.to_interval_string(length), utc.to_interval_string(slide)
    )
    return (
        flagged_records.groupBy(window["start"].alias("window_start"), "record_key")
        .agg(count("*").alias("record_count"), count_if("is_junk").alias("junk_count"))
        .withColumn("window_day", utc.date("window_start"))
    )


def _compute_invalid_rates(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("window_day", "window_start", "record_key")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("junk_count").alias("junk_count"),
        )
        .withColumn("junk_share", col("junk_count") / col("record_count"))
    )
