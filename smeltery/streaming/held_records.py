"""Quarantine topic records that fail parsing, and replay them once the parser is fixed."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, when
from pyspark.sql.types import StringType, StructType

from smeltery.functions import json_tokens
from smeltery.operators.decoding import NOT_OBJECT, decode_records
from smeltery.operators.layers import BRONZE, LAYER_COMMENTS, to_bronze
from smeltery.sources.datasets import EVENT_COLUMNS, EVENT_SCHEMA
from smeltery.storage import Database
from smeltery.storage.partitions import filter_partitions, collect_partition_values
from smeltery.streaming.job import Batch, StreamJob
from smeltery.streaming.layers import STANDARD_LAYERS
from smeltery.streaming.sinks import BATCH_COLUMN, append, append_layout
from smeltery.streaming.topic import RECORD_KEY, RecordLog

HELD_RECORDS = "held_records"
SCREENED_RECORDS = "screened_records"

_REPLAY_TAG = "replay"
_ADMITTED_COLUMNS = (*RECORD_KEY, *EVENT_COLUMNS)
_HELD_COLUMNS = (*RECORD_KEY, "payload")
# `problem` reports only the first field with a type mismatch, so `amount` must come first.
_AMOUNT_FIRST_SCHEMA = StructType(
    sorted(EVENT_SCHEMA, key=lambda field: field.name != "amount")
)

# Parses each record's `payload` into event columns and adds the `is_sound` validity flag.
Parser = Callable[[DataFrame], DataFrame]


def parse_strictly(records: DataFrame) -> DataFrame:
    """Parse payloads. A valid one is a single JSON object whose amount, if present, is numeric."""
    decoded = decode_records(records, "payload", _AMOUNT_FIRST_SCHEMA)
    is_invalid = col("problem").isin(NOT_OBJECT, "amount").eqNullSafe(True)
    return decoded.withColumn("is_sound", ~is_invalid).drop("problem")


def parse_quoted_amounts(records: DataFrame) -> DataFrame:
    """Parse like `parse_strictly`, but also accept a quoted plain decimal as the amount."""
    token = json_tokens.get_field_token(
        json_tokens.record("payload", ["amount"]), "amount"
    )
    amount_text = regexp_extract(
        json_tokens.cast_token(token, StringType()), r"\A-?\d+(\.\d+)?\z", 0
    )
    amount = when(col("is_sound"), col("amount")).otherwise(
        amount_text.try_cast("double")
    )
    parsed = parse_strictly(records).withColumn("amount", amount)
    return parsed.withColumn("is_sound", col("is_sound") | col("amount").isNotNull())


def screening_job(
    records: DataFrame,
    database: Database,
    progress: str | None = None,
    parse: Parser = parse_strictly,
) -> StreamJob:
    """Build a job that deduplicates topic records, ingests valid ones and quarantines the rest."""
    record_log = RecordLog(database.table(SCREENED_RECORDS), parse)

    def write_batch(batch: Batch) -> None:
        new_records = record_log.add_new(batch)
        append(
            database.table(HELD_RECORDS),
            new_records.filter("NOT is_sound").select(*_HELD_COLUMNS),
            batch,
        )
        _ingest_records(database, new_records.filter("is_sound"), batch)

    events = parse(records).select(*_ADMITTED_COLUMNS)
    layouts = {
        SCREENED_RECORDS: record_log.layout(
            records, "Topic records that have been screened"
        ),
        HELD_RECORDS: append_layout(
            records.select(*_HELD_COLUMNS), "Records that couldn't be parsed"
        ),
        BRONZE: append_layout(events, LAYER_COMMENTS[BRONZE]),
        **STANDARD_LAYERS.layouts(to_bronze(events)),
    }
    return StreamJob(
        "screening", database, layouts, progress, rows=records, store=write_batch
    )


def replay_held_records(database: Database, parse: Parser) -> None:
    """Ingest the quarantined records that `parse` accepts and remove them from quarantine.

    Replays use batch IDs -1, -2 and so on. An interrupted replay is completed first, with the
    records it originally selected. Run this only while the screening job is stopped.
    """
    quarantine = database.table(HELD_RECORDS)
    tag_parts = (write.tag.partition("-") for write in quarantine.state().writes)
    last_completed = max(
        (int(suffix) for prefix, _, suffix in tag_parts if prefix == _REPLAY_TAG),
        default=0,
    )
    for replay_id in count(last_completed + 1):
        pending = quarantine.read()
        batch = Batch(
            parse(pending).filter("is_sound"), -replay_id, f"{_REPLAY_TAG}-{replay_id}"
        )
        if not database.table(BRONZE).write_tagged(batch.tag) and batch.rows.isEmpty():
            return
        ingested = _ingest_records(database, batch.rows, batch)
        batch_ids = collect_partition_values(
            pending.join(ingested, RECORD_KEY, "left_semi"), BATCH_COLUMN
        )
        remaining = filter_partitions(pending, BATCH_COLUMN, batch_ids).join(
            ingested, RECORD_KEY, "left_anti"
        )
        quarantine.replace_partitions(remaining, clear=batch_ids, tag=batch.tag)


def _ingest_records(database: Database, parsed: DataFrame, batch: Batch) -> DataFrame:
    """Write parsed records to bronze, silver and gold, and return the rows stored in bronze."""
    bronze_rows = append(
        database.table(BRONZE), parsed.select(*_ADMITTED_COLUMNS), batch
    ).rows()
    STANDARD_LAYERS.update(database, to_bronze(bronze_rows), batch)
    return bronze_rows
