"""Raw datasets in a data directory, each read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event schema shared by the bronze and silver layers.
EVENT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("event_type", StringType()),
        StructField("amount", DoubleType()),
        StructField("event_ts", TimestampType()),
    ]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.fieldNames())


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or directory named `<name>.parquet` in a data directory.

    The explicit schema avoids schema inference, so a dry run triggers no Spark jobs.
    """

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream new files in micro-batches of about `batch_bytes`, or all at once if unset."""
        reader = spark.readStream.schema(self.schema)
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


# One row per delivery of an event; an event may be delivered more than once.
FEED = Dataset(
    "event_feed",
    "id BIGINT, event_type STRING, amount DOUBLE, event_ts TIMESTAMP, arrived_ts TIMESTAMP",
)
# One row per file in an object store, with its text content.
LANDED_FILES = Dataset(
    "landing_files", "object_key STRING, landed_ts TIMESTAMP, body STRING"
)
# One row per record read from a message topic; replays produce exact duplicates.
TOPIC = Dataset(
    "topic_records",
    "partition_id BIGINT, record_offset BIGINT, broker_ts TIMESTAMP, record_key STRING, "
    "payload STRING",
)
# One row per version of an event in a source database; retried extracts produce exact duplicates.
REVISIONS = Dataset(
    "event_revisions",
    "revision_id BIGINT, id BIGINT, event_type STRING, amount DOUBLE, event_ts TIMESTAMP, "
    "is_deleted BOOLEAN, changed_ts TIMESTAMP, arrived_ts TIMESTAMP",
)
# One row per run of a refresh job.
RUNS = Dataset(
    "refresh_runs",
    "run_id BIGINT, job_name STRING, started_ts TIMESTAMP, finished_ts TIMESTAMP, outcome STRING",
)
# Events from an external system, and the mapping from its column names to bronze column names.
EXTERNAL_EVENTS = Dataset(
    "events", "event_id BIGINT, event_type STRING, value DOUBLE, ts TIMESTAMP"
)
EXTERNAL_COLUMN_MAPPING = {"event_id": "id", "value": "amount", "ts": "event_ts"}
