"""Queries that run streaming jobs on a data directory, in a scratch database, and return the result.

Jobs where arrival order doesn't matter stream the dataset's files in place. The others use a
replay: they process the rows before `cutoff`, stop, restart and process the remaining rows.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from smeltery.operators.decoding import decode_records
from smeltery.operators.layers import BRONZE, GOLD, SILVER, count_by, to_bronze
from smeltery.plans.inspection import union_all
from smeltery.sources.datasets import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    FEED,
    LANDED_FILES,
    REVISIONS,
    TOPIC,
)
from smeltery.sources.landing import PackedLanding
from smeltery.sources.replay import DEFAULT_CUTOFF, Replay
from smeltery.storage.scratch import materialize, create_scratch_database
from smeltery.streaming.deduplication import deduplication_job
from smeltery.streaming.files import consume_job, ingest_job
from smeltery.streaming.following import FOLLOWED_BATCHES, follow_job
from smeltery.streaming.frequent import FREQUENT_TYPES, frequent_types_job
from smeltery.streaming.held_records import (
    HELD_RECORDS,
    parse_quoted_amounts,
    replay_held_records,
    screening_job,
)
from smeltery.streaming.hourly import (
    HOURLY_SUMMARY,
    hourly_summary_job,
    late_events_job,
)
from smeltery.streaming.job import Job, run_concurrently
from smeltery.streaming.layers import (
    UpperLayers,
    bronze_job,
    medallion_job,
    summary_job,
)
from smeltery.streaming.matching import MATCHES, matching_job
from smeltery.streaming.multi_source import (
    feed_source_job,
    file_source_job,
    topic_source_job,
)
from smeltery.streaming.retention import expire, expired_events, expiring_medallion_job
from smeltery.streaming.revisions import (
    VERSION_COLUMNS,
    merge_job,
    revised_summary_job,
    seed_bronze,
)
from smeltery.streaming.sinks import BATCH_COLUMN
from smeltery.streaming.spells import ACTIVITY_SPELLS, spells_job
from smeltery.streaming.topic import JUNK_RATES, junk_rate_job, topic_medallion_job
from smeltery.streaming.versions import EVENT_VERSIONS, history_job

# Cutoffs of the loads before each run: the backfill, two loads, no loads, and the final hour.
_LOADS_BY_RUN = (
    (DEFAULT_CUTOFF,),
    tuple(DEFAULT_CUTOFF + timedelta(days=6, hours=hour) for hour in (22, 23)),
    (),
    (None,),
)


def _replay_and_run(
    replays: list[Replay], jobs: list[Job], cutoffs: Sequence[datetime | None]
) -> None:
    """For each cutoff, replay rows up to it (all remaining rows for None) and rerun the jobs."""
    for cutoff in cutoffs:
        for replay in replays:
            replay.deliver(until=cutoff)
        run_concurrently(*jobs)


def file_arrival_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the loadable landed files through all three layers and return gold."""
    database = create_scratch_database(spark)
    ingest_job(PackedLanding(LANDED_FILES.stream(spark, data_dir)), database).run()
    return database.read(GOLD)


def consume_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after two runs over the same landed files; each line is ingested once."""
    database = create_scratch_database(spark)
    job = consume_job(PackedLanding(LANDED_FILES.stream(spark, data_dir)), database)
    job.run()
    job.run()
    return to_bronze(database.read(BRONZE))


def consume_files_once(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return bronze after a load, a no-op restart and a second load; each line is ingested once."""
    files = Replay(LANDED_FILES.read(spark, data_dir), "landed_ts")
    database = create_scratch_database(spark)
    _replay_and_run(
        [files],
        [consume_job(PackedLanding(files.stream()), database)],
        [cutoff, cutoff, None],
    )
    return to_bronze(database.read(BRONZE))


def bronze_schema_widening(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return gold by event type and `channel`, a field added to the schema at `cutoff`."""
    files = Replay(LANDED_FILES.read(spark, data_dir), "landed_ts")
    database = create_scratch_database(spark)
    landing = PackedLanding(files.stream())
    _replay_and_run([files], [ingest_job(landing, database)], [cutoff])
    evolved_schema = StructType([*EVENT_SCHEMA, StructField("channel", StringType())])
    channel_layers = UpperLayers(keys=("event_type", "channel"))
    _replay_and_run(
        [files],
        [ingest_job(landing, database, schema=evolved_schema, upper=channel_layers)],
        [None],
    )
    return database.read(GOLD).select(
        *channel_layers.keys, "event_count", "total_amount"
    )


def incremental_summary(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return gold after an initial run, a no-op run and an incremental run over the new rows."""
    feed = Replay(FEED.read(spark, data_dir), columns=["event_type", "amount"])
    database = create_scratch_database(spark)
    _replay_and_run(
        [feed], [summary_job(feed.stream(), database)], [cutoff, cutoff, None]
    )
    return database.read(GOLD)


def stored_bronze_catchup(
    spark: SparkSession,
    data_dir: str,
    cutoffs_by_run: Sequence[Sequence[datetime | None]] = _LOADS_BY_RUN,
) -> DataFrame:
    """Return gold and input row counts after each incremental run over a loader's bronze table."""
    feed = Replay(FEED.read(spark, data_dir), columns=EVENT_COLUMNS)
    source_db = create_scratch_database(spark)
    target_db = create_scratch_database(spark)
    reports, prior_batch_count = [], 0
    for run_no, cutoffs in enumerate(cutoffs_by_run, 1):
        _replay_and_run([feed], [bronze_job(feed.stream(), source_db)], cutoffs)
        follow_job(source_db.table(BRONZE), target_db).run()
        in_this_run = col(BATCH_COLUMN) >= prior_batch_count
        batches = target_db.read(FOLLOWED_BATCHES).filter(in_this_run).collect()
        new_event_counts = count_by(target_db.read(SILVER).filter(in_this_run))
        gold = target_db.read(GOLD)
        report = gold.join(new_event_counts, "event_type", "left").select(
            lit(run_no).alias("run_no"),
            *gold.columns,
            coalesce("count", lit(0)).alias("new_events"),
            lit(sum(row.bronze_rows for row in batches))
            .cast("long")
            .alias("bronze_rows_read"),
        )
        reports.append(materialize(report))
        prior_batch_count += len(batches)
    return union_all(reports)


def layer_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    retention: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return retained and expired row counts per event type after two weekly expiry runs.

    The result also includes the all-time gold totals.
    """
    feed = Replay(FEED.read(spark, data_dir))
    database = create_scratch_database(spark)
    job = expiring_medallion_job(feed.stream(), database)
    for load_cutoff, run_time in (
        (cutoff, cutoff),
        (None, cutoff + timedelta(weeks=1)),
    ):
        _replay_and_run([feed], [job], [load_cutoff])
        expire(database, retention, run_time)
    combined = database.read(BRONZE).select("event_type", lit(1).alias("bronze_rows"))
    for df in (
        database.read(SILVER).select("event_type", lit(1).alias("silver_rows")),
        expired_events(database).select("event_type", "expired_rows"),
        database.read(GOLD),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    sums = [F.sum(name).alias(name) for name in combined.columns[1:]]
    totals = combined.groupBy("event_type").agg(*sums)
    return totals.fillna(0, ["bronze_rows", "silver_rows", "expired_rows"])


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze counts and gold after a full refresh of layers first built without cleaning."""
    events = to_bronze(FEED.stream(spark, data_dir))
    database = create_scratch_database(spark)
    medallion_job(events, database, upper=UpperLayers(rule=lambda df: df)).run()
    corrected_job = medallion_job(events, database)
    corrected_job.reset()
    corrected_job.run()
    bronze_counts = count_by(database.read(BRONZE)).withColumnRenamed(
        "count", "bronze_count"
    )
    return bronze_counts.join(database.read(GOLD), "event_type", "left")


def topic_medallion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each topic record exactly once through all three layers and return gold."""
    database = create_scratch_database(spark)
    topic_medallion_job(TOPIC.stream(spark, data_dir), database).run()
    return database.read(GOLD)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold with recovered and still-quarantined counts per event type after a parser fix."""
    database = create_scratch_database(spark)
    screening_job(TOPIC.stream(spark, data_dir), database).run()
    for _ in range(2):
        replay_held_records(database, parse_quoted_amounts)
    was_replayed = (col(BATCH_COLUMN) < 0).cast("long").alias("recovered_records")
    quarantined = database.read(HELD_RECORDS).withColumn("held_records", lit(1))
    quarantined = decode_records(quarantined, "payload").select(
        "event_type", "held_records"
    )
    combined = (
        database.read(BRONZE)
        .select("event_type", was_replayed)
        .unionByName(quarantined, allowMissingColumns=True)
        .unionByName(database.read(GOLD), allowMissingColumns=True)
    )
    sums = [F.sum(name).alias(name) for name in combined.columns[1:]]
    return combined.groupBy("event_type").agg(*sums).fillna(0)


def stream_sliding_junk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and junk record counts per producer in 1-hour windows sliding by 15 minutes."""
    database = create_scratch_database(spark)
    junk_rate_job(TOPIC.stream(spark, data_dir), database).run()
    return database.read(JUNK_RATES).drop("window_day")


def multi_source_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze ingested from the loader feed, topic and landed files, tagged by source."""
    database = create_scratch_database(spark)
    run_concurrently(
        feed_source_job(FEED.stream(spark, data_dir), database),
        topic_source_job(TOPIC.stream(spark, data_dir), database),
        file_source_job(PackedLanding(LANDED_FILES.stream(spark, data_dir)), database),
    )
    return database.read(BRONZE).select("source", *EVENT_COLUMNS, "arrived_ts")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver with redelivered events deduplicated."""
    database = create_scratch_database(spark)
    deduplication_job(FEED.stream(spark, data_dir), database).run()
    return database.read(SILVER).select(*EVENT_COLUMNS)


def approx_frequent_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event types that make up at least 0.5% of the feed, using a fixed-size sketch."""
    database = create_scratch_database(spark)
    frequent_types_job(FEED.stream(spark, data_dir), database).run()
    return database.read(FREQUENT_TYPES)


def stream_hourly_summary(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return gold by event-time hour, for events within two hours of their arrival time."""
    feed = Replay(FEED.read(spark, data_dir))
    database = create_scratch_database(spark)
    jobs = [
        hourly_summary_job(feed.stream(), database),
        late_events_job(feed.stream(), database),
    ]
    _replay_and_run([feed], jobs, [cutoff, None])
    return database.read(HOURLY_SUMMARY)


def stream_activity_spells(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return arrival-time sessions per event type, split by gaps of more than 30 minutes."""
    feed = Replay(FEED.read(spark, data_dir), columns=["event_type", "arrived_ts"])
    database = create_scratch_database(spark)
    _replay_and_run([feed], [spells_job(feed.stream(), database)], [cutoff, None])
    return database.read(ACTIVITY_SPELLS).drop("end_day")


def stream_topic_feed_match(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """For each topic record with an id, count the feed rows with that id within an hour of it."""
    topic = Replay(TOPIC.read(spark, data_dir).drop("record_key"), "broker_ts")
    feed = Replay(FEED.read(spark, data_dir), columns=["id", "arrived_ts"])
    database = create_scratch_database(spark)
    _replay_and_run(
        [topic, feed],
        [matching_job(topic.stream(), feed.stream(), database)],
        [cutoff, None],
    )
    return database.read(MATCHES).drop("seen_ts", "seen_day")


def revisions_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return bronze after seeding it from the feed and upserting two loads of revisions."""
    revisions = Replay(REVISIONS.read(spark, data_dir), columns=VERSION_COLUMNS)
    database = create_scratch_database(spark)
    seed_bronze(FEED.read(spark, data_dir), database)
    _replay_and_run(
        [revisions], [merge_job(revisions.stream(), database)], [cutoff, None]
    )
    return database.read(BRONZE)


def stream_summary_from_revisions(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return gold over each event's current version, maintained with additions and retractions."""
    revisions = Replay(REVISIONS.read(spark, data_dir), columns=VERSION_COLUMNS)
    database = create_scratch_database(spark)
    _replay_and_run(
        [revisions], [revised_summary_job(revisions.stream(), database)], [cutoff, None]
    )
    return database.read(GOLD)


def event_version_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each event version with its validity period (SCD Type 2) after two revision loads."""
    revisions = Replay(REVISIONS.read(spark, data_dir))
    database = create_scratch_database(spark)
    _replay_and_run(
        [revisions], [history_job(revisions.stream(), database)], [cutoff, None]
    )
    return database.read(EVENT_VERSIONS)
