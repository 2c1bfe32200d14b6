"""Data quality checks over a data directory. Checks that write tables use a scratch database."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.queries import build_scratch_layers
from smeltery.quality import completeness, landing, profiles, quarantine, timeliness
from smeltery.sources.datasets import FEED, LANDED_FILES, RUNS, TOPIC
from smeltery.storage.scratch import create_scratch_database


def landing_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed lines quarantined for violating the event schema, with location and reason."""
    database = create_scratch_database(spark)
    quarantine.quarantine_lines(LANDED_FILES.read(spark, data_dir), database)
    return database.read(quarantine.BAD_LINES)


def rejected_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows excluded from silver, with their rejection reasons."""
    database = create_scratch_database(spark)
    quarantine.quarantine_events(FEED.read(spark, data_dir), database)
    return database.read(quarantine.REJECTED_EVENTS)


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly load's invalid row count, publish status and row count in silver."""
    database = create_scratch_database(spark)
    quarantine.publish_valid_loads(FEED.read(spark, data_dir), database)
    return quarantine.build_load_report(database)


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's size, line counts and the earlier upload it duplicates, if any."""
    return landing.build_file_manifest(LANDED_FILES.read(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types that producers actually send, and when each first landed."""
    return landing.detect_schema_drift(LANDED_FILES.read(spark, data_dir))


def landing_cleanup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files the file-triggered job deleted without processing."""
    return landing.audit_cleanup(
        LANDED_FILES.read(spark, data_dir), RUNS.read(spark, data_dir)
    )


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID ranges that never arrived, so they can be requested again."""
    return completeness.find_missing_id_ranges(FEED.read(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and replayed records in each topic partition."""
    return completeness.audit_offsets(TOPIC.read(spark, data_dir))


def source_cutover_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IDs that match, differ or appear in only one of feed and topic, by first-seen day."""
    feed_df = FEED.read(spark, data_dir)
    records_df = TOPIC.read(spark, data_dir)
    return completeness.compare_sources(
        feed_df, records_df, create_scratch_database(spark)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed row counts across the layers and count duplicates, per event type."""
    return completeness.reconcile_layers(
        build_scratch_layers(FEED.read(spark, data_dir))
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and skew of each feed column."""
    return profiles.profile_columns(FEED.read(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels that gold aggregates separately only due to case or surrounding whitespace."""
    return profiles.find_label_variants(FEED.read(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily arrival lag statistics, for choosing a watermark for incremental runs."""
    return timeliness.lateness_by_day(FEED.read(spark, data_dir))


def refresh_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly job's publish latency per arrival hour, given failed and missed runs."""
    return timeliness.freshness_by_hour(
        FEED.read(spark, data_dir), RUNS.read(spark, data_dir)
    )
