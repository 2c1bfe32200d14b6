"""SparkSession setup. The library works in any session and leaves its configuration unchanged."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Query results do not depend on these settings.
DEFAULT_SETTINGS = {
    "spark.app.name": "smeltery",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding the defaults."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()
