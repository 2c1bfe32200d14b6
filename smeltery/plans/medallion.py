"""The bronze, silver and gold flow, and the daily job that rebuilds it."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.layers import (
    BRONZE,
    LAYER_COMMENTS,
    GOLD,
    SILVER,
    clean,
    summarize,
    to_bronze,
)
from smeltery.plans.flow import Flow, TableReader, materialized_view
from smeltery.plans.refresh import refresh
from smeltery.sources.synthetic import DEFAULT_ROW_COUNT, generate_synthetic_events
from smeltery.storage import Database

DEFAULT_DATABASE = "medallion"
SOURCE = "event_source"
CREATE_DATABASE_TASK = "database"
DAILY_TASKS = (CREATE_DATABASE_TASK, BRONZE, SILVER, GOLD)


@materialized_view(LAYER_COMMENTS[BRONZE])
def raw_events(read: TableReader) -> DataFrame:
    return to_bronze(read(SOURCE))


@materialized_view(LAYER_COMMENTS[SILVER])
def clean_events(read: TableReader) -> DataFrame:
    return clean(read(BRONZE))


@materialized_view(LAYER_COMMENTS[GOLD])
def events_summary(read: TableReader) -> DataFrame:
    return summarize(read(SILVER))


def medallion_flow(source: DataFrame) -> Flow:
    """Build the bronze, silver and gold flow for any source with the four event columns."""
    return Flow([raw_events, clean_events, events_summary], {SOURCE: source})


def run_daily_rebuild(
    source: DataFrame,
    database: str = DEFAULT_DATABASE,
    storage_root: str | None = None,
    tasks: Collection[str] = DAILY_TASKS,
    run_id: str | None = None,
) -> Database:
    """Run the daily job: create the database, then overwrite bronze, silver and gold in order.

    To schedule or retry these four steps separately, pass a single step in `tasks`. To retry the
    whole job, reuse the same `run_id`; completed layers are skipped.
    """
    if unknown_tasks := set(tasks) - set(DAILY_TASKS):
        raise ValueError(
            f"unknown tasks {sorted(unknown_tasks)}; choose from {', '.join(DAILY_TASKS)}"
        )
    target_db = Database(source.sparkSession, database, storage_root)
    target_db.create()
    refresh(
        medallion_flow(source),
        target_db,
        only=set(tasks) - {CREATE_DATABASE_TASK},
        run_id=run_id,
    )
    return target_db


def run_synthetic_rebuild(
    spark: SparkSession,
    row_count: int = DEFAULT_ROW_COUNT,
    run_time: datetime | None = None,
    database: str = DEFAULT_DATABASE,
    storage_root: str | None = None,
) -> Database:
    """Run the daily job on new synthetic events. All layers use the amounts stored in bronze."""
    return run_daily_rebuild(
        generate_synthetic_events(spark, row_count, run_time), database, storage_root
    )
