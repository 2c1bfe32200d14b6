"""Daily gold summary, updated incrementally by overwriting only the partitions a load affects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from smeltery.functions import utc
from smeltery.operators.layers import (
    merge_subtotals,
    clean,
    compute_subtotals,
    with_total_amount,
)
from smeltery.storage import Database
from smeltery.storage.catalog import Layout
from smeltery.storage.partitions import cluster_by_partition, read_affected_partitions
from smeltery.storage.scratch import cached

DAILY_SUMMARY = "daily_events_summary"
_GROUP_KEYS = ("event_day", "event_type")


def merge_load(events_df: DataFrame, load_id: str, database: Database) -> None:
    """Merge one load of raw events, including late-arriving data, into the daily gold table.

    Each day partition with a clean row in the load is overwritten with its stored unrounded sums
    plus the load's, so earlier events are never reread. Its rows get `load_id` as `last_load`.
    Other partitions are untouched. The merge is idempotent: repeating a `load_id` is a no-op.
    """
    clean_df = clean(events_df).withColumn("event_day", utc.date("event_ts"))
    with cached(compute_subtotals(clean_df, _GROUP_KEYS)) as delta_df:
        table = database.table(DAILY_SUMMARY)
        schema = _build_summary_rows(delta_df, load_id).schema
        table.prepare(
            Layout(schema, ("event_day",), "Revenue and volume by day and event type")
        )
        existing_df = read_affected_partitions(table, delta_df, "event_day")
        merged_df = _build_summary_rows(
            existing_df.select(delta_df.columns).unionByName(delta_df), load_id
        )
        table.replace_partitions(
            cluster_by_partition(merged_df, "event_day"), tag=f"load-{load_id}"
        )


def _build_summary_rows(subtotals_df: DataFrame, load_id: str) -> DataFrame:
    return with_total_amount(merge_subtotals(subtotals_df, _GROUP_KEYS)).withColumn(
        "last_load", lit(load_id)
    )
