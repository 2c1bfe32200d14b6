"""Point-in-time history of the gold summary, rebuilt from a source database's revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    row_number,
    sequence,
    struct,
)

from smeltery.functions import utc
from smeltery.operators.balances import (
    balance_total,
    aggregate_balances,
    balance_delta_columns,
    compute_running_balances,
)
from smeltery.operators.latest import get_latest_revisions
from smeltery.operators.layers import filter_measurable
from smeltery.storage.scratch import materialize_lookup


def build_summary_history(revisions_df: DataFrame) -> DataFrame:
    """Return count and revenue per event type as of the end of each UTC day with a change.

    To avoid building daily snapshots, each version emits a positive delta on the day it takes
    effect and a negative one on the day it is superseded. A running sum gives each day's totals.
    """
    revisions_df = revisions_df.withColumn("as_of_day", utc.date("changed_ts"))
    calendar_df = materialize_lookup(_build_change_calendar(revisions_df))
    deltas_df = aggregate_balances(
        _build_version_deltas(revisions_df), ["event_type", "as_of_day"]
    ).join(calendar_df, "as_of_day")

    type_window = Window.partitionBy("event_type").orderBy("day_no")
    last_unchanged_day_no = coalesce(lead("day_no").over(type_window) - 1, "day_count")
    return (
        compute_running_balances(
            deltas_df.withColumn("until_no", last_unchanged_day_no), type_window
        )
        .filter(col("event_count") > 0)
        .select(
            explode(sequence("day_no", "until_no")).alias("day_no"),
            "event_type",
            "event_count",
            balance_total().alias("total_amount"),
        )
        .join(calendar_df, "day_no")
        .select("as_of_day", "event_type", "event_count", "total_amount")
    )


def _build_change_calendar(revisions_df: DataFrame) -> DataFrame:
    """Number the days with a change from 1 to `day_count`.

    There is only one row per day, so an unpartitioned window is safe.
    """
    day_window = Window.orderBy("as_of_day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        revisions_df.select("as_of_day")
        .distinct()
        .withColumn("day_no", row_number().over(day_window))
        .withColumn("day_count", count("*").over(unbounded_window))
    )


def _build_version_deltas(revisions_df: DataFrame) -> DataFrame:
    """Emit a positive delta when a version takes effect and a negative one when superseded."""
    daily_latest_df = get_latest_revisions(
        revisions_df.select(
            "id", "as_of_day", "revision_id", "event_type", "amount", "is_deleted"
        ),
        ["id", "as_of_day"],
    )
    # An id has at most one row per day here, however often it was revised.
    id_window = Window.partitionBy("id").orderBy("as_of_day")
    effective_df = (
        daily_latest_df.withColumn("highest", F.max("revision_id").over(id_window))
        .filter(col("revision_id") == col("highest"))
        .withColumn("end_day", lead("as_of_day").over(id_window))
    )
    delta_pair = array(
        struct("as_of_day", *balance_delta_columns(col("amount"), 1)),
        struct(
            col("end_day").alias("as_of_day"), *balance_delta_columns(col("amount"), -1)
        ),
    )
    measurable_df = filter_measurable(effective_df.filter(~col("is_deleted")))
    return measurable_df.select("event_type", inline(delta_pair)).filter(
        col("as_of_day").isNotNull()
    )
