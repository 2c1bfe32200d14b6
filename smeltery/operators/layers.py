"""Bronze, silver and gold transformations for both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from smeltery.functions import money
from smeltery.functions.rules import is_clean, is_measurable, is_positive
from smeltery.sources.datasets import EVENT_COLUMNS

BRONZE, SILVER, GOLD = LAYERS = ("raw_events", "clean_events", "events_summary")
LAYER_COMMENTS = {
    BRONZE: "Raw events",
    SILVER: "Events with obvious junk removed",
    GOLD: "Revenue and volume by event type",
}

Keys = Sequence[Column | str]
EVENT_TYPE_KEYS = ("event_type",)


def to_bronze(
    source_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the four event columns; `column_mapping` maps source names to bronze names."""
    return source_df.withColumnsRenamed(dict(column_mapping or {})).select(
        *EVENT_COLUMNS
    )


def keep_positive_rows(df: DataFrame, column: str = "amount") -> DataFrame:
    """Drop rows where `column` is null, zero or negative."""
    return df.filter(is_positive(col(column)))


def keep_non_null_rows(df: DataFrame, column: str = "event_type") -> DataFrame:
    """Drop rows where `column` is null. Empty strings are kept."""
    return df.filter(col(column).isNotNull())


def clean(events: DataFrame) -> DataFrame:
    """Return silver: events with a positive amount and an event type.

    All columns and duplicate rows are preserved.
    """
    return events.filter(is_clean())


def filter_measurable(events: DataFrame) -> DataFrame:
    """Return the clean events with a finite amount."""
    return events.filter(is_measurable())


def count_by(df: DataFrame, keys: Keys = EVENT_TYPE_KEYS) -> DataFrame:
    """Return the row `count` per group. Null keys form their own group."""
    return df.groupBy(*keys).count()


def compute_subtotals(events: DataFrame, keys: Keys = EVENT_TYPE_KEYS) -> DataFrame:
    """Compute mergeable subtotals per group: `event_count` and the unrounded `amount_micros`.

    Partial aggregation reduces each task's rows to one per group before the shuffle, so a hot key
    costs no more than a rare one.
    """
    return events.groupBy(*keys).agg(
        count("*").alias("event_count"), money.sum_micros().alias("amount_micros")
    )


def merge_subtotals(subtotals_df: DataFrame, keys: Keys = EVENT_TYPE_KEYS) -> DataFrame:
    """Sum the output of `compute_subtotals` across loads or finer-grained groups."""
    return subtotals_df.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"),
        F.sum("amount_micros").alias("amount_micros"),
    )


def with_total_amount(subtotals_df: DataFrame) -> DataFrame:
    """Add `total_amount`, converted from `amount_micros` and rounded half up to two decimals."""
    return subtotals_df.withColumn(
        "total_amount", money.from_micros_rounded(col("amount_micros"))
    )


def summarize(events: DataFrame, keys: Keys = EVENT_TYPE_KEYS) -> DataFrame:
    """Return gold: `event_count` and `total_amount` per group, rounded once after summing."""
    return with_total_amount(compute_subtotals(events, keys)).drop("amount_micros")


def summarize_with_average(
    events: DataFrame, keys: Keys = EVENT_TYPE_KEYS
) -> DataFrame:
    """Return the gold summary with the unrounded mean amount, `avg_amount`, as the last column."""
    avg_amount = money.from_micros(col("amount_micros")) / col("event_count")
    totals_df = with_total_amount(compute_subtotals(events, keys))
    return totals_df.withColumn("avg_amount", avg_amount).drop("amount_micros")
