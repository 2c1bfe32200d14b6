"""Column profiling for raw data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from smeltery.functions.rules import normalize_label
from smeltery.operators.distribution import with_group_aggregates
from smeltery.operators.layers import keep_non_null_rows


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency."""
    return reduce(
        DataFrame.unionByName,
        [_profile_column(df, column_name) for column_name in df.columns],
    )


def _profile_column(df: DataFrame, column_name: str) -> DataFrame:
    """Profile one column. Only that column is read, so all profiles together cost one full scan."""
    value_counts_df = df.groupBy(col(column_name).alias("value")).count()
    is_null = col("value").isNull()
    count = col("count")
    return value_counts_df.agg(
        lit(column_name).alias("column_name"),
        F.sum(count).alias("row_count"),
        F.sum(when(is_null, count)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(when(~is_null, count)).alias("top_count"),
    ).fillna(0)


def find_label_variants(events_df: DataFrame) -> DataFrame:
    """Return event type labels that differ from another only in case or surrounding whitespace.

    Each row includes the normalized label (`folded`) and its `preferred` spelling: the most
    frequent variant, with ties broken by code point order.
    """
    label_counts_df = (
        keep_non_null_rows(events_df)
        .groupBy("event_type")
        .agg(
            normalize_label("event_type").alias("folded"),
            F.count("*").alias("row_count"),
        )
    )
    aggregates = {
        "spellings": (F.sum, lit(1)),
        "commonest": (F.min, struct(-col("row_count"), "event_type")),
    }
    return (
        with_group_aggregates(label_counts_df, ["folded"], "event_type", aggregates)
        .filter(col("spellings") > 1)
        .select(
            *label_counts_df.columns, col("commonest.event_type").alias("preferred")
        )
    )
