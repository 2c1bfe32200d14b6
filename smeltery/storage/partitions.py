"""Helpers for reading and writing a subset of a table's partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from smeltery.storage.table import Table


def collect_partition_values(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct values of a partition column, one per partition.

    Values are returned as strings, since not every Spark date can be converted to a Python date.
    """
    return [value for (value,) in collect_partition_keys(df, [column])]


def collect_partition_keys(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[str | None, ...]]:
    """Like `collect_partition_values`, for a table with multiple partition columns."""
    return [
        tuple(row)
        for row in _cast_to_string(df.select(*columns).distinct(), *columns).collect()
    ]


def filter_partitions(df: DataFrame, column: str, values: Collection) -> DataFrame:
    """Filter `df` to the given partition values, which may include null."""
    data_type = df.schema[column].dataType
    predicate = col(column).isin(
        [lit(v).cast(data_type) for v in values if v is not None]
    )
    return df.filter(predicate | col(column).isNull() if None in values else predicate)


def read_affected_partitions(table: Table, df: DataFrame, column: str) -> DataFrame:
    """Read the table partitions whose values appear in `df`, pruning all others."""
    values = [] if table.is_new() else collect_partition_values(df, column)
    return filter_partitions(table.read(), column, values)


def read_affected_time_ranges(
    table: Table, df: DataFrame, column: str, time_column: str
) -> DataFrame:
    """Like `read_affected_partitions`, but limited to the time range of `df` in each partition.

    The table must be partitioned by periods of `time_column`. The range filters are pushed down to
    the scan, which skips non-matching row groups.
    """
    bounds = F.min(unix_micros(time_column)), F.max(unix_micros(time_column))
    bounds_df = _cast_to_string(df.groupBy(column).agg(*bounds), column)
    time_ranges = [] if table.is_new() else bounds_df.collect()
    predicates = [
        (
            col(time_column).isNull()
            if start is None
            else col(time_column).between(
                timestamp_micros(lit(start)), timestamp_micros(lit(end))
            )
        )
        for _, start, end in time_ranges
    ]
    return filter_partitions(
        table.read(), column, [row[0] for row in time_ranges]
    ).filter(_any_of(predicates))


def cluster_by_partition(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by partition to avoid small files; Spark splits skewed partitions across tasks."""
    return df.hint("rebalance", *columns)


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree, since a long chain overflows the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[0::2]) | _any_of(conditions[1::2])


def _cast_to_string(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: col(column).cast("string") for column in columns})
