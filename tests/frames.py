"""Helpers for creating small test DataFrames and collecting their rows."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.sources.datasets import FEED

NAN, INFINITY = float("nan"), float("inf")
START = datetime(2025, 3, 30, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return `START` plus the given offset. `START` is one day before the default cutoff."""
    return START + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def event(
    id=1, event_type="view", amount=1.0, event_ts=START, arrived_ts=START
) -> tuple:
    """Build a row matching the `FEED` schema."""
    return (id, event_type, amount, event_ts, arrived_ts)


def feed(spark: SparkSession, *events: tuple) -> DataFrame:
    return make_df(spark, FEED.schema, events)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_tuples(df, *columns))


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect a dict mapping each key to its value, or tuple of values. Keys must be unique."""
    rows = collect_tuples(df, key_column, *value_columns)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(value_columns) == 1 else row[1:] for row in rows}
