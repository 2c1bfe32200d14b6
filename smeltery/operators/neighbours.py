"""A skew-resistant `lag`, for data where a single key may hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, lag, lead, lit, shiftright, struct, when

from smeltery.operators.gaps import BLOCK_SHIFTS


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    crowded: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add a `previous` struct with the key's preceding row by `order_col`, or null if it has none.

    `order_col` must be a unique long. This is a `lag` with bounded window partitions: rows are
    compared within blocks of `order_col`, and only each block's first and last rows are compared
    again at the next, coarser level. The other rows pass through in single-row window partitions,
    so `df` is read only once.

    Set `crowded` to false to skip the blocks when there are no hot keys. Any number of calls can
    then share one shuffle and one sort, regardless of `descending`.
    """
    block_levels = (
        [[*keys, shiftright(order_col, shift)] for shift in BLOCK_SHIFTS]
        if crowded
        else []
    )
    prev_func, next_func = (lead, lag) if descending else (lag, lead)
    result_df = df.withColumns(
        {"previous": lit(None), "_alone": lit(None).cast("long")}
    )
    for partition_cols in [*block_levels, keys]:
        window = Window.partitionBy(*partition_cols, "_alone").orderBy(order_col)
        is_first, is_last = (
            func(order_col).over(window).isNull() for func in (prev_func, next_func)
        )
        previous_row = struct(
            *[prev_func(name).over(window).alias(name) for name in df.columns]
        )
        result_df = result_df.select(
            *df.columns,
            coalesce("previous", when(~is_first, previous_row)).alias("previous"),
            coalesce("_alone", when(~is_first & ~is_last, order_col)).alias("_alone"),
        )
    return result_df.drop("_alone")
