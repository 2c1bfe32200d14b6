"""Aggregate balances that support retracting amounts without leaving rounding errors.

In floating point, adding an erroneous 1e18 and then subtracting it loses the cents of the other
amounts, so balances are summed as decimals. Amounts too large for the decimal type are summed and
counted separately, and their sum is ignored once they have all been retracted.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DecimalType

from smeltery.operators.layers import Keys

BALANCE_COLUMNS = ("event_count", "exact_amount", "giant_count", "giant_amount")

_EXACT_DECIMAL_TYPE = DecimalType(38, 9)
# Ten trillion amounts below this threshold can be summed without overflowing the decimal type.
_LARGE_AMOUNT_THRESHOLD = 1e16


def balance_delta_columns(amount: Column, sign: int) -> list[Column]:
    """Return the `BALANCE_COLUMNS` deltas that add (`sign` 1) or retract (`sign` -1) a finite amount."""
    is_large = F.abs(amount) >= _LARGE_AMOUNT_THRESHOLD
    return [
        lit(sign).cast("long").alias("event_count"),
        when(is_large, 0.0)
        .otherwise(amount * sign)
        .cast(_EXACT_DECIMAL_TYPE)
        .alias("exact_amount"),
        when(is_large, sign).otherwise(0).cast("long").alias("giant_count"),
        when(is_large, amount * sign).otherwise(0.0).alias("giant_amount"),
    ]


def aggregate_balances(entries_df: DataFrame, keys: Keys) -> DataFrame:
    """Sum entries, or previously aggregated balances, grouped by `keys`."""
    return entries_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in BALANCE_COLUMNS]
    )


def compute_running_balances(entries_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each balance column with its sum over `window`."""
    return entries_df.withColumns(
        {name: F.sum(name).over(window) for name in BALANCE_COLUMNS}
    )


def balance_total() -> Column:
    """Return a balance's total amount, rounded half up to two decimal places."""
    large_total = when(col("giant_count") > 0, col("giant_amount")).otherwise(0.0)
    return F.round("exact_amount", 2).cast("double") + large_total
