"""Order-independent sums of monetary amounts.

Amounts are doubles and may include fractions of a cent, so a plain sum that falls on half a cent
rounds up or down depending on partitioning. Summing whole micros (millionths) instead is exact for
totals up to nine billion, and as precise as any sum of doubles beyond that. It avoids the cost of
decimal arithmetic, and NaN and infinity still propagate. Totals above 1e302 overflow to infinity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

MICROS_PER_UNIT = 1e6


def to_micros(amount: Column) -> Column:
    """Convert an amount to micros. The result is integral if it has at most six decimal places."""
    scaled = amount * MICROS_PER_UNIT
    rounded = rint(scaled)
    return when(rounded / MICROS_PER_UNIT == amount, rounded).otherwise(scaled)


def sum_micros(amount_col: str = "amount") -> Column:
    """Sum amounts in micros without rounding, so that partial sums can be re-aggregated."""
    return F.sum(to_micros(col(amount_col)))


def from_micros(micros: Column) -> Column:
    """Convert micros to an amount."""
    return micros / MICROS_PER_UNIT


def from_micros_rounded(micros: Column) -> Column:
    """Convert micros to an amount, rounded half up to two decimal places."""
    return F.round(from_micros(micros), 2)
