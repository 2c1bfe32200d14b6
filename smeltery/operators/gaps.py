"""Gap detection for 64-bit integer sequences, without sorting a whole sequence in one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    getbit,
    inline,
    lag,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_add,
    try_subtract,
    when,
)

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT
# Adjacent rows are compared within blocks of 2**22 values, then 2**44, then globally. This limits
# every window partition to 2**22 rows, regardless of the data distribution.
BLOCK_SHIFTS = (22, 44)


def build_bitmaps(df: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Pack each key's non-null values into 64-bit bitmaps, as `word`, `bits` and `row_count`.

    Values are packed before the shuffle, which collapses duplicates and shrinks a dense sequence
    by a factor of 64.
    """
    value = col(value_col).cast("long")
    position = value.bitwiseAND(_WORD_BITS - 1).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), position)
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, shiftright(value, _WORD_SHIFT).alias("word"))
        .agg(bit_or(bit).alias("bits"), count("*").alias("row_count"))
    )


def find_present_ranges(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each key's distinct non-null values as disjoint, inclusive `low` to `high` ranges."""
    return bitmaps_to_ranges(build_bitmaps(df, value_col, keys), keys)


def bitmaps_to_ranges(bitmaps_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert `build_bitmaps` output to inclusive ranges. Adjacent ranges may remain unmerged."""
    bits = col("bits")
    word_offset = col("word") * _WORD_BITS
    starts = _set_bit_positions(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    ends = _set_bit_positions(bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1))))
    ranges = inline(arrays_zip(starts, ends)).alias("start", "end")
    return bitmaps_df.select(*keys, "word", ranges).select(
        *keys,
        (word_offset + col("start")).alias("low"),
        (word_offset + col("end")).alias("high")
    )


def find_missing_ranges(ranges_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the gaps between each key's ranges, given the output of `find_present_ranges`.

    Each row is a maximal run of missing values, with `first_missing`, `last_missing` and
    `missing_count`. The count is null if it overflows 64 bits.
    """
    gap_dfs = []
    for shift in BLOCK_SHIFTS:
        blocks_df = ranges_df.withColumn("block", shiftright("low", shift))
        gap_dfs.append(_find_gaps_between(blocks_df, [*keys, "block"]).drop("block"))
        ranges_df = blocks_df.groupBy(*keys, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    gap_dfs.append(_find_gaps_between(ranges_df, keys))
    gap_size = try_add(try_subtract("last_missing", "first_missing"), lit(1))
    return reduce(DataFrame.unionByName, gap_dfs).withColumn("missing_count", gap_size)


def _set_bit_positions(mask: Column) -> Column:
    """Return set bit positions in ascending order. The common single-bit case skips the loop."""
    positions = sequence(lit(0), lit(_WORD_BITS - 1))
    return when(bit_count(mask) == 1, array(length(F.bin(mask)) - 1)).otherwise(
        F.filter(positions, lambda position: getbit(mask, position) == 1)
    )


def _find_gaps_between(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("low")
    return (
        ranges_df.withColumn("first_missing", lag("high").over(window) + 1)
        .filter(col("first_missing") < col("low"))
        .select(*keys, "first_missing", (col("low") - 1).alias("last_missing"))
    )
