"""Partitioning and skew handling, so that no single key, day or file dominates a job's runtime."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, pmod, xxhash64

from smeltery.storage.cluster import core_count, task_count

NUM_SALTS = 1024
SMALL_SCAN_TASKS = 16
BROADCAST_KEYS = 1_000_000
# Hot key threshold. This many rows is about 1 MB, a small fraction of what a task sorts anyway.
CROWD_ROWS = 10_000
LISTED_CROWDS = 10_000


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with very few splits to parallelize expensive work such as parsing.

    Larger scans are returned unchanged, so this never shuffles much data or writes many files.
    """
    num_partitions = min(core_count(rows.sparkSession), SMALL_SCAN_TASKS)
    return (
        rows.repartition(num_partitions)
        if 2 * task_count(rows) <= num_partitions
        else rows
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly avoids AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but salted to avoid skew.

    `aggregates` maps each output column name to an aggregate function and its input. The function
    must be able to merge its own partial results, like `F.min` or `F.sum`. Each group is split into
    at most `NUM_SALTS` buckets by `salt_col`, which should have high cardinality. Only the partial
    aggregates of a group are collected in one task.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_col), NUM_SALTS))
    agg_df = salted_df.groupBy(*keys, "_salt").agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()]
    )
    group_window = Window.partitionBy(*keys)
    agg_df = agg_df.withColumns(
        {
            name: agg_func(col(name)).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    joined_df = salted_df.alias("left").join(
        agg_df.alias("right"), _null_safe_join_condition([*keys, "_salt"])
    )
    return joined_df.select("left.*", *aggregates).drop("_salt")


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no key match in `other_df`. Null matches null and NaN matches NaN."""
    return rows.alias("left").join(
        other_df.alias("right"), _null_safe_join_condition(keys), "left_anti"
    )


def prefilter_by_keys(
    rows: DataFrame, other_df: DataFrame, *keys: Column | str, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose key hash occurs in `other_df`; collisions allow rare false positives.

    Triggers a count of `other_df`. Up to `BROADCAST_KEYS` key hashes are broadcast to avoid
    shuffling `rows`. Above that, a rebalance hint makes both sides plain shuffles, so adaptive
    query execution can split hot keys.

    Spark repeats a semi join, including its broadcast, for each branch of a union. If `rows` is a
    union, pass `how="inner"`, which returns the same rows.
    """
    key_hashes_df = other_df.select(xxhash64(*keys).alias("_wanted")).distinct()
    hint = "broadcast" if other_df.count() <= BROADCAST_KEYS else "rebalance"
    return rows.join(
        key_hashes_df.hint(hint), xxhash64(*keys) == col("_wanted"), how
    ).drop("_wanted")


def apply_with_skew_handling(
    operation: Callable[..., DataFrame], key: str, *inputs: DataFrame
) -> DataFrame:
    """Apply a per-key operation, using its more expensive skew handling only for hot keys.

    `operation` takes the inputs and a `crowded` flag, which is false for keys with at most
    `CROWD_ROWS` rows across all inputs. The inputs are counted first, so callers should cache them.
    If there are more than `LISTED_CROWDS` hot keys, all keys are treated as hot.
    """
    key_counts_df = (
        reduce(DataFrame.union, [df.select(key) for df in inputs]).groupBy(key).count()
    )
    key_hash = xxhash64(key)
    hot_keys_df = (
        key_counts_df.filter(col("count") > CROWD_ROWS)
        .orderBy(desc("count"))
        .select(key_hash)
    )
    hot_key_hashes = [value for (value,) in hot_keys_df.take(LISTED_CROWDS + 1)]
    if not hot_key_hashes or len(hot_key_hashes) > LISTED_CROWDS:
        return operation(*inputs, crowded=bool(hot_key_hashes))
    is_hot_key = key_hash.isin(hot_key_hashes)
    unskewed_df = operation(*[df.filter(~is_hot_key) for df in inputs], crowded=False)
    return unskewed_df.unionByName(
        operation(*[df.filter(is_hot_key) for df in inputs], crowded=True)
    )


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return reduce(
        and_, [col(f"left.{key}").eqNullSafe(col(f"right.{key}")) for key in keys]
    )
