"""Skew-tolerant detection of rows that share a bucket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, when, xxhash64

from smeltery.storage.scratch import materialize_lookup

HOT_BUCKET_THRESHOLD = 16
# Hot buckets are detected from a sample containing all rows of one in every N ids.
_SAMPLE_ONE_IN = 32
# A bucket is salted if it has at least `_PROBE_HITS` sampled rows and at least 1 / `_MOST_HOT` of
# the sample, which caps the number of salted buckets at `_MOST_HOT`.
_PROBE_HITS, _MOST_HOT = 4, 2**14


def find_bucket_collisions(postings: DataFrame, id_col: str) -> DataFrame:
    """Return the postings that share a `bucket`, flagging those in large buckets as `crowded`.

    All rows in a bucket have the same flag, and no unflagged bucket exceeds `HOT_BUCKET_THRESHOLD`
    rows. All postings are shuffled once. Hot buckets are first detected from a sample of ids and
    then salted by `id_col`. Sampling affects partitioning, but never which rows are returned.
    """
    sample_df = postings.filter(pmod(xxhash64(id_col), _SAMPLE_ONE_IN) == 0)
    min_hits = max(_PROBE_HITS, sample_df.count() / _MOST_HOT)
    hot_buckets = (
        sample_df.groupBy("bucket").count().filter(col("count") >= min_hits).collect()
    )
    bucket_literals = ", ".join(f"{row.bucket}L" for row in hot_buckets)
    is_hot = expr(f"bucket IN ({bucket_literals})") if hot_buckets else lit(False)
    salted_df = postings.withColumn("salt", when(is_hot, col(id_col)))
    counted_df = salted_df.withColumn(
        "members", count("*").over(Window.partitionBy("bucket", "salt"))
    )
    is_large_bucket = col("salt").isNotNull() | (col("members") > HOT_BUCKET_THRESHOLD)
    collisions_df = counted_df.filter(is_large_bucket | (col("members") > 1))
    return collisions_df.select(*postings.columns, is_large_bucket.alias("crowded"))


def exclude_first_per_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Return rows whose `order_col` exceeds the minimum for their key, which is added as `first`."""
    bounds_df = df.groupBy(key_col).agg(
        F.min(order_col).alias("first"), F.max(order_col).alias("last")
    )
    first_df = materialize_lookup(
        bounds_df.filter(col("first") < col("last")).drop("last")
    )
    return df.join(first_df, key_col).filter(col(order_col) > col("first"))
