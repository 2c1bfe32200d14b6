"""Deduplicate event deliveries or revisions, keeping the latest record.

Both functions use an aggregate rather than a ranking window. Partial aggregation keeps one
candidate per id in each task before the shuffle, so even an id with a third of all rows doesn't
cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from smeltery.sources.datasets import EVENT_COLUMNS


def get_latest_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return the latest delivery of each non-null id, with a `deliveries` count.

    Ties are broken by the greatest event time, then amount, then event type, so the result doesn't
    depend on row order.
    """
    sort_key = struct("arrived_ts", "event_ts", "amount", "event_type")
    return (
        feed_df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(sort_key).alias("latest"), count("*").alias("deliveries"))
        .select("id", "latest.*", "deliveries")
        .select(*EVENT_COLUMNS, "arrived_ts", "deliveries")
    )


def get_latest_revisions(
    revisions_df: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the row with the highest `revision_id` for each key, even if it is a deletion."""
    values = struct(*[column for column in revisions_df.columns if column not in keys])
    latest_df = revisions_df.groupBy(*keys).agg(
        max_by(values, "revision_id").alias("newest")
    )
    return latest_df.select(*keys, "newest.*")
