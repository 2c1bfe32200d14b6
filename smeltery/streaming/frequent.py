"""Track the most frequent event types (heavy hitters) in a stream with unbounded cardinality."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, greatest, inline, lit

from smeltery.operators.layers import keep_non_null_rows
from smeltery.storage import Database
from smeltery.streaming.job import StreamJob
from smeltery.streaming.sinks import totals_job

FREQUENT_TYPES = "frequent_event_types"

# The count error of a frequent-items sketch with m counters is at most this factor times N / m.
_ERROR_FACTOR = 3.5


def frequent_types_job(
    feed: DataFrame,
    database: Database,
    progress: str | None = None,
    share: float = 0.005,
    error: float = 0.0005,
) -> StreamJob:
    """Build a job that estimates counts of event types making up at least `share` of non-null rows.

    Each estimate is within `error` times the total row count. Event types less than `2 * error`
    below `share` may also be included. The only state is a fixed-size sketch and the exact row
    count; tasks shuffle sketches rather than individual values.
    """
    if not 0 < error < share / 2:
        raise ValueError("the error must be positive and less than half the share")
    threshold = share - error
    k = lit(math.ceil(1 / (threshold - error)))
    max_items_tracked = greatest(k, lit(math.ceil(_ERROR_FACTOR / error)))
    top_k = call_function("approx_top_k", col("event_type"), k, max_items_tracked)
    top_k_df = keep_non_null_rows(feed).agg(
        top_k.alias("top"), count("*").alias("total_rows")
    )
    frequent_df = top_k_df.select(
        inline("top").alias("event_type", "estimated_count"), "total_rows"
    ).filter(col("estimated_count") >= col("total_rows") * threshold)
    table = database.table(FREQUENT_TYPES)
    return totals_job(
        "frequent_types", frequent_df, table, "Dominant event types", progress
    )
