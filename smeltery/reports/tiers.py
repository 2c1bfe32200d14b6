"""Cluster event amounts into tiers with one-dimensional k-means on the log amount.

Spark aggregates the events into a histogram with a bounded number of bins, and dynamic programming
finds the optimal grouping of bins into tiers. Bins are refined until the within-bin sum of squared
errors (SSE) is negligible, which guarantees that the tiers are near-optimal for the raw events.
"""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log1p, var_pop

from smeltery.operators.layers import filter_measurable
from smeltery.storage.scratch import materialize

# With SSE W within bins and Q between a tier's bins, the tiers cost Q + W, and the optimal cost
# is at least (sqrt(Q) - sqrt(W))**2. At this W / Q ratio the two are under 7% apart.
_NEGLIGIBLE_SPREAD = 0.001
_NEW_BINS_PER_PASS = 1024
_BINS_SPLIT_PER_PASS = 16


def fit_tiers(events_df: DataFrame, tier_count: int = 5) -> DataFrame:
    """Split clean, finite amounts into ranges that minimize the SSE of ln(1 + amount).

    Returns each tier's number, min and max amount, row count and mean log amount. If there are
    fewer distinct amounts than tiers, each amount gets its own tier.
    """
    amounts_df = filter_measurable(events_df).select("amount")
    edges: list[float] = []
    while True:
        histogram_df = materialize(_build_histogram(amounts_df, edges))
        bins = sorted(histogram_df.collect(), key=lambda row: row.low)
        tier_starts, between_bin_sse = _find_optimal_cuts(
            bins, min(tier_count, len(bins))
        )
        splittable_bins = [row for row in bins if row.low < row.high]
        within_bin_sse = sum(row.spread for row in splittable_bins)
        if not splittable_bins or (
            len(bins) >= tier_count
            and within_bin_sse <= _NEGLIGIBLE_SPREAD * between_bin_sse
        ):
            return _summarize_tiers(
                histogram_df, [bins[start].low for start in tier_starts]
            )
        edges = sorted({*edges, *_refine_bin_edges(splittable_bins)})


def _build_histogram(amounts_df: DataFrame, edges: list[float]) -> DataFrame:
    """Return one row per non-empty bin, at most `len(edges) + 1` rows."""
    splits = [float("-inf"), 0.0, *edges, float("inf")]
    log_amount = log1p("amount")
    return (
        Bucketizer(splits=splits, inputCol="amount", outputCol="bin")
        .transform(amounts_df)
        .groupBy("bin")
        .agg(
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
            F.count("*").alias("rows"),
            avg(log_amount).alias("mean"),
            (var_pop(log_amount) * F.count("*")).alias("spread"),
        )
        .drop("bin")
    )


def _refine_bin_edges(splittable_bins: list[Row]) -> list[float]:
    """Return edges that split the highest-SSE bins, always including each bin's max amount."""
    bins_to_split = sorted(splittable_bins, key=lambda row: row.spread)[
        -_BINS_SPLIT_PER_PASS:
    ]
    edges = []
    sub_bin_count = _NEW_BINS_PER_PASS // len(bins_to_split)
    for row in bins_to_split:
        log_edges = np.linspace(
            np.log1p(row.low), np.log1p(row.high), sub_bin_count + 1
        )
        edges += [*np.expm1(log_edges[1:-1]).clip(row.low, row.high).tolist(), row.high]
    return edges


def _find_optimal_cuts(bins: list[Row], tier_count: int) -> tuple[list[int], float]:
    """Return the index of each tier's first bin and the remaining between-bin SSE."""
    weights = np.array([row.rows for row in bins], dtype=float)
    means = np.array([row.mean for row in bins])
    # cost[t, e] is the min SSE of t tiers over the first e bins; start[t, e] begins the last tier.
    cost = np.full((tier_count + 1, len(bins) + 1), np.inf)
    cost[0, 0] = 0.0
    start = np.zeros(cost.shape, dtype=int)
    for end in range(1, len(bins) + 1):
        # Center on the tier's last bin for numerical stability when bin means are close together.
        offsets = means[:end] - means[end - 1]
        count, total, sum_of_squares = (
            (weights[:end] * offsets**p)[::-1].cumsum()[::-1] for p in range(3)
        )
        candidate_costs = cost[:-1, :end] + (sum_of_squares - total**2 / count).clip(
            min=0.0
        )
        cost[1:, end], start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    bounds = [len(bins)]
    for tier in range(tier_count, 0, -1):
        bounds.insert(0, start[tier, bounds[0]])
    return bounds[:-1], cost[-1, -1]


def _summarize_tiers(histogram_df: DataFrame, lower_bounds: list[float]) -> DataFrame:
    tier = sum([(col("low") >= bound).cast("int") for bound in lower_bounds], lit(0))
    return histogram_df.groupBy(tier.alias("tier")).agg(
        F.min("low").alias("low_amount"),
        F.max("high").alias("high_amount"),
        F.sum("rows").alias("event_count"),
        (F.sum(col("mean") * col("rows")) / F.sum("rows")).alias("mean_size"),
    )
