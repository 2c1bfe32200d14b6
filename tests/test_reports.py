"""Tests for approximate and model-based reports against exact results and held-out data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.reports import distinct_ids, queries
from smeltery.reports.amounts import compute_amount_quantiles
from smeltery.reports.outliers import trim_outliers
from smeltery.reports.tiers import fit_tiers
from smeltery.reports.traffic import SERIES, forecast_volume
from smeltery.sources.datasets import FEED
from smeltery.sources.replay import DEFAULT_CUTOFF, filter_by_arrival
from tests.comparison import assert_same_rows
from tests.frames import (
    INFINITY,
    NAN,
    START,
    at,
    collect_by_key,
    event,
    feed,
    collect_tuples,
)


def amounts_by_label(events_df):
    amounts = defaultdict(list)
    for label, amount in collect_tuples(events_df, "event_type", "amount"):
        if label is not None and amount is not None and 0 < amount < INFINITY:
            amounts[label].append(amount)
    return {label: sorted(values) for label, values in amounts.items()}


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, request, data
):
    events_df = FEED.read(spark, request.getfixturevalue(f"{data}_dir"))
    amounts = amounts_by_label(events_df)
    for label, count, *quantiles in collect_tuples(
        compute_amount_quantiles(events_df.repartition(13))
    ):
        values = amounts.pop(label)
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(values, quantile)
            upper_rank = bisect_right(values, quantile)
            assert (
                lower_rank < upper_rank and lower_rank <= (probability + 0.002) * count
            )
            assert upper_rank >= (probability - 0.002) * count
    assert not amounts


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    ids_by_day, seen_ids = defaultdict(list), set()
    for id, arrived_ts in collect_tuples(
        FEED.read(spark, data_dir), "id", "arrived_ts"
    ):
        ids_by_day[arrived_ts.date()].append(id)
    estimates = collect_tuples(queries.approx_distinct_events(spark, data_dir))
    for day, row_count, daily_estimate, cumulative_estimate in sorted(estimates):
        assert row_count == len(ids_by_day[day])
        daily_ids = set(ids_by_day.pop(day)) - {None}
        seen_ids |= daily_ids
        assert (daily_estimate, cumulative_estimate) == pytest.approx(
            (len(daily_ids), len(seen_ids)), rel=0.02
        )
    assert not ids_by_day


def test_daily_sketches_are_overwritten_and_support_range_queries(spark, database):
    def make_day_events(day_offset, *ids):
        return [event(id, arrived_ts=at(days=day_offset)) for id in ids]

    for batch in (
        make_day_events(0, None) + make_day_events(1, 1, 2) + make_day_events(2, 9),
        make_day_events(2, 2, 3, 3),
    ):
        distinct_ids.store_daily_sketches(feed(spark, *batch), database)
    daily_counts = sorted(collect_tuples(distinct_ids.distinct_ids_by_day(database)))
    assert [row[1:] for row in daily_counts] == [(1, 0, 0), (2, 2, 2), (3, 2, 3)]
    for first_day, last_day, expected in [(1, 2, (5, 3)), (7, 8, (0, 0))]:
        date_range = at(days=first_day).date(), at(days=last_day).date()
        assert collect_tuples(
            distinct_ids.distinct_ids_between(database, *date_range)
        ) == [expected]


def spread(amounts):
    return statistics.pvariance([math.log1p(amount) for amount in amounts]) * len(
        amounts
    )


def brute_force_min_spread(amounts, tier_count):
    """Return the minimum within-tier sum of squares over all splits of the distinct amounts."""
    start_indices = [amounts.index(amount) for amount in sorted(set(amounts))]
    cost = {
        (a, b): spread(amounts[a:b])
        for a, b in combinations([*start_indices, len(amounts)], 2)
    }
    return min(
        sum(cost[tier] for tier in pairwise([0, *splits, len(amounts)]))
        for splits in combinations(start_indices[1:], tier_count - 1)
    )


_rng = random.Random(23)
TIER_CASES = {
    "one amount": [7.0] * 3,
    "fewer amounts than tiers": [1.0, 1.0, math.nextafter(1.0, 2), 1e300],
    "skewed": sum(
        ([_rng.lognormvariate(3, 2)] * _rng.choice([1, 1, 40]) for _ in range(22)), []
    ),
    "a tight cluster": [
        1e-9,
        1e12,
        1e200,
        *[50 + _rng.random() / 1e6 for _ in range(20)],
    ],
}


@pytest.mark.parametrize("case", TIER_CASES)
def test_tiers_cover_all_amounts_and_are_near_optimal(spark, case):
    amounts = sorted(TIER_CASES[case])
    invalid_events = [event(amount=amount) for amount in (NAN, INFINITY, 0.0, None)] + [
        event(1, None)
    ]
    tiers = sorted(
        collect_tuples(
            fit_tiers(feed(spark, *invalid_events, *[event(amount=a) for a in amounts]))
        )
    )
    amounts_by_tier = [
        [a for a in amounts if low <= a <= high] for _, low, high, _, _ in tiers
    ]
    assert sum(amounts_by_tier, []) == amounts
    assert tiers == [
        (
            tier,
            values[0],
            values[-1],
            len(values),
            pytest.approx(statistics.fmean(map(math.log1p, values))),
        )
        for tier, values in enumerate(amounts_by_tier, 1)
    ]
    assert len(tiers) == min(5, len(set(amounts)))
    assert sum(map(spread, amounts_by_tier)) <= 1.07 * brute_force_min_spread(
        amounts, len(tiers)
    )


def test_outlier_trimming_is_exact_for_extreme_and_nearly_equal_amounts(spark):
    groups = {
        "one": [3.0],
        "equal": [0.1] * 30,
        "never settles": [1.0] * 40 + [100.0**power for power in range(1, 14)],
        "close together": [1e9 + step / 100 for step in range(30)] + [1e9 + 5, 1e15],
        "low outlier": [100.0] * 20 + [101.0] * 15 + [0.01],
    }
    events = [event(1, label, amount) for label in groups for amount in groups[label]]
    trimmed_df = trim_outliers(feed(spark, *events))
    actual = collect_by_key(
        trimmed_df, "event_type", "kept_count", "rounds", "kept_mean", "kept_max"
    )
    for label, values in groups.items():
        iterations = 0
        while iterations < 10 and len(set(values)) > 1:
            mean, threshold = statistics.mean(values), 3 * statistics.stdev(values)
            if (inliers := [a for a in values if abs(a - mean) <= threshold]) == values:
                break
            values, iterations = inliers, iterations + 1
        mean = pytest.approx(statistics.mean(values), rel=1e-14)
        assert actual[label] == (len(values), iterations, mean, max(values))


def test_forecast_beats_mean_baseline_on_held_out_week(spark, sample_dir):
    arrivals = [
        (label if label in SERIES else "rest", ts)
        for label, ts in collect_tuples(
            FEED.read(spark, sample_dir), "event_type", "arrived_ts"
        )
    ]
    train_hours = (
        DEFAULT_CUTOFF - min(ts for _, ts in arrivals)
    ).total_seconds() / 3600
    train_counts = Counter(series for series, ts in arrivals if ts < DEFAULT_CUTOFF)
    hourly_counts = Counter(
        (s, ts.replace(minute=0, second=0, microsecond=0)) for s, ts in arrivals
    )
    forecast = collect_tuples(queries.hourly_volume_forecast(spark, sample_dir))
    assert len({row[:2] for row in forecast}) == len(forecast) == 4 * 168
    assert all(
        actual == hourly_counts[series, hour] for series, hour, actual, _ in forecast
    )
    forecast_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in forecast
    )
    baseline_error = sum(
        abs(actual - train_counts[series] / train_hours)
        for series, _, actual, _ in forecast
    )
    assert forecast_error < 0.5 * baseline_error


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    events_df = FEED.read(spark, awkward_dir)
    history_df = filter_by_arrival(events_df, end=DEFAULT_CUTOFF)
    assert_same_rows(
        forecast_volume(events_df, DEFAULT_CUTOFF).drop("actual_count"),
        forecast_volume(history_df, DEFAULT_CUTOFF).drop("actual_count"),
    )


def test_forecast_ignores_spike_and_is_non_negative(spark):
    hours = range(-3 * 168, 0)
    steady_events = [
        event(1, "view", arrived_ts=at(hours=hour))
        for hour in [*hours, *hours, *[-5] * 500]
    ]
    declining_events = [
        event(1, "click", arrived_ts=at(hours=h))
        for h in hours
        for _ in range(-h // 100)
    ]
    forecast_df = forecast_volume(feed(spark, *steady_events, *declining_events), START)
    min_max_df = forecast_df.groupBy("series").agg(
        F.min("predicted_count").alias("least"), F.max("predicted_count").alias("most")
    )
    bounds = collect_by_key(min_max_df, "series", "least", "most")
    assert bounds["view"] == pytest.approx((2, 2)) and bounds["rest"] == (0, 0)
    assert 0 <= bounds["click"][0] <= bounds["click"][1] < 2


def test_isolated_old_event_does_not_lower_forecast(spark):
    hours = [*range(-3 * 168, 0), -50 * 168]
    forecast_df = forecast_volume(
        feed(spark, *[event(arrived_ts=at(hours=h)) for h in hours]), START
    )
    predicted = collect_tuples(
        forecast_df.filter(col("series") == "view"), "predicted_count"
    )
    assert predicted == [(pytest.approx(1),)] * 168
