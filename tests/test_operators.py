"""Operator tests against brute-force Python reference implementations."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from smeltery.operators import distribution, layers
from smeltery.operators.balances import (
    balance_total,
    aggregate_balances,
    balance_delta_columns,
)
from smeltery.operators.distribution import (
    apply_with_skew_handling,
    with_group_aggregates,
    null_safe_anti_join,
)
from smeltery.operators.gaps import find_missing_ranges, find_present_ranges
from smeltery.operators.latest import get_latest_deliveries
from smeltery.operators.neighbours import with_previous_row
from smeltery.operators.quantiles import compute_exact_quantiles
from smeltery.operators.running import with_running_sums
from smeltery.operators.time_joins import count_nearby_points, with_min_upcoming_value
from smeltery.storage.partitions import filter_partitions
from smeltery.sources.datasets import FEED
from tests.awkward import write_tables
from tests.comparison import assert_same_rows
from tests.frames import (
    NAN,
    at,
    collect_multiset,
    collect_by_key,
    event,
    feed,
    make_df,
    collect_tuples,
)

LEAST, GREATEST = -(2**63), 2**63 - 1


@pytest.fixture
def edge_events(spark):
    return feed(
        spark,
        event(1, "view", 10.0),
        event(1, "view", 10.0),
        event(2, "view", 0.0),
        event(3, "view", -5.0),
        event(4, "view", None),
        event(5, None, 7.0),
        event(6, "", 1.0),
        event(7, "click", 0.004),
        event(8, "click", 0.004),
        event(9, "purchase", NAN),
    )


def test_silver_keeps_duplicates_empty_event_types_and_nan(edge_events):
    silver_df = layers.clean(edge_events)
    assert sorted(row.id for row in silver_df.collect()) == [1, 1, 6, 7, 8, 9]
    assert_same_rows(
        silver_df, layers.keep_non_null_rows(layers.keep_positive_rows(edge_events))
    )


def test_nan_is_kept_when_file_statistics_show_no_positive_amount(spark, tmp_path):
    data_dir = write_tables(
        {FEED: [event(amount=a) for a in (NAN, 0.0, -1.0)]}, tmp_path
    )
    assert layers.clean(FEED.read(spark, data_dir)).count() == 1
    assert layers.keep_positive_rows(FEED.read(spark, data_dir)).count() == 1


def test_gold_rounds_after_summing(edge_events):
    gold_df = layers.summarize_with_average(layers.clean(edge_events))
    metrics = collect_by_key(
        gold_df, "event_type", "event_count", "total_amount", "avg_amount"
    )
    assert metrics.pop("purchase") == pytest.approx((1, NAN, NAN), nan_ok=True)
    assert metrics == {
        "view": (2, 20.0, 10.0),
        "": (1, 1.0, 1.0),
        "click": (2, 0.01, 0.004),
    }


def test_null_key_forms_separate_group(edge_events):
    counts = collect_by_key(layers.count_by(edge_events), "event_type", "count")
    assert counts == {"view": 5, None: 1, "": 1, "click": 2, "purchase": 1}


def test_tied_deliveries_are_ranked_by_time_amount_and_code_point(spark):
    deliveries_df = feed(
        spark,
        *[event(1, "late", None, None, at(hours=1)), event(1, "early")],
        *[event(2, "dated", None), event(2, "undated", 9.0, None)],
        *[event(3, "nan", NAN), event(3, "number", 1e300)],
        *[event(4, "\U0001f600"), event(4, "\uff5e"), event(4, None), event(None)],
    )
    latest = collect_by_key(
        get_latest_deliveries(deliveries_df), "id", "event_type", "deliveries"
    )
    assert latest == {
        1: ("late", 2),
        2: ("dated", 2),
        3: ("nan", 2),
        4: ("\U0001f600", 3),
    }


_BOUNDARY_VALUES = st.builds(
    lambda boundary, offset: min(max(boundary + offset, LEAST), GREATEST),
    st.sampled_from([LEAST, -(2**44), -64, 0, 64, 2**22, 2**44, GREATEST]),
    st.integers(-4, 4),
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(_BOUNDARY_VALUES | st.integers(LEAST, GREATEST), max_size=40),
        min_size=10,
    )
)
@example([[LEAST, GREATEST], [*range(-200, 200)], [*range(0, 300, 2)], [5, 5], [None]])
def test_finds_missing_ranges_for_arbitrary_integers(spark, sequences):
    rows = [(key, value) for key, values in enumerate(sequences) for value in values]
    present_df = find_present_ranges(
        make_df(spark, "k INT, v BIGINT", rows), "v", ["k"]
    )
    assert collect_multiset(find_missing_ranges(present_df, ["k"])) == Counter(
        (key, low + 1, high - 1, high - low - 1 if high - low - 1 <= GREATEST else None)
        for key, values in enumerate(sequences)
        for low, high in pairwise(sorted(set(values) - {None}))
        if high > low + 1
    )


@pytest.mark.parametrize("sort_limit", [3, 1_000_000])
def test_exact_quantiles_with_and_without_range_narrowing(spark, sort_limit):
    rng = random.Random(7)
    groups = {
        "one": [4],
        "equal": [9] * 50,
        "signed": [rng.randrange(-500, 500) for _ in range(301)],
        "crowded": [
            10**17 + rng.randrange(10 ** rng.randrange(1, 14)) for _ in range(2000)
        ],
        "extreme": [LEAST, -1, 0, GREATEST],
    }
    quantiles = {
        "least": Fraction(0),
        "half": Fraction(1, 2),
        "tail": Fraction(99, 100),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result_df = compute_exact_quantiles(
        make_df(spark, "k STRING, v BIGINT", rows),
        ["k"],
        "v",
        quantiles,
        sort_limit=sort_limit,
    )
    assert collect_by_key(result_df, "k", *quantiles) == {
        name: tuple(
            sorted(values)[max(math.ceil(q * len(values)), 1) - 1]
            for q in quantiles.values()
        )
        for name, values in groups.items()
    }


def test_running_sums_carry_across_buckets(spark):
    rng = random.Random(11)
    rows = [
        (rng.choice("aaaabc"), rng.randrange(200), rng.randrange(5)) for _ in range(600)
    ]
    result_df = with_running_sums(
        make_df(spark, "k STRING, o INT, m INT", rows), ["k"], "o", ["m"], 9
    )
    assert collect_multiset(result_df, "k", "o", "m_so_far", "m_total") == Counter(
        (
            key,
            order,
            sum(m for k, o, m in rows if k == key and o <= order),
            sum(m for k, _, m in rows if k == key),
        )
        for key, order, _ in rows
    )


def _random_timestamp(rng: random.Random):
    return at(seconds=20 * rng.randrange(600), microseconds=rng.choice([-1, 0, 0, 1]))


def test_min_upcoming_value_matches_brute_force(spark):
    rng = random.Random(13)
    timestamps = [_random_timestamp(rng) for _ in range(300)] + [
        at(days=-400),
        at(days=400),
        at(hours=1),
        None,
    ]
    schedule = [(ts, rng.randrange(1000)) for ts in rng.choices(timestamps[:300], k=25)]
    schedule += [(at(hours=1, microseconds=-1), 0), (schedule[0][0], 1), (None, -1)]
    result_df = with_min_upcoming_value(
        make_df(spark, "t TIMESTAMP", [(ts,) for ts in timestamps]),
        "t",
        make_df(spark, "due TIMESTAMP, v INT", schedule),
        "due",
        "v",
    )
    assert collect_multiset(result_df) == Counter(
        (ts, min((v for due, v in schedule if due and ts and due >= ts), default=None))
        for ts in timestamps
    )


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("minutes", [1, 60])
def test_nearby_points_are_counted_with_microsecond_precision(spark, minutes, crowded):
    rng = random.Random(17)
    tolerance = timedelta(minutes=minutes)
    points = [
        (rng.choice([1, 1, 1, 2, 4, None]), _random_timestamp(rng)) for _ in range(1500)
    ]
    probes = [
        (probe_id, rng.choice([1, 2, 3]), _random_timestamp(rng))
        for probe_id in range(200)
    ]
    result_df = count_nearby_points(
        make_df(spark, "n INT, k INT, t TIMESTAMP", probes),
        make_df(spark, "k INT, t TIMESTAMP", points),
        "k",
        "t",
        tolerance,
        crowded,
    )
    nearby_by_probe = {
        probe_id: [t for k, t in points if k == key and abs(t - probe_ts) <= tolerance]
        for probe_id, key, probe_ts in probes
    }
    assert collect_by_key(result_df, "n", "nearby_count", "nearby_first") == {
        probe_id: (len(times), min(times, default=None))
        for probe_id, times in nearby_by_probe.items()
    }


def test_group_aggregates_cover_all_salts_and_null_keys(spark):
    df = make_df(
        spark, "k STRING, v BIGINT", [("hot", v) for v in range(5000)] + [(None, 7)] * 2
    )
    aggregates = {"least": (F.min, col("v")), "rows": (F.sum, lit(1))}
    result_df = with_group_aggregates(df, ["k"], "v", aggregates)
    assert collect_multiset(result_df, "k", "least", "rows") == {
        ("hot", 0, 5000): 5000,
        (None, 7, 2): 2,
    }


def test_null_safe_anti_join_matches_null_and_nan_keys(spark):
    left_df = make_df(spark, "v DOUBLE", [(None,), (NAN,), (1.0,), (1.0,)])
    right_df = make_df(spark, "v DOUBLE", [(None,), (NAN,)])
    assert collect_multiset(null_safe_anti_join(left_df, right_df, ["v"])) == {
        (1.0,): 2
    }


@pytest.mark.parametrize("wanted", [[], [1], [None], [2, None]])
def test_partitions_are_filtered_by_value(spark, wanted):
    df = make_df(spark, "p INT", [(1,), (2,), (None,)])
    assert {row.p for row in filter_partitions(df, "p", wanted).collect()} == set(
        wanted
    )


def test_retracting_huge_amounts_preserves_cent_precision(spark):
    huge_amounts = [(1e15,), (3e18,), (1e300,), (7e200,)]
    added_df = make_df(spark, "a DOUBLE", [(0.1,), (0.205,), *huge_amounts]).select(
        balance_delta_columns(col("a"), 1)
    )
    retracted_df = make_df(spark, "a DOUBLE", huge_amounts).select(
        balance_delta_columns(col("a"), -1)
    )
    balance_df = aggregate_balances(added_df.unionByName(retracted_df), [])
    assert collect_tuples(balance_df.select("event_count", balance_total())) == [
        (2, 0.31)
    ]
    assert collect_tuples(aggregate_balances(added_df, []).select(balance_total())) == [
        (1e300,)
    ]


def test_previous_row_is_found_across_blocks_of_any_size(spark):
    numbers = [-(2**63), -1, 0, 1, 2**22 - 1, 2**22, 2**30, 2**44, 2**44 + 1, 2**63 - 1]
    df = make_df(
        spark, "key INT, n LONG", [(key, n) for key in (1, None) for n in numbers]
    )
    actual = collect_multiset(
        with_previous_row(df, ["key"], col("n")), "previous.n", "key", "n"
    )
    pairs = list(zip([None, *numbers], numbers))
    assert actual == {
        (previous, key, n): 1 for key in (1, None) for previous, n in pairs
    }


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("crowded", [False, True])
def test_previous_row_is_found_within_blocks_and_at_block_boundaries(
    spark, crowded, descending
):
    offsets = range(-2, 2)
    numbers = [
        (high << 44) + (mid << 22) + low
        for high in offsets
        for mid in offsets
        for low in offsets
    ]
    numbers.sort(reverse=descending)
    values_by_key = {
        "all": numbers,
        "some": numbers[::3],
        None: numbers[::7],
        "one": numbers[:1],
    }
    df = make_df(
        spark,
        "key STRING, n LONG",
        [(k, n) for k, values in values_by_key.items() for n in values],
    )
    result_df = with_previous_row(df, ["key"], col("n"), crowded, descending)
    actual = collect_multiset(result_df, "key", "previous.n", "n")
    assert actual == {
        (k, *p): 1
        for k, values in values_by_key.items()
        for p in pairwise([None, *values])
    }


@pytest.mark.parametrize(
    ("crowd_rows", "listed", "expected"),
    [(3, 2, set()), (2, 2, {1, None}), (2, 1, {1, 2, None})],
)
def test_skew_handling_applies_only_to_hot_keys_unless_there_are_too_many(
    spark, monkeypatch, crowd_rows, listed, expected
):
    monkeypatch.setattr(distribution, "CROWD_ROWS", crowd_rows)
    monkeypatch.setattr(distribution, "LISTED_CROWDS", listed)
    input_keys = [1, 1, 2, None], [1, 2, None, None]

    def union_with_skew_flag(left, right, crowded):
        return left.union(right).withColumn("crowded", lit(crowded))

    result_df = apply_with_skew_handling(
        union_with_skew_flag,
        "k",
        *[make_df(spark, "k INT", zip(keys)) for keys in input_keys],
    )
    assert collect_multiset(result_df) == Counter(
        (key, key in expected) for keys in input_keys for key in keys
    )
