import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from smeltery.functions import money, utc
from smeltery.functions.rules import normalize_label, is_clean, rejection_reason
from smeltery.functions.synthetic import (
    backdated_timestamp,
    round_robin_label,
    random_amount,
)
from smeltery.operators.layers import clean, summarize
from smeltery.sources.queries import (
    FIXED_RUN_TIME,
    count_feed_rows,
    synthetic_raw_events,
)
from smeltery.sources.synthetic import id_range, generate_synthetic_events
from tests.frames import INFINITY, NAN, collect_by_key, make_df, collect_tuples


@pytest.mark.parametrize("tasks", [1, 7])
def test_half_cents_round_up_under_any_partitioning(spark, tasks):
    rng = random.Random(3)
    rows = [
        (rng.randrange(300), rng.randrange(1, 20_000) * 5 / 1000) for _ in range(6000)
    ]
    exact_totals = dict.fromkeys(range(300), Decimal(0))
    for group, amount in rows:
        exact_totals[group] += Decimal(str(amount))
    amounts_df = make_df(spark, "g INT, amount DOUBLE", rows).repartition(tasks)
    totals_df = amounts_df.groupBy("g").agg(
        money.from_micros_rounded(money.sum_micros()).alias("total")
    )
    assert collect_by_key(totals_df, "g", "total") == {
        group: float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for group, total in exact_totals.items()
    }


def test_micros_round_trip_preserves_extreme_and_non_finite_amounts(spark):
    amounts = [1e-30, 0.1234567891, 1e18, INFINITY, NAN]
    df = make_df(spark, "amount DOUBLE", [(amount,) for amount in amounts])
    round_tripped = collect_tuples(
        df.select(money.from_micros(money.to_micros(col("amount"))))
    )
    expected = pytest.approx(amounts, rel=1e-15, abs=0, nan_ok=True)
    assert [amount for (amount,) in round_tripped] == expected


def test_utc_hour_and_date_are_floored_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 3, 9, tzinfo=UTC),
    ]
    df = make_df(spark, "ts TIMESTAMP", [(ts,) for ts in [*timestamps, None]])
    assert collect_tuples(
        df.select(utc.floor_timestamp("ts", utc.HOUR), utc.date("ts"))
    ) == [
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31)),
        (timestamps[1], date(2025, 3, 9)),
        (None, None),
    ]


def test_is_clean_is_consistent_with_rejection_reason(spark):
    cases = [
        (None, None, "null_amount"),
        (None, -0.0, "zero_amount"),
        ("view", 0.0, "zero_amount"),
        ("view", -INFINITY, "negative_amount"),
        (None, NAN, "null_type"),
        ("", NAN, None),
        ("view", 5e-324, None),
    ]
    df = make_df(spark, "event_type STRING, amount DOUBLE, expected STRING", cases)
    assert collect_tuples(df.select(rejection_reason(), is_clean())) == [
        (reason, reason is None) for *_, reason in cases
    ]


def test_normalize_label_changes_only_ascii_characters(spark):
    expected = {"\r\n Vi EW\t": "vi ew", "\u00a0\u00c9A": "\u00a0\u00c9a", " ": ""}
    df = make_df(spark, "label STRING", [(label,) for label in expected])
    assert (
        collect_by_key(
            df.withColumn("folded", normalize_label("label")), "label", "folded"
        )
        == expected
    )


def test_round_robin_label_handles_negative_ids(spark):
    labels_df = spark.range(-2, 4).withColumn("label", round_robin_label(col("id")))
    assert [row.label for row in labels_df.collect()] == [
        "click",
        "purchase",
        "view",
    ] * 2


def test_deterministic_events_have_expected_totals(spark):
    gold_df = summarize(clean(generate_synthetic_events(spark, deterministic=True)))
    assert collect_by_key(gold_df, "event_type", "event_count", "total_amount") == {
        "view": (3333, 169068.42),
        "click": (3332, 166006.85),
        "purchase": (3333, 167397.99),
    }


def test_deterministic_amounts_stay_in_range_for_extreme_keys(spark):
    keys_df = make_df(spark, "id BIGINT", [(2**63 - 1,), (-(2**63),)])
    amounts = collect_tuples(
        keys_df.select(random_amount(col("id"), high=5, deterministic=True))
    )
    assert all(0 <= amount <= 5 for (amount,) in amounts)


def test_random_events_have_uniform_cent_amounts_and_one_second_spacing(
    spark, sample_dir
):
    events = synthetic_raw_events(spark, sample_dir).toArrow().sort_by("id")
    count = count_feed_rows(spark, sample_dir)
    amounts = np.sort(events["amount"].to_numpy())
    assert events["id"].to_pylist() == list(range(count))
    assert events["event_ts"][-1].as_py() == FIXED_RUN_TIME - timedelta(
        seconds=count - 1
    )
    assert (
        0 <= amounts[0] and amounts[-1] <= 100 and (amounts.round(2) == amounts).all()
    )
    assert np.abs(np.arange(count) / count - amounts / 100).max() < 3 / math.sqrt(count)


def test_random_amounts_differ_between_runs(spark):
    first, second = (
        collect_tuples(generate_synthetic_events(spark, 50), "amount") for _ in range(2)
    )
    assert first != second


def test_backdated_timestamp_is_relative_to_now_by_default(spark):
    [(timestamp,)] = collect_tuples(
        spark.range(1).select(backdated_timestamp(lit(3600)))
    )
    assert abs(datetime.now(UTC) - timedelta(hours=1) - timestamp) < timedelta(
        minutes=5
    )


def test_id_range_scales_partitions_and_rejects_negative_size(spark):
    assert id_range(spark, 10**11).rdd.getNumPartitions() == 10_000
    with pytest.raises(ValueError, match="negative"):
        id_range(spark, -1)
