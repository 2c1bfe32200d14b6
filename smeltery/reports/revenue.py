"""Revenue and volume by UTC day or hour, over clean events with a finite amount.

Every report pre-aggregates events, so window functions run over subtotals instead of raw events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    grouping_id,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from smeltery.functions import money, utc
from smeltery.functions.synthetic import FUNNEL_LABELS
from smeltery.operators.layers import (
    keep_non_null_rows,
    filter_measurable,
    compute_subtotals,
    with_total_amount,
)

# Grouping columns for each rollup grain.
_GRAINS = {
    "hour_type": ("hour", "event_type"),
    "day_type": ("day", "event_type"),
    "day": ("day",),
    "type": ("event_type",),
    "total": (),
}


def build_time_rollup(events_df: DataFrame) -> DataFrame:
    """Roll up the gold summary at five grains in one table.

    At hourly and daily grains, events without a timestamp are grouped under a null period.
    """
    hour = utc.floor_timestamp("event_ts", utc.HOUR).alias("hour")
    hourly_df = compute_subtotals(filter_measurable(events_df), [hour, "event_type"])
    keys = ("hour", "day", "event_type")
    grain = lit(None)
    for grain_name, group_cols in _GRAINS.items():
        grouping_mask = int(
            "".join("0" if key in group_cols else "1" for key in keys), base=2
        )
        grain = when(grouping_id() == grouping_mask, grain_name).otherwise(grain)
    return (
        hourly_df.withColumn("day", utc.floor_timestamp("hour", utc.DAY))
        .groupingSets(list(_GRAINS.values()), *keys)
        .agg(
            grain.alias("grain"),
            coalesce("hour", "day").alias("period_start"),
            F.sum("event_count").alias("event_count"),
            money.from_micros_rounded(F.sum("amount_micros")).alias("total_amount"),
        )
        .select("grain", "period_start", "event_type", "event_count", "total_amount")
    )


def funnel_by_day(events_df: DataFrame) -> DataFrame:
    """Count daily views, clicks, purchases and other events, with funnel conversion rates."""
    event_type = col("event_type")
    purchase_micros = when(
        event_type == "purchase", money.to_micros(col("amount"))
    ).otherwise(0.0)
    return (
        _with_event_day(events_df)
        .groupBy("event_day")
        .agg(
            *[
                count_if(event_type == step).alias(f"{step}_count")
                for step in FUNNEL_LABELS
            ],
            count_if(~event_type.isin(*FUNNEL_LABELS)).alias("other_count"),
            money.from_micros_rounded(F.sum(purchase_micros)).alias("purchase_amount"),
        )
        .withColumn("click_rate", try_divide("click_count", "view_count"))
        .withColumn("purchase_rate", try_divide("purchase_count", "click_count"))
    )


def top_labels_by_revenue(events_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` event types by revenue, with their share of the daily total.

    Ties are broken by event type. Spark applies the rank limit in each task before the shuffle,
    so daily totals are aggregated separately: computing them in the same window would send all of
    a day's event types to one task.
    """
    totals_df = with_total_amount(_daily_subtotals(events_df))
    rank_window = Window.partitionBy("event_day").orderBy(
        desc("total_amount"), "event_type"
    )
    top_df = totals_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    daily_totals_df = totals_df.groupBy("event_day").agg(
        F.sum("amount_micros").alias("day_micros")
    )
    share = col("amount_micros") / col("day_micros")
    return top_df.join(daily_totals_df, "event_day").select(
        "event_day", "place", "event_type", "total_amount", share.alias("revenue_share")
    )


def compute_running_revenue(events_df: DataFrame) -> DataFrame:
    """Compute daily, trailing seven-day and cumulative revenue per event type and active day."""
    type_window = Window.partitionBy("event_type").orderBy(unix_date("event_day"))

    def sum_revenue_since(day_offset: int) -> Column:
        return money.from_micros_rounded(
            F.sum("amount_micros").over(type_window.rangeBetween(day_offset, 0))
        )

    return _daily_subtotals(events_df).select(
        "event_type",
        "event_day",
        money.from_micros_rounded(col("amount_micros")).alias("day_amount"),
        sum_revenue_since(-6).alias("week_amount"),
        sum_revenue_since(Window.unboundedPreceding).alias("running_amount"),
    )


def _with_event_day(events_df: DataFrame) -> DataFrame:
    timestamped_df = keep_non_null_rows(filter_measurable(events_df), "event_ts")
    return timestamped_df.withColumn("event_day", utc.date("event_ts"))


def _daily_subtotals(events_df: DataFrame) -> DataFrame:
    return compute_subtotals(_with_event_day(events_df), ["event_day", "event_type"])
