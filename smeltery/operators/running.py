"""Running sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from smeltery.operators.distribution import get_shuffle_partitions
from smeltery.storage.scratch import materialize


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """For each measure `m`, add its group's running sum `m_so_far` and total `m_total`.

    Keys and measures must not be null. Rows are range-partitioned by `keys` and `order_col` into
    `num_partitions` roughly equal partitions (the shuffle partition count by default), so a large
    group spans many. Each partition is summed independently in `order_col` order, then offset by
    the totals of the preceding partitions.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df)
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *keys, order_col).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    partition_sums_df = partitioned_df.groupBy(*keys, "_slice").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    offsets_df = partition_sums_df.select(
        *keys,
        "_slice",
        *[
            (F.sum(m).over(group_window.orderBy("_slice")) - col(m)).alias(f"_{m}")
            for m in measures
        ],
        *[F.sum(m).over(group_window).alias(f"{m}_total") for m in measures],
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    return (
        partitioned_df.join(offsets_df, [*keys, "_slice"])
        .withColumns(
            {
                f"{m}_so_far": col(f"_{m}") + F.sum(m).over(partition_window)
                for m in measures
            }
        )
        .drop("_slice", *[f"_{m}" for m in measures])
    )
