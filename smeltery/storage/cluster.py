"""Cluster and partition information that requires a classic (non-Connect) Spark session."""

from pyspark.sql import DataFrame, SparkSession


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can currently run in parallel."""
    return spark.sparkContext.defaultParallelism


def task_count(df: DataFrame) -> int:
    """Return the number of partitions, and therefore tasks, in a scan of `df`."""
    return df.rdd.getNumPartitions()
