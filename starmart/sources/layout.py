"""Repartitioning to avoid small files and task skew in partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Input tasks that feed each write bucket of a partition; roughly the number of table partitions.
TASKS_PER_WRITE_BUCKET = 32
MIN_WRITE_BUCKETS = 4


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column, salted into buckets that are written in parallel.

    Rebalancing by the partition column alone splits large partitions by compressed size. Duplicate
    rows compress to almost nothing, so they would all go to a single task.
    """
    partition_id = F.spark_partition_id()
    bucket = (
        F.floor(partition_id / (TASKS_PER_WRITE_BUCKET * MIN_WRITE_BUCKETS))
        * MIN_WRITE_BUCKETS
        + partition_id % MIN_WRITE_BUCKETS
    )
    return (
        df.withColumn("_lane", bucket)
        .hint("rebalance", partition_by, "_lane")
        .drop("_lane")
    )
