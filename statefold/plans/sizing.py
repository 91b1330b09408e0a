"""Choose the partition count for a step from its exact input row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.statefold.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Below this many rows, the overhead of launching a task outweighs the gain in parallelism.
_MIN_ROWS_PER_TASK = 10_000
# Maximum number of sparse partitions to coalesce into one task.
_PARTITIONS_PER_TASK = 32


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task. Keys and groups that exceed it are split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that first uses the available cores, then keeps tasks near their target size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, math.ceil(row_count / get_rows_per_task(spark)))


def choose_fixed_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a fixed partition count for a step too small to be skewed, or None to defer to adaptive execution."""
    return (
        choose_partition_count(spark, row_count)
        if row_count <= get_rows_per_task(spark)
        else None
    )


def coalesce_for_rows(df: DataFrame, num_partitions: int, row_count: int) -> DataFrame:
    """Coalesce about ``row_count`` rows in ``num_partitions`` partitions into the fewest tasks that use all cores.

    Every task adds driver overhead, however few rows it produces. Each task still processes one partition at a time.
    """
    spark = df.sparkSession
    min_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_partitions / _PARTITIONS_PER_TASK),
    )
    num_tasks = max(min_tasks, choose_partition_count(spark, row_count))
    return df.coalesce(num_tasks) if num_tasks < num_partitions else df
