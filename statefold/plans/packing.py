"""Process small independent groups within tasks, and separate out the large ones for distributed processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from statefold.plans.checkpoints import materialize
from statefold.plans.joins import skew_join
from statefold.plans.sizing import choose_partition_count, get_rows_per_task

# Using several bins per task evens out the random imbalance of hash partitioning.
_BINS_PER_TASK = 4


@dataclass(frozen=True)
class GroupSizeSplit:
    """A table's groups, split by exact row count into small groups that fit in one task and large groups."""

    keys: tuple[str, ...]
    small_rows: int
    large_groups: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizeSplit:
        is_large = col("count") > get_rows_per_task(df.sparkSession)
        group_sizes = materialize(
            df.groupBy(*keys).count(),
            n_large=count_if(is_large),
            small_rows=F.sum(when(~is_large, col("count"))),
        )
        large_groups = (
            materialize(group_sizes.frame.where(is_large).select(*keys)).frame
            if group_sizes.metrics["n_large"]
            else None
        )
        group_sizes.discard()
        return cls(tuple(keys), group_sizes.metrics["small_rows"] or 0, large_groups)

    def large(self, df: DataFrame) -> DataFrame:
        """Return the rows of the groups that need a distributed plan. ``large_groups`` must not be None."""
        return skew_join(df, self.large_groups, self.keys, "left_semi")

    def small(self, df: DataFrame) -> DataFrame:
        """Return the rows of the groups that fit in one task."""
        return (
            df
            if self.large_groups is None
            else skew_join(df, self.large_groups, self.keys, "left_anti")
        )

    def solve_small(
        self,
        df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to bins of complete small groups. Each bin holds many groups, for efficient vectorisation."""
        spark = df.sparkSession
        partitions = choose_partition_count(spark, self.small_rows)
        n_bins = _BINS_PER_TASK * max(
            partitions, self.small_rows // get_rows_per_task(spark)
        )
        return (
            self.small(df)
            .withColumn("_pack", pmod(xxhash64(*self.keys), lit(n_bins)))
            .repartition(partitions, "_pack")
            .groupBy("_pack")
            .applyInArrow(lambda table: func(table.drop_columns("_pack")), schema)
        )
