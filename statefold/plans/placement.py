"""Pre-partitioned tables that are shuffled once and then joined in every iteration of a loop."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from statefold.plans.checkpoints import Snapshot, materialize
from statefold.plans.joins import counted_join, skew_join
from statefold.plans.sizing import (
    choose_partition_count,
    choose_fixed_partition_count,
    get_rows_per_task,
)

_SALT_BUCKETS_PER_TASK = 8
_SAMPLES_PER_SALT_BUCKET = 500
_ROWS_PER_DELTA_ROW = 8


def find_hot_keys(table: Snapshot, keys: Sequence[str]) -> DataFrame | None:
    """Return ``keys..., lanes`` for the keys that need salting to keep tasks balanced, or None if there are none.

    ``lanes`` is the key's number of salt buckets. A bucket is a fixed fraction of a partition, so the result has
    at most a few rows per partition regardless of the data, and is safe to broadcast. Key frequencies are
    estimated by sampling, as in range partitioning; they only affect where a row is stored.
    """
    spark = table.frame.sparkSession
    if table.rows <= get_rows_per_task(spark):
        return None
    rows_per_task = max(
        get_rows_per_task(spark),
        table.rows // choose_partition_count(spark, table.rows),
    )
    rows_per_bucket = max(1, rows_per_task // _SALT_BUCKETS_PER_TASK)
    samples_per_bucket = min(rows_per_bucket, _SAMPLES_PER_SALT_BUCKET)
    hot_keys = materialize(
        table.frame.sample(samples_per_bucket / rows_per_bucket, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / samples_per_bucket).alias("lanes"))
        .where("lanes > 1")
    )
    return hot_keys.frame if hot_keys.rows else None


@dataclass(frozen=True)
class HashPartitionedRows:
    """``rows`` hash-partitioned by ``keys`` and, if there are ``hot`` keys, by the salt column ``lane``."""

    rows: DataFrame
    keys: tuple[str, ...]
    partitions: int
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        table: Snapshot,
        keys: Sequence[str],
        unique: bool = False,
        most_partitions: float = math.inf,
    ) -> HashPartitionedRows:
        """Repartition ``table`` by ``keys``. Set ``unique`` if each key has one row, to skip hot key detection."""
        partitions = min(
            choose_partition_count(table.frame.sparkSession, table.rows),
            most_partitions,
        )
        layout = cls(
            table.frame,
            tuple(keys),
            partitions,
            None if unique else find_hot_keys(table, keys),
        )
        # Salt by the row's position in its checkpoint, which is deterministic and also spreads duplicate rows.
        return replace(
            layout, rows=layout._shuffled(table.frame, monotonically_increasing_id())
        )

    @property
    def address(self) -> list[str]:
        return [*self.keys] if self.hot is None else [*self.keys, "lane"]

    def converted(
        self, projection: Callable[[DataFrame], DataFrame], keys: Sequence[str]
    ) -> HashPartitionedRows:
        """Apply a ``projection`` that preserves ``lane`` and renames the key columns to ``keys``."""
        hot_keys_df = None if self.hot is None else self.hot.toDF(*keys, "lanes")
        return HashPartitionedRows(
            projection(self.rows), tuple(keys), self.partitions, hot_keys_df
        )

    def plus(self, extra_df: DataFrame) -> HashPartitionedRows:
        """Append ``extra_df`` (at most one row per key), shuffling only its rows into the existing partitions."""
        combined_df = self.rows.unionByName(
            self._shuffled(extra_df, lit(0)), allowMissingColumns=True
        )
        return replace(
            self, rows=combined_df.coalesce(1) if self.partitions == 1 else combined_df
        )

    def with_lane(self, rows: DataFrame, lane: str) -> DataFrame:
        """Add the salt column from the SQL expression ``lane``.

        The expression can reference ``lanes``, the key's number of salt buckets, which is null unless the key is hot.
        """
        return (
            rows.join(broadcast(self.hot), list(self.keys), "left")
            .withColumn("lane", expr(lane))
            .drop("lanes")
        )

    def _shuffled(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        if self.hot is not None:
            rows = self.with_lane(
                rows.withColumn("lane", salt_source),
                "pmod(xxhash64(lane), coalesce(lanes, 1))",
            )
        return rows.repartition(self.partitions, *self.address)


class PartitionedTable:
    """A materialized copy of ``table``, partitioned and sorted by ``keys``, with hot keys salted.

    A ``HashPartitionedRows`` input is already partitioned by those keys and is not shuffled again.

    Args:
        unique: Whether each key has only one row, in which case hot key detection is skipped.
    """

    def __init__(
        self,
        table: Snapshot | HashPartitionedRows,
        keys: Sequence[str],
        unique: bool = False,
    ):
        self._layout = layout = (
            table
            if isinstance(table, HashPartitionedRows)
            else HashPartitionedRows.of(table, keys, unique)
        )
        self._keys = list(keys)
        self.partitions = layout.partitions
        self.stored = materialize(
            layout.rows.sortWithinPartitions(*layout.address),
            self.partitions,
            bulk=True,
        )

    def cached(self) -> PartitionedTable:
        """Cache the table on the executors if it is large, for loops that scan it in every iteration."""
        if self.stored.rows > get_rows_per_task(self.stored.frame.sparkSession):
            self.stored.frame.persist()
        return self

    def discard(self) -> None:
        self.stored.frame.unpersist()
        self.stored.discard()

    def join(self, other: DataFrame) -> DataFrame:
        """Join with ``other``, which must be small or unique per key. Its hot key rows are replicated per salt bucket."""
        if self._layout.hot is not None:
            other = self._layout.with_lane(
                other, "explode(sequence(0L, coalesce(lanes, 1) - 1))"
            )
        return self.stored.frame.join(other.hint("merge"), self._layout.address).drop(
            "lane"
        )

    def look_up(self, rows: DataFrame, how: str) -> DataFrame:
        """Inner or left join a small set of ``rows`` with the table, without shuffling the table."""
        if self._layout.hot is None:
            return rows.join(self.stored.frame.hint("merge"), self._keys, how)
        if how == "inner":
            joined_df = self.join(rows)
            return joined_df.select(
                *dict.fromkeys([*self._keys, *rows.columns, *joined_df.columns])
            )
        # Find the matches first, so that an empty salt bucket does not produce a spurious unmatched row.
        return rows.join(
            self.join(rows.select(*self._keys).distinct()).hint("merge"),
            self._keys,
            how,
        )


class MergeOnReadTable:
    """A table with one row per key, for loops that upsert a few rows in each iteration.

    The base table is partitioned once. Upserts rewrite only a delta, which is compacted into the base when it grows.
    The delta is partitioned and sorted like the base, so merging them on read requires no shuffle.

    Args:
        complete: Whether updates never insert new keys. If so, ``frame`` stays partitioned by the keys.
    """

    def __init__(
        self, table: DataFrame | Snapshot, keys: Sequence[str], complete: bool = False
    ):
        self._keys, self._complete = list(keys), complete
        self._base = self._placed(table)
        self._patch = None
        self._columns = self._base.stored.frame.columns

    @property
    def partitions(self) -> int:
        return self._base.partitions

    @property
    def placed_rows(self) -> int:
        """The row count of the base table, excluding keys that exist only in the delta."""
        return self._base.stored.rows

    @property
    def frame(self) -> DataFrame:
        """The current rows, valid until the table is next modified."""
        return self._patched(
            self._base.stored.frame, "left" if self._complete else "full"
        ).select(*self._columns)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``, which must be distinct, followed by any extra columns of ``keys``."""
        # If the keys had more partitions than the table, Spark would shuffle the table to match them.
        keys_df = keys.repartition(self.partitions, *self._keys)
        joined_df = keys_df.join(
            self._base.stored.frame.withColumn("_found", lit(True)).hint("merge"),
            self._keys,
            "left",
        )
        key_exists = "_found OR _new IS NOT NULL" if self._patch else "_found"
        return (
            self._patched(joined_df, "left")
            .where(key_exists)
            .select(*dict.fromkeys([*self._columns, *keys.columns]))
        )

    def update(self, rows: Snapshot) -> None:
        """Upsert ``rows`` by key."""
        if not rows.rows:
            return
        previous_delta = self._patch
        max_delta_rows = rows.rows + (previous_delta.rows if previous_delta else 0)
        if (
            not self._complete
            and max_delta_rows * _ROWS_PER_DELTA_ROW > self.placed_rows
        ):
            self.replace(self._overlaid(self.frame, rows.frame))
            return
        updates_df = rows.frame.repartition(self.partitions, *self._keys)
        delta_df = (
            self._overlaid(previous_delta.frame, updates_df)
            if previous_delta
            else updates_df
        )
        delta_df = delta_df.repartition(
            self.partitions, *self._keys
        ).sortWithinPartitions(*self._keys)
        self._patch = materialize(delta_df, self.partitions, bulk=True)
        if previous_delta:
            previous_delta.discard()
        if self._patch.rows * _ROWS_PER_DELTA_ROW > self.placed_rows:
            self._rebase(
                PartitionedTable(
                    HashPartitionedRows(
                        self.frame, tuple(self._keys), self.partitions, None
                    ),
                    self._keys,
                ).cached()
            )

    def replace(self, frame: DataFrame) -> None:
        """Overwrite the table with ``frame``."""
        self._rebase(self._placed(frame))

    def discard(self) -> None:
        self._base.discard()
        if self._patch:
            self._patch.discard()

    def _rebase(self, base: PartitionedTable) -> None:
        self.discard()
        self._base, self._patch = base, None

    def _placed(self, table: DataFrame | Snapshot) -> PartitionedTable:
        if isinstance(table, Snapshot):
            return PartitionedTable(table, self._keys, unique=True).cached()
        staging_snapshot = materialize(table, bulk=True)
        partitioned_table = self._placed(staging_snapshot)
        staging_snapshot.discard()
        return partitioned_table

    def _patched(self, rows: DataFrame, how: str) -> DataFrame:
        if not self._patch:
            return rows
        value_columns = [name for name in self._columns if name not in self._keys]
        delta_df = self._patch.frame.select(
            *self._keys, struct(*value_columns).alias("_new")
        )
        merged_columns = {
            name: expr(f"if(_new IS NULL, `{name}`, _new.`{name}`)")
            for name in value_columns
        }
        return rows.join(delta_df.hint("merge"), self._keys, how).withColumns(
            merged_columns
        )

    def _overlaid(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.join(updates_df, self._keys, "left_anti")
            .unionByName(updates_df)
            .select(*self._columns)
        )


class LookupTable:
    """A table that is joined with the frontier in each step of a search, where either side may be skewed.

    A large table is partitioned once. A small frontier is then shuffled to match that partitioning, while a large
    frontier shuffles only the table rows that match its keys.

    Args:
        unique: Whether each key has only one row, which avoids counting the rows per key.

    Attributes:
        fan_out: The maximum number of rows per key.
    """

    def __init__(self, frame: DataFrame, keys: Sequence[str], unique: bool = False):
        snapshot = materialize(frame)
        self.frame = snapshot.frame
        self.rows = snapshot.rows
        self.keys = list(keys)
        self.fan_out = (
            1
            if unique
            else self.frame.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
        )
        self._placed = (
            PartitionedTable(snapshot, keys, unique)
            if self.rows > get_rows_per_task(frame.sparkSession)
            else None
        )

    @property
    def is_placed(self) -> bool:
        return self._placed is not None

    def join_few(self, frontier: DataFrame, how: str) -> DataFrame:
        """Join with a ``frontier`` whose entire join output fits in one task, without triggering a separate job."""
        return (
            self._placed.look_up(frontier, how)
            if self._placed
            else skew_join(frontier, self.frame, self.keys, how)
        )

    def matches(self, frontier: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key occurs in ``frontier``."""
        if self._placed is None:
            return self.frame
        lookup_keys = materialize(frontier.select(*self.keys).distinct(), bulk=True)
        matched = materialize(
            self._placed.join(lookup_keys.frame), self._placed.partitions
        )
        lookup_keys.discard()
        return matched.frame


@dataclass(frozen=True)
class Frontier:
    """The intermediate result of a search step, with a guaranteed upper bound on its row count.

    Attributes:
        read: The number of rows shuffled from other tables by the joins so far.
    """

    frame: DataFrame
    bound: int
    read: int = 0

    @classmethod
    def of(cls, snapshot: Snapshot) -> Frontier:
        return cls(snapshot.frame, snapshot.rows)

    def join(self, table: LookupTable, how: str = "inner") -> Frontier:
        """Join with ``table``. If the output might not fit in one task, count it and balance it across tasks."""
        output_bound = self.bound * table.fan_out
        rows_read = self.read + table.rows
        if output_bound <= get_rows_per_task(self.frame.sparkSession):
            return Frontier(
                table.join_few(self.frame, how),
                output_bound,
                self.read + output_bound if table.is_placed else rows_read,
            )
        if table.fan_out == 1:
            return Frontier(
                skew_join(self.frame, table.matches(self.frame), table.keys, how),
                output_bound,
                rows_read,
            )
        if self.read:
            return Frontier.of(self.save()).join(table, how)
        return Frontier(
            *counted_join(self.frame, table.matches(self.frame), table.keys, how),
            rows_read + self.bound,
        )

    def then(
        self, transform: Callable[[DataFrame], DataFrame], fan_out: int = 1
    ) -> Frontier:
        """Apply a ``transform`` that produces at most ``fan_out`` rows per input row."""
        return Frontier(transform(self.frame), self.bound * fan_out, self.read)

    def select(self, *expressions: str, where: str = "true") -> Frontier:
        return self.then(lambda df: df.where(where).selectExpr(*expressions))

    def save(self, **metrics: Column) -> Snapshot:
        """Materialize the rows, choosing the partition count from ``bound`` and ``read``."""
        return materialize(
            self.frame,
            choose_fixed_partition_count(
                self.frame.sparkSession, self.bound + self.read
            ),
            **metrics,
        )
