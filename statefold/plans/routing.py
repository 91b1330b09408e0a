"""Iterative message passing over a fixed set of links, without reshuffling the links at each step."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit

from statefold.plans.checkpoints import Snapshot, materialize, without_broadcasts
from statefold.plans.placement import (
    HashPartitionedRows,
    MergeOnReadTable,
    PartitionedTable,
    find_hot_keys,
)
from statefold.plans.sizing import choose_partition_count, get_rows_per_task

# Steps per Spark job. A checkpoint and a convergence check cost about as much as one step, so this
# balances their overhead against the redundant steps that run after the fixpoint is reached.
DEFAULT_STRIDE = 4
# Sparse iteration, which visits only the neighbours of changed states, pays off once at most one in
# this many states has changed.
STATES_PER_CHANGE = 16


class Routes:
    """A routing table of links ``scope..., sender, receiver, payload...``, partitioned by sender.

    Every state also gets a self-link, flagged ``own`` and with a null payload. Each step therefore reads
    the previous values once, with no outer join, and several steps chain into one linear plan.

    Links passed as ``HashPartitionedRows`` already partitioned by sender are not reshuffled.
    Use as a context manager; the stored links are deleted on exit.
    """

    def __init__(
        self,
        states: DataFrame,
        links: DataFrame | HashPartitionedRows,
        scope: Sequence[str] = (),
    ):
        self.scope = tuple(scope)
        self._spark = states.sparkSession
        self_links = states.selectExpr(
            *scope, "state AS sender", "state AS receiver", "true AS own"
        )
        sender_key = [*scope, "sender"]
        if isinstance(links, HashPartitionedRows):
            self._links = PartitionedTable(
                links.converted(_mark_non_self_links, sender_key).plus(self_links),
                sender_key,
            ).cached()
        else:
            staged = materialize(
                _mark_non_self_links(links).unionByName(
                    self_links, allowMissingColumns=True
                ),
                bulk=True,
            )
            self._links = PartitionedTable(staged, sender_key).cached()
            staged.discard()
        self.links, self.partitions = self._links.stored, self._links.partitions
        self.is_large = self.links.rows > get_rows_per_task(self._spark)

    def __enter__(self) -> Routes:
        return self

    def __exit__(self, *_) -> None:
        self._links.discard()

    @property
    def takes_several_waves(self) -> bool:
        """Whether a step over all links needs more tasks than there are cores."""
        return self.partitions > self._spark.sparkContext.defaultParallelism

    @property
    def stride(self) -> int:
        """The number of steps per job for a loop that sends messages over all links."""
        return 1 if self.takes_several_waves else DEFAULT_STRIDE

    def by_receiver(self) -> PartitionedTable:
        """Return a copy of the links partitioned by receiver, for reverse lookups. The caller must discard it."""
        return PartitionedTable(self.links, [*self.scope, "receiver"]).cached()

    @cached_property
    def hot_receivers(self) -> DataFrame | None:
        """``scope..., state, lanes`` for receivers with too many messages for one task, or None if there are none."""
        hot_keys = find_hot_keys(self.links, [*self.scope, "receiver"])
        return (
            None
            if hot_keys is None
            else hot_keys.withColumnRenamed("receiver", "state")
        )

    def prepare(self, values: DataFrame) -> DataFrame:
        """Materialize a large system's initial values first, since steps are planned without adaptive execution."""
        return materialize(values, bulk=True).frame if self.is_large else values

    def deliver(self, values: DataFrame) -> DataFrame:
        """Return one message per link whose sender is in ``values``, with the receiver in the ``state`` column."""
        return self._links.join(
            values.withColumnRenamed("state", "sender")
        ).withColumnRenamed("receiver", "state")

    def save(self, values: DataFrame, **metrics: Column) -> Snapshot:
        """Checkpoint the result of one or more steps, partitioned like the links."""
        return materialize(values, self.partitions, bulk=True, **metrics)

    def save_few(self, links: DataFrame, min_partitions: int) -> Snapshot:
        """Repartition and checkpoint a small subset of the links, so it needs fewer tasks than the full table."""
        num_partitions = max(
            min_partitions,
            min(self.partitions, self._spark.sparkContext.defaultParallelism),
        )
        return materialize(
            links.repartition(num_partitions, *links.columns), num_partitions, bulk=True
        )

    def iterate(
        self,
        values: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        max_steps: int | None = None,
    ) -> DataFrame:
        """Deliver and ``combine`` messages until no row is flagged ``fresh`` or ``max_steps`` is reached.

        Without ``max_steps``, ``combine`` must depend only on a state's own row and the rows from fresh senders,
        because a large system switches to sparse iteration once few states are fresh.
        """
        values = self.prepare(values)
        steps_done = 0
        snapshot = None
        while steps_done != max_steps:
            stride = (
                DEFAULT_STRIDE
                if max_steps is None
                else min(DEFAULT_STRIDE, max_steps - steps_done)
            )
            for _ in range(stride):
                values = combine(self.deliver(values))
            previous_snapshot = snapshot
            snapshot = self.save(values, fresh=count_if("fresh"))
            if previous_snapshot:
                previous_snapshot.discard()
            values = snapshot.frame
            steps_done = steps_done + stride
            n_fresh = snapshot.metrics["fresh"]
            if not n_fresh:
                break
            if (
                max_steps is None
                and self.takes_several_waves
                and n_fresh * STATES_PER_CHANGE <= snapshot.rows
            ):
                return self._iterate_sparsely(snapshot, combine)
        return values.drop("fresh")

    @without_broadcasts()
    def _iterate_sparsely(
        self, updates: Snapshot, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Iterate to convergence, shuffling and writing only fresh states' messages and their receivers' values."""
        state_key = [*self.scope, "state"]
        values = MergeOnReadTable(updates.frame, state_key)
        while updates.metrics["fresh"]:
            messages = self.save_few(
                self.deliver(updates.frame.where("fresh")).where("NOT own"),
                values.partitions,
            )
            receiver_values = values.look_up(
                messages.frame.select(*state_key).distinct()
            ).withColumn("own", lit(True))
            combined = combine(
                messages.frame.unionByName(receiver_values, allowMissingColumns=True)
            )
            updates.discard()
            updates = materialize(
                combined,
                choose_partition_count(self._spark, messages.rows),
                fresh=count_if("fresh"),
            )
            messages.discard()
            values.update(updates)
        converged = materialize(values.frame.drop("fresh"), bulk=True)
        values.discard()
        updates.discard()
        return converged.frame


def _mark_non_self_links(links: DataFrame) -> DataFrame:
    return links.withColumn("own", lit(False))
