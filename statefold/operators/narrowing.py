"""Incremental refinement rounds that read only the edges into blocks that have just split.

All states in a block have the same moves into the previous round's blocks. They can therefore differ only in their
moves into the sub-blocks of a block that has since split, and if one state has such a move, they all do. Each round
propagates the signatures of the split blocks' members along their incoming edges, and regroups the receiving states by
those moves alone. This gives the same partition as a full round, without a second copy of the edges. A block keeps its
signature until it splits. A round's task count scales with the matching rows, not with the size of the scanned tables.

A round's *history* has the columns ``scope..., state, block, hi, lo``: a 64-bit id of the old block, and the new
signature. A block id collision is harmless: both blocks are treated as split and propagated one more time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, lit, xxhash64

from statefold.operators.refinement import RefinementRound, make_move_aggregator
from statefold.plans.checkpoints import (
    Snapshot,
    materialize,
    temporary_snapshots,
    without_broadcasts,
)
from statefold.plans.joins import skew_join
from statefold.plans.placement import MergeOnReadTable
from statefold.plans.routing import Routes
from statefold.plans.sizing import (
    coalesce_for_rows,
    choose_partition_count,
    choose_fixed_partition_count,
    get_rows_per_task,
)

# Splits are skewed if their blocks have more than this many states per state known to leave the largest sub-block.
_MEMBERS_PER_MOVED_STATE = 32
# Maximum average regroupings per state in rounds that follow skewed splits. Setting up a worklist costs about the same.
_MAX_WASTED_PASSES = 2


class IncrementalRefiner:
    """Continues refinement from ``full_round`` and its ``splits``. Call ``close`` when finished."""

    def __init__(
        self,
        routes: Routes,
        full_round: RefinementRound,
        splits: Snapshot,
        by_share: bool = False,
    ):
        self._routes = routes
        self._by_share = by_share
        self._state = [*routes.scope, "state"]
        history = history_with_block_ids(full_round)
        self._members = MergeOnReadTable(
            replace(full_round.saved, frame=history.drop("block")),
            self._state,
            complete=True,
        )
        self._partitions = min(self._members.partitions, routes.partitions)
        self._changed = self._members_of(history, splits)
        self._is_lopsided = _is_lopsided(splits)
        self._n_wasted = 0

    @property
    def signatures(self) -> DataFrame:
        """The current ``scope..., state, signature`` rows. Valid until the next update."""
        return self._nested(self._members.frame)

    @property
    def moved(self) -> DataFrame:
        """The ``signatures`` in the blocks split by the last ``advance``. Valid until the next update."""
        return self._nested(self._changed.frame)

    @property
    def stable(self) -> bool:
        return self._changed.rows == 0

    @property
    def is_wasteful(self) -> bool:
        """Whether large blocks have been reprocessed repeatedly to split off only a few states."""
        return self._n_wasted > _MAX_WASTED_PASSES * self._members.placed_rows

    @without_broadcasts()
    def advance(self) -> None:
        """Run one round."""
        with temporary_snapshots() as temp_snapshots:
            history = self._regrouped()
            changed = temp_snapshots.keep(self._split_members(history))
        self._n_wasted += history.rows if self._is_lopsided else 0
        self._is_lopsided = _is_lopsided(changed)
        self._members.update(changed)
        self._replace_changed(changed)

    def adopt(self, refined_signatures: DataFrame) -> None:
        """Continue from ``refined_signatures``, in which another strategy has split some blocks."""
        refined_signatures = refined_signatures.select(*self._state, "signature.*")
        with temporary_snapshots() as temp_snapshots:
            blocks = self._members.frame.select(
                *self._state, _block_id_column(self._routes.scope, "hi")
            )
            history = materialize(
                blocks.join(refined_signatures, self._state), bulk=True
            )
            split_members = self._split_members(history)
            pending_states = split_members.frame.unionByName(
                self._changed.frame
            ).select(*self._state)
            changed = temp_snapshots.keep(
                materialize(
                    refined_signatures.join(pending_states, self._state, "left_semi"),
                    bulk=True,
                )
            )
        self._members.replace(refined_signatures)
        self._replace_changed(changed)

    def close(self) -> None:
        self._members.discard()
        self._changed.discard()

    def _regrouped(self) -> Snapshot:
        """Compute the history of the states that have an edge into a split block."""
        routes, changed = self._routes, self._changed
        estimated_moves = routes.links.rows * changed.rows // self._members.placed_rows
        n_partitions = max(
            self._members.partitions,
            choose_partition_count(changed.frame.sparkSession, estimated_moves),
        )
        moves = coalesce_for_rows(
            routes.deliver(changed.frame).where("NOT own"),
            routes.partitions,
            estimated_moves,
        )
        move_digests = make_move_aggregator(routes, n_partitions, self._by_share)(moves)
        receivers = self._members.look_up(
            move_digests.selectExpr(*self._state, "hi AS moves_hi", "lo AS moves_lo")
        )
        signature_cols = (
            xxhash64(lit(half), "hi", "lo", f"moves_{half}").alias(half)
            for half in ("hi", "lo")
        )
        history = receivers.select(
            *self._state, _block_id_column(routes.scope, "hi"), *signature_cols
        )
        history = coalesce_for_rows(history, self._members.partitions, estimated_moves)
        return _coalesce_history(materialize(history, self._partitions, bulk=True))

    def _split_members(self, history: Snapshot) -> Snapshot:
        """Return ``scope..., state, hi, lo`` for the blocks split in ``history``, with ``find_split_blocks`` metrics.

        If the history fits in one task, so does each block. In that case a window function detects the splits, and no
        data passes through the driver.
        """
        n_partitions = choose_fixed_partition_count(
            history.frame.sparkSession, history.rows
        )
        if n_partitions is None:
            splits = find_split_blocks(history.frame, history.rows)
            return replace(
                self._members_of(history.frame, splits), metrics=splits.metrics
            )
        with_block_stats = history.frame.selectExpr(
            *self._state,
            "hi",
            "lo",
            *_split_aggregate_exprs("OVER (PARTITION BY block)"),
        )
        has_rarer_sign = "(hi < 0) = (2 * n_negative < size) AS has_rarer_sign"
        members = with_block_stats.where("was_split").selectExpr(
            *self._state, "hi", "lo", has_rarer_sign
        )
        metrics = {"n_members": count("*"), "least_moved": count_if("has_rarer_sign")}
        snapshot = materialize(members, n_partitions, bulk=True, **metrics)
        return replace(snapshot, frame=snapshot.frame.drop("has_rarer_sign"))

    def _members_of(self, history: DataFrame, splits: Snapshot) -> Snapshot:
        """Return ``scope..., state, hi, lo`` for the split blocks, broadcasting their ids if they fit in one task."""
        blocks = splits.frame.select("block")
        if splits.rows > get_rows_per_task(history.sparkSession):
            return materialize(
                skew_join(history, blocks, ["block"], "left_semi").drop("block"),
                bulk=True,
            )
        members = history.join(broadcast(blocks), "block", "left_semi")
        return materialize(members.drop("block"), self._partitions, bulk=True)

    def _nested(self, members: DataFrame) -> DataFrame:
        return members.selectExpr(*self._state, "struct(hi, lo) AS signature")

    def _replace_changed(self, changed: Snapshot) -> None:
        self._changed.discard()
        self._changed = changed


def history_with_block_ids(full_round: RefinementRound) -> DataFrame:
    """Return the history of a full round as ``scope..., state, block, hi, lo``."""
    return full_round.saved.frame.select(
        *full_round.scope,
        "state",
        _block_id_column(full_round.scope, "old_hi"),
        "hi",
        "lo",
    )


def find_split_blocks(history: DataFrame, n_rows: int) -> Snapshot:
    """Return each ``block`` that was split in ``history``, which has ``n_rows`` rows.

    The ``n_members`` metric counts the states in those blocks. ``least_moved`` is a lower bound on the number of states
    outside their block's largest sub-block; it relies on ``hi`` having the same sign throughout a sub-block.
    """
    block_stats = history.groupBy("block").agg(*map(F.expr, _split_aggregate_exprs()))
    metric_exprs = {
        "n_members": "size",
        "least_moved": "least(n_negative, size - n_negative)",
    }
    metrics = {
        name: F.expr(f"coalesce(sum({expr}), 0)") for name, expr in metric_exprs.items()
    }
    return materialize(
        block_stats.where("was_split"),
        choose_partition_count(history.sparkSession, n_rows),
        bulk=True,
        **metrics,
    )


def _split_aggregate_exprs(over_clause: str = "") -> list[str]:
    """Return SQL for the per-block aggregates ``was_split, size, n_negative``, windowed if ``over_clause`` is given."""
    return [
        f"min(hi) {over_clause} < max(hi) {over_clause} OR min(lo) {over_clause} < max(lo) {over_clause} AS was_split",
        f"count(*) {over_clause} AS size",
        f"count_if(hi < 0) {over_clause} AS n_negative",
    ]


def _coalesce_history(history: Snapshot) -> Snapshot:
    """Coalesce a small ``history`` by row count, so that it and DataFrames derived from it use fewer tasks."""
    n_partitions = choose_fixed_partition_count(
        history.frame.sparkSession, history.rows
    )
    return (
        replace(history, frame=history.frame.coalesce(n_partitions))
        if n_partitions
        else history
    )


def _block_id_column(scope: Sequence[str], hash_col: str) -> Column:
    return xxhash64(*scope, hash_col).alias("block")


def _is_lopsided(splits: Snapshot) -> bool:
    return (
        splits.metrics["n_members"]
        > _MEMBERS_PER_MOVED_STATE * splits.metrics["least_moved"]
    )
