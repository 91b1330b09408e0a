"""Incremental partition refinement that only processes states affected by the previous round.

Blocks have stable IDs: when one splits, its largest sub-block retains the ID and the other states *move* to new IDs.
Each move at least halves a state's block size, so a state moves at most log n times. Only predecessors of moved states
can change signature. A round therefore propagates the moved states along their incoming edges, reads the outgoing
edges of these *touched* predecessors, and splits their blocks. The result equals that of a full round over all edges.

The edges are partitioned once by target and once by source, and the states once by ID. A round scans these tables in
place, and shuffles and writes only the rows it looks up. The driver receives just one hash per touched block, and only
when these fit within the row limit of a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from statefold.functions.digests import digest, fraction_digits
from statefold.model import join_state_columns
from statefold.operators.blocks import with_move_digest
from statefold.plans.checkpoints import (
    Snapshot,
    materialize,
    temporary_snapshots,
    without_broadcasts,
)
from statefold.plans.joins import skew_join
from statefold.plans.placement import MergeOnReadTable
from statefold.plans.routing import Routes
from statefold.plans.sizing import choose_fixed_partition_count, get_rows_per_task


class RoundStats(NamedTuple):
    """Per-round counts of touched states in non-singleton blocks, their outgoing edges, and moved states."""

    n_touched: int
    n_edges: int
    n_moved: int


class Worklist:
    """Continues refinement from a previous round's ``routes``, ``history`` and ``splits``. Call ``close`` when done."""

    def __init__(
        self,
        routes: Routes,
        history: DataFrame,
        splits: Snapshot,
        by_share: bool = False,
    ):
        self._by_share = by_share
        self._routes = routes
        self._scope = routes.scope
        self._spark = history.sparkSession
        self._state, self._block = [*self._scope, "state"], [*self._scope, "previous"]
        self._outgoing = routes.by_receiver()
        self._members = MergeOnReadTable(
            self._flat(history), self._state, complete=True
        )
        self._moved = materialize(
            _find_moved_states(history, splits, self._scope).select(*self._state)
        )
        self._n_rounds = 0

    @property
    def signatures(self) -> DataFrame:
        """The current ``scope..., state, signature``, with the block ID as signature. Valid until the next update."""
        return self._nested(self._members.frame)

    @property
    def moved(self) -> DataFrame:
        """The ``signatures`` of the states moved by the last ``advance`` call. Valid until the next update."""
        return self._moved.frame

    @property
    def stable(self) -> bool:
        return self._moved.rows == 0

    @without_broadcasts()
    def advance(self) -> RoundStats:
        """Run one refinement round."""
        self._n_rounds += 1
        with temporary_snapshots() as snapshot_scope:
            touched = self._touched()
            blocks = self._shared_blocks(touched)
            active_states = self._save(
                skew_join(touched.frame, blocks.frame, self._block, "left_semi"),
                touched.rows,
            )
            edges = self._edges_of(active_states.frame)
            history = self._regrouped(active_states.frame, edges, active_states.rows)

            # The untouched states of a block form one sub-block, distinct from those of all touched states.
            untouched_sub_blocks = blocks.frame.where("size > 0").select(
                *self._block, self._new_id(), "size", "smallest", "is_rest"
            )
            sub_blocks = _aggregate_sub_blocks(history.frame, self._scope).unionByName(
                untouched_sub_blocks
            )
            splits = _select_largest_sub_blocks(
                sub_blocks,
                self._scope,
                choose_fixed_partition_count(self._spark, touched.rows),
            )
            moved = snapshot_scope.keep(self._movers(history, splits))
        self._members.update(replace(moved, frame=self._flat(moved.frame)))
        self._replace_moved(moved)
        return RoundStats(history.rows, edges.rows, moved.rows)

    def adopt(self, refined_signatures: DataFrame) -> None:
        """Continue from ``refined_signatures``, an externally computed refinement of the current blocks."""
        with temporary_snapshots() as snapshot_scope:
            history = self.signatures.withColumnRenamed("signature", "previous").join(
                refined_signatures, self._state
            )
            history = materialize(history, bulk=True).frame
            newly_moved = _find_moved_states(
                history, find_splits(history, self._scope), self._scope
            ).select(*self._state)
            moved = snapshot_scope.keep(
                materialize(
                    newly_moved.union(self._moved.frame.select(*self._state)).distinct()
                )
            )
        self._members.replace(self._flat(refined_signatures))
        self._replace_moved(moved)

    def close(self) -> None:
        for table in (self._outgoing, self._members, self._moved):
            table.discard()

    def _touched(self) -> Snapshot:
        """Return ``scope..., state, previous`` for the predecessors of the moved states."""
        predecessors = self._routes.deliver(
            self._moved.frame.select(*self._state)
        ).where("NOT own")
        touched = self._members.look_up(predecessors.select(*self._state).distinct())
        return materialize(
            self._nested(touched, "previous"), self._members.partitions, bulk=True
        )

    def _shared_blocks(self, touched: Snapshot) -> Snapshot:
        """Return the touched blocks that can split, with the count (``size``) and ``smallest`` of their untouched states."""
        touched_flags = touched.frame.select(
            *self._state, lit(True).alias("is_touched")
        )
        flagged_members = self._members_of(touched.frame, touched.rows).join(
            touched_flags, self._state, "left"
        )
        untouched_state = when(isnull("is_touched"), col("state"))
        aggregations = (
            count("*").alias("n_members"),
            count(untouched_state).alias("size"),
            F.min(untouched_state).alias("smallest"),
        )
        blocks = (
            flagged_members.groupBy(*self._block)
            .agg(*aggregations)
            .where("n_members > greatest(size, 1)")
        )
        return materialize(
            blocks.withColumn("is_rest", lit(True)), self._members.partitions, bulk=True
        )

    def _members_of(self, blocks: DataFrame, max_blocks: int) -> DataFrame:
        """Return ``scope..., state, previous`` for a superset of the members of ``blocks`` (at most ``max_blocks`` blocks)."""
        members = self._members.frame
        if max_blocks <= get_rows_per_task(self._spark):
            block_hashes = blocks.select(
                xxhash64(*self._scope, "previous.hi").alias("wanted")
            ).distinct()
            members = members.join(
                broadcast(block_hashes),
                xxhash64(*self._scope, "hi") == col("wanted"),
                "left_semi",
            )
        return self._nested(members, "previous")

    def _edges_of(self, states: DataFrame) -> Snapshot:
        outgoing_routes = self._outgoing.join(
            states.selectExpr(*self._scope, "state AS receiver")
        ).where("NOT own")
        payload_columns = [
            "label_hi",
            "label_lo",
            *(["degree"] if self._by_share else []),
        ]
        edges = outgoing_routes.selectExpr(
            *self._scope, "receiver AS src", *payload_columns, "sender AS dst"
        )
        return self._routes.save_few(edges, self._members.partitions)

    def _regrouped(
        self, states: DataFrame, edges: Snapshot, max_states: int
    ) -> Snapshot:
        """Return ``scope..., state, previous, signature``, where ``signature`` is the state's new block ID if it moves."""
        targets = self._members.look_up(
            edges.frame.selectExpr(*self._scope, "dst AS state").distinct()
        )
        moves = join_state_columns(
            edges.frame, "dst", targets, self._scope, target="struct(hi, lo)"
        ).drop("dst")
        if self._by_share:
            edge_fraction = struct(*fraction_digits("count", "degree"))
            moves = (
                moves.groupBy(*moves.columns)
                .count()
                .withColumn("share", edge_fraction)
                .drop("count", "degree")
            )
        history = with_move_digest(states, moves, self._scope).select(
            *self._state, "previous", self._new_id("moves")
        )
        return self._save(history, max_states + edges.rows)

    def _movers(self, history: Snapshot, splits: Snapshot) -> Snapshot:
        """Return ``scope..., state, signature`` for the states, touched or not, outside their block's largest sub-block."""
        moved_states = _find_moved_states(history.frame, splits, self._scope)
        if n_remainders := splits.metrics["n_outnumbered"]:
            remainder_splits = splits.frame.where("rest_moves")
            members = skew_join(
                self._members_of(remainder_splits, n_remainders),
                remainder_splits,
                self._block,
                "left_semi",
            )
            untouched_states = members.join(
                history.frame, self._state, "left_anti"
            ).select(*self._state, self._new_id())
            moved_states = moved_states.unionByName(untouched_states)
        return materialize(
            moved_states, choose_fixed_partition_count(self._spark, history.rows)
        )

    def _save(self, df: DataFrame, max_rows: int) -> Snapshot:
        return materialize(
            df, choose_fixed_partition_count(self._spark, max_rows), bulk=True
        )

    def _flat(self, signatures: DataFrame) -> DataFrame:
        """Flatten the signature struct, because the cache scans top-level columns much faster."""
        return signatures.select(*self._state, "signature.*")

    def _nested(self, members: DataFrame, column_name: str = "signature") -> DataFrame:
        return members.select(*self._state, struct("hi", "lo").alias(column_name))

    def _new_id(self, *extra_columns: str) -> Column:
        return digest(lit(self._n_rounds), "previous", *extra_columns).alias(
            "signature"
        )

    def _replace_moved(self, moved: Snapshot) -> None:
        self._moved.discard()
        self._moved = moved


def find_splits(
    history: DataFrame, scope: Sequence[str], partitions: int | None = None
) -> Snapshot:
    """Return the ``previous`` blocks in ``history`` that split, with the largest sub-block's signature as ``keeper``.

    The ``n_moved`` metric counts the states in all other sub-blocks.
    """
    return _select_largest_sub_blocks(
        _aggregate_sub_blocks(history, scope), scope, partitions
    )


def _aggregate_sub_blocks(history: DataFrame, scope: Sequence[str]) -> DataFrame:
    aggregations = (
        count("*").alias("size"),
        F.min("state").alias("smallest"),
        lit(False).alias("is_rest"),
    )
    return history.groupBy(*scope, "previous", "signature").agg(*aggregations)


def _select_largest_sub_blocks(
    sub_blocks: DataFrame, scope: Sequence[str], partitions: int | None
) -> Snapshot:
    """Select the largest sub-block of each split block as its ``keeper``, breaking ties by smallest state."""
    blocks = sub_blocks.groupBy(*scope, "previous").agg(
        expr("min(struct(-size, smallest, signature, is_rest)) AS best"),
        expr("sum(size) - max(size) AS n_moved"),
        bool_or("is_rest").alias("has_rest"),
    )
    splits = blocks.where("n_moved > 0").selectExpr(
        *scope,
        "previous",
        "best.signature AS keeper",
        "has_rest AND NOT best.is_rest AS rest_moves",
        "n_moved",
    )
    metrics = {
        "n_moved": expr("coalesce(sum(n_moved), 0)"),
        "n_outnumbered": count_if("rest_moves"),
    }
    return materialize(splits, partitions, **metrics)


def _find_moved_states(
    history: DataFrame, splits: Snapshot, scope: Sequence[str]
) -> DataFrame:
    split_members = skew_join(history, splits.frame, [*scope, "previous"])
    return split_members.where("signature != keeper").select(
        *scope, "state", "signature"
    )
