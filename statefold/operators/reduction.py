"""Reduce a system to the smallest strongly bisimilar system."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit

from statefold.functions.small_graphs import minimize_batch
from statefold.model import SINK, SINK_LABEL, Lts, join_state_columns, remap_endpoints
from statefold.operators.bisimulation import strong_bisimulation
from statefold.operators.blocks import successor_blocks
from statefold.operators.deadlocks import deadlocks
from statefold.plans.checkpoints import materialize, temporary_snapshots
from statefold.plans.ordering import number_rows
from statefold.plans.packing import GroupSizeSplit


@dataclass(frozen=True)
class Reduction:
    """The bisimilarity classes of a system and the edges between them.

    Attributes:
        original: The system that was reduced.
        partition: ``scope..., state, block`` for each of its states.
        edges: The distinct ``scope..., src, label, dst`` rows, with blocks as endpoints.
    """

    original: Lts
    partition: DataFrame
    edges: DataFrame

    @property
    def scope(self) -> tuple[str, ...]:
        return self.original.scope

    @property
    def members(self) -> DataFrame:
        """The partition with an ``is_initial`` flag for each state."""
        flagged = join_state_columns(
            self.partition,
            "state",
            self.original.initial_states,
            self.scope,
            "left",
            is_initial="true",
        )
        return flagged.fillna({"is_initial": False})

    @property
    def system(self) -> Lts:
        """The quotient system: one state per block, initial if any member is, with the block size as ``n_states``."""
        members, block_size = self.members, count("*")
        if (stand_ins := self.original.stand_ins) is not None:
            members = join_state_columns(
                members, "state", stand_ins, self.scope, "left", n_unlisted="n_unlisted"
            )
            block_size += coalesce(F.sum("n_unlisted"), lit(0))
        states = members.groupBy(*self.scope, col("block").alias("state")).agg(
            bool_or("is_initial").alias("is_initial"), block_size.alias("n_states")
        )
        return Lts(states, self.edges, self.scope)

    def sizes(self) -> DataFrame:
        """Return ``scope..., n_blocks, n_reduced_edges`` for each system."""
        states = self.partition.selectExpr(*self.scope, "state = block AS names_block")
        return (
            states.union(self.edges.selectExpr(*self.scope, "NULL"))
            .groupBy(*self.scope)
            .agg(
                expr("count_if(names_block) AS n_blocks"),
                expr("count_if(names_block IS NULL) AS n_reduced_edges"),
            )
        )

    def partition_with_sink(self) -> DataFrame:
        """Return the partition with each system's sink state added as the representative of the deadlock block."""
        scope = self.scope
        deadlock_blocks = deadlocks(
            Lts(self.partition.where("state = block").drop("block"), self.edges, scope)
        )
        flagged = join_state_columns(
            self.partition, "block", deadlock_blocks, scope, "left", sink=f"{SINK}L"
        )
        sinks = self._systems().select(*scope, lit(SINK), lit(SINK))
        return flagged.selectExpr(
            *scope, "state", "coalesce(sink, block) AS block"
        ).union(sinks)

    def edges_with_sink(self) -> DataFrame:
        """Return the reduced edges with renumbered blocks. The sink block is number 0 and has a ``dead`` self-loop."""
        scope, edges = self.scope, self.edges
        live_blocks = number_rows(
            edges.selectExpr(*scope, "src AS state").distinct(),
            ["state"],
            "rank",
            within=scope,
        )
        numbered = join_state_columns(edges, "src", live_blocks, scope, _src="rank + 1")
        numbered = join_state_columns(
            numbered, "dst", live_blocks, scope, "left", _dst="rank + 1"
        )
        sink_loops = self._systems().select(*scope, lit(0), lit(SINK_LABEL), lit(0))
        return numbered.selectExpr(
            *scope, "_src AS src", "label", "coalesce(_dst, 0) AS dst"
        ).union(sink_loops)

    def _systems(self) -> DataFrame:
        starts = self.original.starts
        return self.partition.groupBy(*self.scope).count() if starts is None else starts


def minimize(lts: Lts, observe: Sequence[Column | str] = ()) -> Reduction:
    """Reduce each system by strong bisimulation, keeping unreachable states.

    A family is split by system size. Systems that fit in one task are shuffled once and reduced locally,
    however many rounds they need; only the larger ones go through the distributed loop.

    Args:
        observe: State columns or expressions whose values the reduction must preserve.
    """
    if observe or not lts.scope:
        return reduce_by(lts, strong_bisimulation(lts, observe))
    return _reduce_family(
        lts,
        lambda large_systems: reduce_by(
            large_systems, strong_bisimulation(large_systems)
        ),
    )


def with_small_systems_reduced(family: Lts) -> Lts:
    """Return an equivalent family with only the small systems reduced.

    Intended for callers whose own distributed loop will reduce the large systems anyway.
    """

    def identity_reduction(large_systems: Lts) -> Reduction:
        return Reduction(
            large_systems,
            large_systems.states.selectExpr(
                *large_systems.key("state"), "state AS block"
            ),
            large_systems.edges,
        )

    return _reduce_family(family, identity_reduction).system


def _reduce_family(lts: Lts, reduce_large: Callable[[Lts], Reduction]) -> Reduction:
    graph_rows = lts.states.selectExpr(*lts.scope, "state AS src").unionByName(
        lts.transitions, allowMissingColumns=True
    )
    split = GroupSizeSplit.of(graph_rows, lts.scope)
    reduced_small = materialize(
        split.solve_small(
            graph_rows, partial(minimize_batch, scope=lts.scope), graph_rows.schema
        )
    ).frame
    partition = reduced_small.where("label IS NULL").selectExpr(
        *lts.scope, "src AS state", "dst AS block"
    )
    edges = reduced_small.where("label IS NOT NULL").select(
        *lts.key("src", "label", "dst")
    )
    if split.large_groups is not None:
        reduced_large = reduce_large(lts.only(split.large_groups))
        partition = partition.unionByName(reduced_large.partition)
        edges = edges.unionByName(reduced_large.edges)
    return Reduction(lts, partition, edges)


def reduce_by(lts: Lts, partition: DataFrame) -> Reduction:
    """Collapse each block of a bisimulation into one state.

    All states in a block have the same moves, so only the edges of its representative are read.
    """
    representative_edges = join_state_columns(
        lts.rows, "src", partition.where("state = block"), lts.scope, "left_semi"
    )
    edges = successor_blocks(
        Lts(lts.states, representative_edges, lts.scope), partition
    ).withColumnRenamed("dst_block", "dst")
    return Reduction(lts, partition, materialize(edges.distinct()).frame)


def renumber_states(lts: Lts) -> Lts:
    """Renumber each system's states from 0 in ascending id order, keeping the original id as ``old_state``."""
    if lts.scope:
        with temporary_snapshots() as snapshots:
            numbered = snapshots.keep(
                materialize(number_rows(lts.states, ["state"], "_number", lts.scope))
            ).frame
    else:
        numbered = number_rows(lts.states, ["state"], "_number")
    return Lts(
        numbered.withColumnsRenamed({"state": "old_state", "_number": "state"}),
        remap_endpoints(lts.rows, numbered, "_number", lts.scope),
        lts.scope,
    )
