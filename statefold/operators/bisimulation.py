"""Strong bisimulation and related equivalences. Partitions have the schema ``scope..., state, block``."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, struct

from statefold.model import Lts
from statefold.operators.blocks import (
    assign_blocks_by,
    distinct_moves,
    initial_partition,
    split_mismatched_states,
)
from statefold.operators.fixpoint import FULL, Refinement
from statefold.operators.refinement import RefinementRound, initial_signatures, refine
from statefold.plans.checkpoints import (
    materialize,
    temporary_snapshots,
    union_all,
    without_broadcasts,
)


def strong_bisimulation(
    lts: Lts, observe: Sequence[Column | str] = (), *, worklist: bool | None = None
) -> DataFrame:
    """Partition the states by strong bisimilarity. All labels, including internal ones, are treated equally.

    Args:
        observe: State columns or expressions; states that differ in any of them never share a block.
        worklist: Passed to ``Refinement``. Does not affect the result.
    """
    with Refinement(
        lts, initial_signatures(lts, observe), worklist=worklist
    ) as refinement:
        return refinement.finish()


def certified_bisimulation(lts: Lts) -> DataFrame:
    """Compute ``strong_bisimulation`` and verify it against the actual moves, to guard against crafted hash collisions.

    A collision can only merge states that should be separate, so the partition is correct if all states in each block
    have the same moves. Otherwise the mismatched states are split off and refinement resumes.
    """
    partition = strong_bisimulation(lts)
    while (
        split_partition := split_mismatched_states(
            partition, distinct_moves(lts, partition), lts.scope
        )
    ) is not None:
        verified = split_partition.withColumnRenamed("block", "proven")
        candidate = strong_bisimulation(
            replace(lts, states=verified), observe=["proven"]
        )
        # Intersect both partitions so that another collision cannot undo the split.
        joined = verified.join(
            candidate.withColumnRenamed("block", "proposed"), lts.key("state")
        )
        with_blocks = assign_blocks_by(joined, struct("proven", "proposed"), lts.scope)
        partition = materialize(with_blocks.select(*lts.key("state", "block"))).frame
    return partition


def k_bisimulation(lts: Lts, k: int) -> DataFrame:
    """Group the states that are indistinguishable within ``k`` steps."""
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    return final_partition(refine(lts, max_rounds=k)) if k else initial_partition(lts)


def two_way_bisimulation(lts: Lts) -> DataFrame:
    """Partition the states by bisimilarity over both outgoing and incoming edges."""
    bidirectional_edges = lts.rows.selectExpr(
        *lts.scope,
        "stack(2, src, concat('>', label), dst, dst, concat('<', label), src) AS (src, label, dst)",
    )
    return strong_bisimulation(lts.with_rows(bidirectional_edges))


def markov_lumping(lts: Lts) -> DataFrame:
    """Group the states that have exactly the same fraction of their outgoing edges for each label and target block."""
    with Refinement(lts, by_share=True) as refinement:
        return refinement.finish()


def final_partition(rounds: Iterable[RefinementRound]) -> DataFrame:
    """Consume ``rounds`` and return the partition defined by the last round's signatures."""
    (last_round,) = deque(rounds, maxlen=1)
    partition = materialize(
        assign_blocks_by(last_round.signatures, "signature", last_round.scope).drop(
            "signature"
        )
    )
    last_round.saved.discard()
    return partition.frame


def signature_history(lts: Lts, n_rounds: int | None = None) -> DataFrame:
    """Return ``scope..., state, round, signature`` for rounds 1 to ``n_rounds``.

    By default the history ends at the first stable round or the one after it. Each checkpoint also
    holds the previous round's signatures, so only every second round is checkpointed.
    """
    round_dfs, last_covered_round = [], 0
    for checkpoint in refine(
        lts, stride=2, max_rounds=n_rounds, stop_when_stable=n_rounds is None, keep=True
    ):
        unpivot_expr = f"stack(2, {checkpoint.number - 1}L, previous, {checkpoint.number}L, signature) AS (round, signature)"
        round_dfs.append(
            checkpoint.history.selectExpr(*lts.key("state"), unpivot_expr).where(
                col("round") > last_covered_round
            )
        )
        last_covered_round = checkpoint.number
    return union_all(round_dfs)


def signature_changes(lts: Lts, selected_states: DataFrame | None = None) -> DataFrame:
    """Return ``scope..., state, round, signature`` for each signature change, from round 1 to the first stable round.

    A signature is valid until the state's next row. States in the same block have identical rows up to that round. In a
    large system only the first rounds list all states; later rounds list those in split blocks, O(log n) times each on average.

    Args:
        selected_states: The ``scope..., state`` to include, by default all. The whole system is refined either way.
    """

    def filter_to_selected(df: DataFrame) -> DataFrame:
        return (
            df
            if selected_states is None
            else df.join(selected_states, lts.key("state"), "left_semi")
        )

    # Filter the initial full rounds in place. Later rounds are too small to justify a join each, so union them first.
    full_round_dfs, later_round_dfs = [], []
    with Refinement(lts) as refinement:
        for round_number, changed in enumerate(refinement.single_rounds(), start=1):
            round_df = changed.selectExpr(
                *lts.key("state"), f"{round_number}L AS round", "signature"
            )
            if refinement.steps[FULL] == round_number:
                with without_broadcasts():
                    full_round_dfs.append(
                        materialize(filter_to_selected(round_df), bulk=True).frame
                    )
            else:
                later_round_dfs.append(materialize(round_df, bulk=True).frame)
    return union_all(
        [*full_round_dfs, filter_to_selected(union_all(later_round_dfs))]
        if later_round_dfs
        else full_round_dfs
    )


def refinement_trace(lts: Lts) -> DataFrame:
    """Return ``scope..., round, n_blocks, largest_block``, from round 0 to the first round that splits no block."""
    initial_sizes = initial_signatures(lts).groupBy(*lts.key("signature")).count()
    with temporary_snapshots() as snapshots:
        intervals = snapshots.keep(
            materialize(
                _block_size_intervals(signature_changes(lts), lts.scope),
                last=F.max("round"),
            )
        )
    explode_rounds_expr = f"explode(sequence(round, coalesce(until - 1, {intervals.metrics['last'] or 0} + 1))) AS round"
    trace = materialize(
        intervals.frame.selectExpr(
            *lts.scope, explode_rounds_expr, "n_blocks", "largest_block"
        )
        .union(initial_sizes.selectExpr(*lts.scope, "0L", "1L", "count"))
        .groupBy(*lts.key("round"))
        .agg(
            F.sum("n_blocks").alias("n_blocks"),
            F.max("largest_block").alias("largest_block"),
        )
    ).frame
    two_rounds_earlier = trace.selectExpr(*lts.scope, "round + 2 AS round", "n_blocks")
    return trace.join(two_rounds_earlier, lts.key("round", "n_blocks"), "left_anti")


def _block_size_intervals(changes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return ``scope..., round, until, n_blocks, largest_block`` for blocks of constant size over ``[round, until)``."""

    def get_next_round(key: str) -> Column:
        return lead("round").over(Window.partitionBy(*scope, key).orderBy("round"))

    memberships = changes.withColumn("until", get_next_round("state"))
    deltas = memberships.selectExpr(
        *scope, "signature", "stack(2, round, 1, until, -1) AS (round, gain)"
    )
    net_deltas = (
        deltas.where("round IS NOT NULL")
        .groupBy(*scope, "signature", "round")
        .agg(F.sum("gain").alias("gain"))
    )
    running_size = F.sum("gain").over(
        Window.partitionBy(*scope, "signature").orderBy("round")
    )
    sizes = net_deltas.withColumns(
        {"size": running_size, "until": get_next_round("signature")}
    ).where("size > 0")
    by_interval = sizes.groupBy(*scope, "round", "until")
    return by_interval.agg(
        count("*").alias("n_blocks"), F.max("size").alias("largest_block")
    )


def worklist_trace(lts: Lts) -> DataFrame:
    """Return the worklist metrics ``round, n_touched, n_edges, n_moved`` for each round after the first.

    See ``statefold.operators.worklist`` for definitions. The last row is the first round in which no state changes block.
    """
    with Refinement(
        replace(lts, rows=lts.edges, may_dangle=False), worklist=True, patience=None
    ) as refinement:
        while not refinement.stable:
            refinement.advance()
    rows = [
        (round_number, *metrics)
        for round_number, metrics in enumerate(refinement.efforts, start=2)
    ]
    return lts.spark.createDataFrame(
        rows, "round bigint, n_touched bigint, n_edges bigint, n_moved bigint"
    )
