"""Use pointer doubling to propagate differences along a chain of n states in about log n steps instead of n rounds.

Each block selects one label, and the edges with that label become its states' *jumps* (pointers). A step hashes the
signatures of a state's jump targets into its own, then composes each pair of consecutive jumps into one. After k steps
a signature covers the next 2^k states of the chain, as in prefix doubling for suffix arrays.

This never separates bisimilar states, even if one has a single edge where the other has several equivalent ones:
every choice is made per block, and jumps are compared as sets. It can miss differences, so ordinary refinement rounds
determine the final partition.

Branching chains multiply the jumps, so they are counted before they are generated. If the count would exceed a small
multiple of the system size, only blocks with few jumps per state are doubled; the rest keep their current jump length.
In a large system, states that are not an endpoint of any jump are excluded and added back after the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from statefold.functions.digests import digest, set_digest
from statefold.model import join_state_columns, get_endpoint_states
from statefold.plans.checkpoints import Snapshot, materialize, temporary_snapshots
from statefold.plans.joins import many_to_many_join, skew_join
from statefold.plans.sizing import choose_fixed_partition_count, get_rows_per_task

# Jump budget for one step, per input row (state or edge). If it is exceeded, each block is limited per state instead.
_MAX_JUMPS_PER_ROW = 8
_MAX_JUMPS_PER_STATE = 4
# Jumps doubled fewer times than this are no faster than ordinary rounds, unless they keep growing.
_MIN_DOUBLINGS = 2


def refine_by_pointer_doubling(
    edges: DataFrame, signatures: DataFrame, scope: tuple[str, ...], n_rows: int
) -> tuple[Snapshot | None, int]:
    """Run doubling steps until no block splits. Return the last ``scope..., state, signature``, if any, and the step count.

    Args:
        edges: ``scope..., src, label, dst``.
        n_rows: The total number of states and edges.
    """
    spark = edges.sparkSession
    block_key = [*scope, "signature"]
    can_grow = expr("size > 1 AND n_longer > 0")
    is_sparse = can_grow & (col("n_longer") <= _MAX_JUMPS_PER_STATE * col("size"))
    jump_metrics = {
        name: F.sum(when(condition, col("n_longer")))
        for name, condition in (("all", can_grow), ("thin", is_sparse))
    }

    n_partitions = choose_fixed_partition_count(spark, n_rows)
    blocks = materialize(
        signatures.groupBy(*block_key).agg(count("*").alias("size")), n_partitions
    )
    jumps = _select_initial_jumps(edges, signatures, blocks.frame, scope, n_partitions)
    latest = None
    n_steps = 0
    flagged_states = None
    if jumps.rows and n_partitions is None:
        flagged_states = materialize(
            join_state_columns(
                signatures,
                "state",
                get_endpoint_states(jumps.frame, scope),
                scope,
                "left",
                in_play="true",
            )
        )
        signatures = flagged_states.frame.where("in_play").drop("in_play")
        blocks.discard()
        blocks = materialize(signatures.select(*block_key).distinct(), bulk=True)
    while jumps.rows:
        n_partitions = choose_fixed_partition_count(spark, max(n_rows, jumps.rows))
        lookahead = _compute_lookahead_signatures(signatures, jumps.frame, scope)
        previous = latest
        latest = materialize(lookahead, n_partitions, busiest=F.max("n_through"))
        if previous:
            previous.discard()
        signatures = latest.frame.drop("n_longer", "n_through")
        n_steps = n_steps + 1

        block_stats = latest.frame.groupBy(*block_key).agg(
            count("*").alias("size"), F.sum("n_longer").alias("n_longer")
        )
        previous_blocks = blocks
        blocks = materialize(block_stats, n_partitions, **jump_metrics)
        previous_blocks.discard()
        if blocks.rows == previous_blocks.rows or not blocks.metrics["all"]:
            break
        within_budget = blocks.metrics["all"] <= _MAX_JUMPS_PER_ROW * n_rows
        active_blocks = blocks.frame.where(
            can_grow if within_budget or n_steps > _MIN_DOUBLINGS else is_sparse
        )
        sources = skew_join(
            signatures,
            active_blocks.select(
                *block_key, (is_sparse | within_budget).alias("grows")
            ),
            block_key,
        )
        estimated_rows = max(
            n_rows, jumps.rows, blocks.metrics["all" if within_budget else "thin"] or 0
        )
        has_hot_key = latest.metrics["busiest"] > get_rows_per_task(spark)
        previous_jumps = jumps
        jumps = _double_jumps(
            jumps.frame,
            sources,
            scope,
            choose_fixed_partition_count(spark, estimated_rows),
            has_hot_key,
        )
        previous_jumps.discard()
    jumps.discard()
    blocks.discard()
    if flagged_states:
        all_signatures = signatures.unionByName(
            flagged_states.frame.where("in_play IS NULL").drop("in_play")
        )
        active_snapshot = latest
        latest = materialize(all_signatures, bulk=True)
        active_snapshot.discard()
        flagged_states.discard()
    return latest, n_steps


def _select_initial_jumps(
    edges: DataFrame,
    signatures: DataFrame,
    blocks: DataFrame,
    scope: tuple[str, ...],
    n_partitions: int | None,
) -> Snapshot:
    """Return ``scope..., src, dst`` for the edges most likely to form chains.

    Each block selects the label that reaches the most other states that have outgoing edges and are in a non-singleton
    block. Edges that leave a chain mostly lead to a few shared states, to deadlocks, or to singleton blocks.
    """
    block_key = [*scope, "signature"]
    with temporary_snapshots() as snapshots:
        splittable_states = skew_join(
            signatures, blocks.where("size > 1"), block_key, "left_semi"
        )
        outgoing_edges = materialize(
            join_state_columns(
                edges, "src", splittable_states, scope, signature="signature"
            ).distinct(),
            n_partitions,
        ).frame
        source_states = outgoing_edges.selectExpr(*scope, "src AS state").distinct()
        best_labels = (
            join_state_columns(
                outgoing_edges, "dst", source_states, scope, "left", is_lively="true"
            )
            .groupBy(*block_key, "label")
            .agg(
                expr(
                    "count(DISTINCT if(is_lively AND src != dst, dst, NULL)) AS spread"
                )
            )
            .groupBy(*block_key)
            .agg(expr("max(struct(spread, label)).label AS label"))
        )
        selected_edges = skew_join(
            outgoing_edges, best_labels, [*block_key, "label"], "left_semi"
        )
        return snapshots.keep(
            materialize(selected_edges.select(*scope, "src", "dst"), n_partitions)
        )


def _compute_lookahead_signatures(
    signatures: DataFrame, jumps: DataFrame, scope: tuple[str, ...]
) -> DataFrame:
    """Return the signatures after one step, with counts of the doubled jumps that would start at and pass through each state."""
    state_key = [*scope, "state"]
    endpoints = jumps.selectExpr(*scope, "stack(2, src, 1, dst, 0) AS (state, leaves)")
    degrees = endpoints.groupBy(*state_key).agg(
        expr("sum(leaves) AS n_out"), expr("sum(1 - leaves) AS n_in")
    )
    signatures = signatures.join(degrees, state_key, "left").withColumn(
        "n_through", expr("double(n_in) * n_out")
    )
    targets = join_state_columns(
        jumps, "dst", signatures, scope, target="signature", onward="n_out"
    )
    target_digests = (
        targets.groupBy(*scope, col("src").alias("state"), "target")
        .agg(F.sum("onward").alias("onward"))
        .groupBy(*state_key)
        .agg(
            set_digest(digest("target")).alias("ahead"),
            F.sum("onward").alias("n_longer"),
        )
    )
    new_signature = when(isnull("ahead"), col("signature")).otherwise(
        digest("signature", "ahead")
    )
    return signatures.join(target_digests, state_key, "left").select(
        *state_key, new_signature.alias("signature"), "n_longer", "n_through"
    )


def _double_jumps(
    jumps: DataFrame,
    sources: DataFrame,
    scope: tuple[str, ...],
    n_partitions: int | None,
    has_hot_key: bool,
) -> Snapshot:
    """Compose consecutive ``jumps`` for the ``sources`` flagged ``grows``; the other sources keep their current jumps.

    The join is balanced by output size only if ``has_hot_key``: more doubled jumps pass through one state than fit in a task.
    """
    source_jumps = join_state_columns(jumps, "src", sources, scope, grows="grows")
    use_balanced_join = has_hot_key and not n_partitions
    join_fn = many_to_many_join if use_balanced_join else skew_join
    with temporary_snapshots() as snapshots:
        if use_balanced_join:
            source_jumps = materialize(source_jumps).frame
        first_hops = source_jumps.where("grows").selectExpr(*scope, "src", "dst AS via")
        doubled = join_fn(
            first_hops, jumps.withColumnRenamed("src", "via"), [*scope, "via"]
        ).drop("via")
        return snapshots.keep(
            materialize(
                doubled.unionByName(
                    source_jumps.where("NOT grows").drop("grows")
                ).distinct(),
                n_partitions,
            )
        )
