"""Exact statistics for a single system and its reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from statefold.model import Lts, join_state_columns
from statefold.operators.deadlocks import deadlocks
from statefold.operators.reduction import Reduction


def degree_profile(lts: Lts) -> DataFrame:
    """Return the ``out`` and ``in`` degree distributions as ``direction, degree, n_states, n_ambiguous``.

    A state is ambiguous if two of its edges in that direction have the same label.
    """
    lts.require_single()
    edge_counts = (
        lts.edges.selectExpr(
            "stack(2, 'out', src, 'in', dst) AS (direction, state)", "label"
        )
        .groupBy("direction", "state", "label")
        .agg(count("*").alias("n_edges"))
        .drop("label")
    )
    zero_counts = lts.states.selectExpr("explode(array('out', 'in'))", "state", "0L")
    return (
        edge_counts.union(zero_counts)
        .groupBy("direction", "state")
        .agg(
            F.sum("n_edges").alias("degree"), (F.max("n_edges") > 1).alias("ambiguous")
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("n_states"), count_if("ambiguous").alias("n_ambiguous"))
    )


def describe_blocks(reduction: Reduction) -> DataFrame:
    """Return ``block, n_states, is_deadlock, is_initial`` for each block of the reduction."""
    flagged_blocks = join_state_columns(
        reduction.system.states,
        "state",
        deadlocks(reduction.system),
        how="left",
        stuck="true",
    )
    return flagged_blocks.selectExpr(
        "state AS block", "n_states", "stuck IS NOT NULL AS is_deadlock", "is_initial"
    )


def reduction_report(lts: Lts, reduction: Reduction) -> DataFrame:
    """Return a single row with the sizes of the original and reduced systems, and their ratios."""
    metric_dfs = [
        describe_blocks(reduction).selectExpr(
            "n_states",
            "if(is_deadlock, n_states, 0) AS n_deadlocks",
            "1 AS n_blocks",
            "int(n_states = 1) AS n_singletons",
        ),
        lts.edges.groupBy("label")
        .count()
        .selectExpr("count AS n_edges", "1 AS n_labels"),
        reduction.system.transitions.selectExpr("1 AS n_reduced_edges"),
    ]
    metrics = (
        metric_dfs[0]
        .unionByName(metric_dfs[1], allowMissingColumns=True)
        .unionByName(metric_dfs[2], allowMissingColumns=True)
    )
    metric_names = [
        "n_states",
        "n_edges",
        "n_labels",
        "n_deadlocks",
        "n_blocks",
        "n_singletons",
        "n_reduced_edges",
    ]
    return metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_names)
    ).selectExpr(
        "*",
        "try_divide(n_blocks, n_states) AS state_ratio",
        "try_divide(n_reduced_edges, n_edges) AS edge_ratio",
    )


def label_reduction(lts: Lts, reduction: Reduction) -> DataFrame:
    """Return ``label, n_edges, n_sources, n_reduced_edges, n_source_blocks``: counts before and after reduction."""

    def count_by_label(
        edges: DataFrame, edges_alias: str, sources_alias: str
    ) -> DataFrame:
        return edges.groupBy("label").agg(
            count("*").alias(edges_alias), count_distinct("src").alias(sources_alias)
        )

    reduced_counts = count_by_label(
        reduction.system.transitions, "n_reduced_edges", "n_source_blocks"
    )
    return count_by_label(lts.edges, "n_edges", "n_sources").join(
        reduced_counts, "label"
    )
