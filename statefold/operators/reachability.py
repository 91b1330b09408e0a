"""Reachability, termination and deadlock analyses, computed as fixpoints by passing messages along edges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from statefold.model import Lts, join_state_columns
from statefold.operators.deadlocks import deadlocks
from statefold.plans.checkpoints import materialize
from statefold.plans.concurrency import run_concurrently
from statefold.plans.frontier import follow_pointers
from statefold.plans.routing import Routes


def forward_routes(
    states: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> Routes:
    """Build routes that send values from each edge's source to its target."""
    return Routes(
        states, edges.selectExpr(*scope, "src AS sender", "dst AS receiver"), scope
    )


def backward_routes(
    states: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> Routes:
    """Build routes that send values from each edge's target to its source."""
    return Routes(
        states, edges.selectExpr(*scope, "dst AS sender", "src AS receiver"), scope
    )


def propagate_min(routes: Routes, seeds: DataFrame, cost: int = 0) -> DataFrame:
    """Return ``scope..., state, value``: the minimum seed value reaching each state, adding ``cost`` per link.

    Only states whose value decreased in the previous iteration propagate it. States that no seed reaches are omitted.
    """
    key_cols = [col(name) for name in (*routes.scope, "state")]
    is_active = expr("own OR fresh")
    min_value_sql = f"min(if(own, value, value + {cost}))" if cost else "min(value)"
    agg_exprs = [
        expr(f"{min_value_sql} AS value"),
        expr(f"NOT ({min_value_sql} <=> min(if(own, value, NULL))) AS fresh"),
    ]
    return routes.iterate(
        seeds.selectExpr(*routes.scope, "state", "value", "true AS fresh"),
        lambda messages: messages.where(is_active).groupBy(*key_cols).agg(*agg_exprs),
    )


def distances_from(routes: Routes, seeds: DataFrame) -> DataFrame:
    """Return ``scope..., state, distance``: the hop count from the nearest of ``seeds`` to each reachable state."""
    seed_distances = seeds.selectExpr(*routes.scope, "state", "0L AS value")
    return propagate_min(routes, seed_distances, cost=1).withColumnRenamed(
        "value", "distance"
    )


def attractor(routes: Routes, thresholds: DataFrame) -> DataFrame:
    """Return the smallest set that contains every state with at least ``need`` incoming links from the set.

    ``thresholds`` has a row ``scope..., state, need`` for every state. Over backward routes, a ``need`` of 1
    means "some successor", the out-degree means "every successor", and 0 marks a goal.
    """
    key_cols = [col(name) for name in (*routes.scope, "state")]
    is_active = expr("own OR fresh")
    remaining_sql = "sum(if(own, need, -1))"
    agg_exprs = [
        expr(f"{remaining_sql} AS need"),
        expr(f"{remaining_sql} <= 0 AND max(if(own, need, 0)) > 0 AS fresh"),
    ]
    converged = routes.iterate(
        thresholds.selectExpr(
            *routes.scope, "state", "bigint(need) AS need", "need = 0 AS fresh"
        ),
        lambda messages: messages.where(is_active).groupBy(*key_cols).agg(*agg_exprs),
    )
    return converged.where("need <= 0").drop("need")


def initial_distances(lts: Lts) -> DataFrame:
    """Return ``scope..., state, distance`` for the states reachable from an initial state."""
    with forward_routes(lts.states, lts.rows_with_known("dst"), lts.scope) as routes:
        return distances_from(routes, lts.initial_states)


def reachable_part(lts: Lts) -> Lts:
    """Restrict the system to the states reachable from an initial state."""
    reachable_states = materialize(
        lts.states.join(initial_distances(lts), lts.key("state"), "left_semi")
    ).frame
    return replace(
        lts,
        states=reachable_states,
        rows=join_state_columns(
            lts.rows, "src", reachable_states, lts.scope, "left_semi"
        ),
        stand_ins=None,
    )


def deadlock_traces(lts: Lts) -> DataFrame:
    """Return one shortest path to each reachable deadlock as ``deadlock, step_no, n_steps, src, label, dst``."""
    lts.require_single()
    distances = materialize(initial_distances(lts)).frame
    targets = (
        deadlocks(lts)
        .join(distances, "state")
        .selectExpr("state AS deadlock", "distance AS n_steps", "state")
    )
    steps = shortest_paths(targets, shortest_path_tree(lts, distances))
    return steps.select("deadlock", "step_no", "n_steps", "src", "label", "dst")


def shortest_path_tree(lts: Lts, distances: DataFrame) -> DataFrame:
    """Return ``state, step_no, src, label``: the last edge of one shortest path to each state at distance > 0."""
    edge_distances = join_state_columns(
        join_state_columns(lts.rows, "src", distances, before="distance"),
        "dst",
        distances,
        step_no="distance",
    )
    return materialize(
        edge_distances.where("step_no = before + 1")
        .groupBy(col("dst").alias("state"), "step_no")
        .agg(F.min(struct("src", "label")).alias("edge"))
        .select("state", "step_no", "edge.*")
    ).frame


def shortest_paths(targets: DataFrame, tree: DataFrame) -> DataFrame:
    """Expand each row's ``state`` into one ``step_no, src, label, dst`` row per step of the path to it in ``tree``."""
    visited = follow_pointers(targets, tree.selectExpr("state", "src AS next")).drop(
        "hops"
    )
    return join_state_columns(
        visited, "state", tree, step_no="step_no", src="src", label="label"
    ).withColumnRenamed("state", "dst")


def termination_check(lts: Lts, goals: DataFrame) -> DataFrame:
    """Check whether some maximal path, and whether every maximal path, from each state reaches one of ``goals``.

    Returns ``scope..., state, can_finish, must_finish``.
    """
    lts, key = lts.materialized(), lts.key("state")
    degrees = join_state_columns(
        compute_out_degrees(lts.states, lts.transitions, lts.scope),
        "state",
        goals,
        lts.scope,
        "left",
        goal="true",
    )
    with backward_routes(lts.states, lts.transitions, lts.scope) as routes:
        can_finish, must_finish = run_concurrently(
            lts.spark,
            lambda: distances_from(routes, goals),
            lambda: attractor(
                routes,
                degrees.selectExpr(*key, "if(goal, 0, greatest(degree, 1)) AS need"),
            ),
        )
    return (
        lts.states.select(*key)
        .join(can_finish.selectExpr(*key, "true AS can_finish"), key, "left")
        .join(must_finish.selectExpr(*key, "true AS must_finish"), key, "left")
        .fillna(False)
    )


def deadlock_probability(lts: Lts, n_steps: int) -> DataFrame:
    """Return ``scope..., state, probability`` of being in a deadlock after ``n_steps`` uniformly random steps."""
    key = lts.key("state")
    edges = materialize(lts.edges.drop("label"), bulk=True).frame
    initial_values = compute_out_degrees(lts.states, edges, lts.scope).selectExpr(
        "*", "double(degree = 0) AS probability"
    )
    key_cols = [col(name) for name in key]
    is_active = expr("own OR probability > 0")
    degree_sql = "max(if(own, degree, 0))"
    probability_sql = (
        f"if({degree_sql} = 0, 1d, sum(if(own, 0d, probability)) / {degree_sql})"
    )
    agg_exprs = [
        expr(f"{degree_sql} AS degree"),
        expr(f"{probability_sql} AS probability"),
        expr(f"{probability_sql} != max(if(own, probability, 0d)) AS fresh"),
    ]
    with backward_routes(lts.states, edges, lts.scope) as routes:
        result = routes.iterate(
            initial_values,
            lambda messages: messages.where(is_active)
            .groupBy(*key_cols)
            .agg(*agg_exprs),
            n_steps,
        )
    return result.select(*key, "probability")


def compute_out_degrees(
    states: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``scope..., state, degree``: the number of outgoing ``edges`` rows per state, including zero counts."""
    increments = states.selectExpr(*scope, "state", "0L AS degree").union(
        edges.selectExpr(*scope, "src", "1L")
    )
    return increments.groupBy(*scope, "state").agg(F.sum("degree").alias("degree"))
