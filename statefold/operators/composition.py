"""Parallel composition of two models in a library, synchronised on their shared actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col

from statefold.model import TAU, Lts
from statefold.operators.reduction import Reduction, minimize, renumber_states
from statefold.plans.checkpoints import materialize
from statefold.plans.frontier import breadth_first_search
from statefold.plans.joins import skew_join
from statefold.plans.placement import Frontier, LookupTable

FILE_PAIR_COLUMNS = ("left_file", "right_file")


def compose(models: Lts, requests: DataFrame, internal_label: str = TAU) -> Lts:
    """Build the reachable part of the product for each distinct ``left_file, right_file`` in ``requests``.

    Product states are ``struct(left, right)``. A label that occurs in both models, other than ``internal_label``,
    advances both sides together; any other edge advances only its own side. State pairs are found by
    breadth-first search from the initial pair, so unreachable pairs are never generated.
    """
    initial_pairs = requests.select(*FILE_PAIR_COLUMNS).distinct()
    for side in ("left", "right"):
        initial_pairs = skew_join(
            initial_pairs,
            models.initial_states.toDF(f"{side}_file", side),
            [f"{side}_file"],
        )
    initial_pairs = materialize(
        initial_pairs.select(*FILE_PAIR_COLUMNS, "left", "right")
    ).frame
    component_edges = materialize(
        _get_component_edges(
            models, initial_pairs.select(*FILE_PAIR_COLUMNS), internal_label
        )
    ).frame
    initiating_edges = LookupTable(
        component_edges.where("on_left OR NOT shared"),
        [*FILE_PAIR_COLUMNS, "on_left", "src"],
    )
    right_sync_edges = LookupTable(
        component_edges.where("shared AND NOT on_left").selectExpr(
            *FILE_PAIR_COLUMNS, "src AS right", "label", "dst AS answer"
        ),
        [*FILE_PAIR_COLUMNS, "label", "right"],
    )

    def get_product_edges(frontier: Frontier) -> Frontier:
        unpivot_expr = "stack(2, true, left, false, right) AS (on_left, src)"
        joined = (
            frontier.then(lambda df: df.selectExpr("*", unpivot_expr), 2)
            .join(initiating_edges)
            .join(right_sync_edges, "left")
        )
        return joined.select(
            *FILE_PAIR_COLUMNS,
            "depth",
            "struct(left, right) AS src",
            "label",
            "struct(if(on_left, dst, left) AS left, if(on_left, coalesce(answer, right), dst) AS right) AS dst",
            where="NOT shared OR answer IS NOT NULL",
        )

    reachable = breadth_first_search(
        initial_pairs,
        lambda frontier: get_product_edges(frontier).select(
            *FILE_PAIR_COLUMNS, "dst.*", "depth"
        ),
    )
    states = reachable.frame.selectExpr(
        *FILE_PAIR_COLUMNS, "struct(left, right) AS state", "depth = 0 AS is_initial"
    )
    return Lts(states, get_product_edges(reachable).frame, FILE_PAIR_COLUMNS)


def compose_reduced(
    models: Lts, requests: DataFrame, internal_label: str = TAU
) -> Reduction:
    """Return the minimal system that is bisimilar to each product.

    Composition preserves bisimilarity, so the models are reduced first to avoid building the full product.
    """
    return minimize(
        renumber_states(
            compose(minimize(models).system, requests, internal_label)
        ).materialized()
    )


def _get_component_edges(
    models: Lts, file_pairs: DataFrame, internal_label: str
) -> DataFrame:
    """Return the edges of both models in each file pair, with ``on_left`` and ``shared`` flags."""
    file_sides = file_pairs.selectExpr(
        "*", "stack(2, true, left_file, false, right_file) AS (on_left, file_id)"
    )
    edges = skew_join(models.edges, file_sides, ["file_id"]).drop("file_id")
    on_both_sides = bool_or("on_left") & ~bool_and("on_left")
    labels = edges.groupBy(*FILE_PAIR_COLUMNS, "label").agg(
        (on_both_sides & (col("label") != internal_label)).alias("shared")
    )
    return skew_join(edges, labels, [*FILE_PAIR_COLUMNS, "label"])
