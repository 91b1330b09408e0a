"""Edge coverage for a single system: generate a covering test suite and measure the coverage of logged runs.

Both operators expect deduplicated edges. In a reduced system, each edge represents all equivalent edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from statefold.model import Lts, join_state_columns
from statefold.operators.labels import encode_labels, label_dictionary
from statefold.operators.reachability import (
    initial_distances,
    shortest_path_tree,
    shortest_paths,
)
from statefold.operators.runs import Traces, possible_steps
from statefold.plans.checkpoints import materialize, union_all
from statefold.plans.frontier import expand_levels
from statefold.plans.joins import skew_join
from statefold.plans.ordering import number_rows, ordered_list
from statefold.plans.placement import Frontier, LookupTable

_EDGE_COLUMNS = ["src", "label", "dst"]


@dataclass(frozen=True)
class CoveringSuite:
    """A prefix-free set of paths from an initial state that covers every reachable edge via a shortest path.

    Attributes:
        steps: ``test_id, step_no, src, label, dst``.
        coverage: ``src, label, dst, step_no, test``: one of the shortest tests covering each edge, serialized as
            a comma-separated list of its first state followed by each step's label id and target.
    """

    steps: DataFrame
    coverage: DataFrame


def build_covering_suite(lts: Lts) -> CoveringSuite:
    """Build a suite from a shortest-path tree, ending one test at each edge that no longer test passes through."""
    lts.require_single()
    distances = materialize(initial_distances(lts)).frame
    tree = shortest_path_tree(lts, distances)
    reachable_edges = join_state_columns(
        lts.transitions, "src", distances, step_no="distance + 1"
    )
    sources = reachable_edges.selectExpr("src AS dst").distinct()
    inner_edges = tree.withColumnRenamed("state", "dst").join(sources, "dst")
    last_steps = number_rows(
        reachable_edges.join(inner_edges, _EDGE_COLUMNS, "left_anti"),
        ["step_no", *_EDGE_COLUMNS],
        "test_id",
    )

    # Tests whose last edges have the same source share a prefix, so expand and rank each prefix only once.
    goals = materialize(
        last_steps.groupBy(col("src").alias("goal")).agg(
            F.min("test_id").alias("test_id")
        )
    ).frame
    prefix_paths = materialize(
        shortest_paths(goals.selectExpr("goal", "goal AS state"), tree)
    ).frame
    prefix_steps = skew_join(
        last_steps.selectExpr("src AS goal", "test_id"), prefix_paths, ["goal"]
    ).drop("goal")
    steps = last_steps.unionByName(prefix_steps).select(
        "test_id", "step_no", *_EDGE_COLUMNS
    )

    dictionary = label_dictionary(lts.transitions)
    serialized_step = expr("concat_ws(',', src, label_id)")
    serialized_prefixes = ordered_list(
        encode_labels(prefix_paths, dictionary),
        ["goal"],
        ["step_no"],
        serialized_step,
        ",",
    )
    test_parts = skew_join(
        encode_labels(last_steps, dictionary),
        serialized_prefixes.selectExpr("goal AS src", "items"),
        ["src"],
        "left",
    )
    serialized_tests = test_parts.selectExpr(
        "test_id", "concat_ws(',', items, src, label_id, dst) AS test"
    )
    prefix_coverage = (
        prefix_paths.join(goals, "goal")
        .groupBy(*_EDGE_COLUMNS, "step_no")
        .agg(F.min("test_id").alias("test_id"))
    )
    return CoveringSuite(
        steps,
        last_steps.unionByName(prefix_coverage)
        .join(serialized_tests, "test_id")
        .select(*_EDGE_COLUMNS, "step_no", "test"),
    )


def run_coverage(traces: Traces, lts: Lts) -> DataFrame:
    """Return ``src, label, dst, n_possible, n_certain``: how many runs may have, and must have, taken each edge.

    Each run is matched to the paths that produce the longest possible prefix of its trace. The steps found by the
    forward replay are then backtracked from the end of that prefix, once for all runs that share it.
    """
    steps = LookupTable(possible_steps(traces, lts), ["longer", "dst"])
    matched_steps = skew_join(
        traces.walks,
        steps.frame.selectExpr("longer AS dst").distinct(),
        ["dst"],
        "left_semi",
    )
    longest_prefixes = matched_steps.groupBy("run_id").agg(
        max_by("dst", "step_no").alias("trace")
    )
    run_counts = materialize(
        longest_prefixes.groupBy("trace").agg(count("*").alias("n_runs"))
    ).frame

    def get_previous_steps(frontier: Frontier) -> Frontier:
        positions = frontier.select("trace", "prefix AS longer", "src AS dst").then(
            lambda df: df.distinct()
        )
        return positions.join(steps)

    last_steps = skew_join(
        steps.frame, run_counts.selectExpr("trace", "trace AS longer"), ["longer"]
    )
    candidate_steps = union_all(
        [level.frame for level in expand_levels(last_steps, get_previous_steps)]
    )
    certainty = candidate_steps.groupBy("trace", "longer").agg(
        expr("count(*) = 1 AS is_certain")
    )
    flagged_steps = skew_join(candidate_steps, certainty, ["trace", "longer"])
    edges_per_trace = flagged_steps.groupBy("trace", *_EDGE_COLUMNS).agg(
        F.max("is_certain").alias("sure")
    )
    edge_counts = (
        skew_join(edges_per_trace, run_counts, ["trace"])
        .groupBy(*_EDGE_COLUMNS)
        .agg(
            F.sum("n_runs").alias("n_possible"),
            expr("sum(if(sure, n_runs, 0)) AS n_certain"),
        )
    )
    return lts.transitions.join(edge_counts, _EDGE_COLUMNS, "left").fillna(0)
