"""Queries that compare, compose and transform the models in the AUT library."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from statefold.model import Lts
from statefold.operators import comparison, failures, similarity, simulation, subsets
from statefold.operators.composition import FILE_PAIR_COLUMNS, compose, compose_reduced
from statefold.operators.deadlocks import deadlocks
from statefold.plans.concurrency import run_concurrently
from statefold.plans.joins import skew_join
from statefold.queries.inputs import (
    LIBRARY_CTE,
    load_aut_library,
    resolve_output_folder,
    table,
)
from statefold.sources.aut import FILE_KEY, read_aut


def _load_requested_models(
    spark: SparkSession, sf_dir: str, task: str
) -> tuple[Lts, DataFrame]:
    """Return the valid models referenced by a task's ``file_pairs`` rows, and those rows. No other file is parsed."""
    requests = (
        table(spark, sf_dir, "file_pairs").where(col("task") == task).drop("task")
    )
    file_ids = requests.select(
        explode(array(*FILE_PAIR_COLUMNS)).alias("file_id")
    ).distinct()
    return (
        read_aut(
            skew_join(
                table(spark, sf_dir, "aut_lines"), file_ids, FILE_KEY, "left_semi"
            )
        ).models,
        requests,
    )


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the two files of each ``compare`` request are bisimilar; null if either is invalid."""
    return comparison.compare_models(*_load_requested_models(spark, sf_dir, "compare"))


def compare_models_weakly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the two files of each ``compare`` request for weak bisimilarity and for branching bisimilarity."""
    return comparison.compare_models_weakly(
        *_load_requested_models(spark, sf_dir, "compare")
    ).drop(*FILE_PAIR_COLUMNS)


def simulation_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each file of a ``compare`` request is simulated by the other."""
    return simulation.simulation_check(
        *_load_requested_models(spark, sf_dir, "compare")
    ).drop(*FILE_PAIR_COLUMNS)


def trace_inclusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the right file of each ``compare`` request allows all traces of the left file.

    Failed checks include a shortest counterexample.
    """
    return subsets.trace_inclusion(
        *_load_requested_models(spark, sf_dir, "compare")
    ).drop(*FILE_PAIR_COLUMNS)


def failures_refinement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the left file of each ``compare`` request refines the right: no extra trace, livelock or refusal.

    Failed checks include a shortest counterexample.
    """
    return failures.failures_refinement(
        *_load_requested_models(spark, sf_dir, "compare")
    ).drop(*FILE_PAIR_COLUMNS)


def equivalent_model_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid file with the smallest file id in its equivalence class and the size of that class."""
    return comparison.equivalent_model_groups(load_aut_library(spark, sf_dir).models)


def revision_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each revision of a model changed its behaviour, and count the behaviours added and removed."""
    return comparison.revision_changes(
        load_aut_library(spark, sf_dir).models, table(spark, sf_dir, "aut_files")
    )


def compose_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reachable edges of the parallel composition of the two files in each ``compose`` request."""
    models, requests = _load_requested_models(spark, sf_dir, "compose")
    return skew_join(
        compose(models, requests).edges, requests, FILE_PAIR_COLUMNS
    ).selectExpr(
        "pair_id",
        "src.left AS left_src",
        "src.right AS right_src",
        "label",
        "dst.left AS left_dst",
        "dst.right AS right_dst",
    )


def compositional_reduction(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each ``compose`` request's minimized composition to ``states`` and ``edges``, and return its size."""
    models, requests = _load_requested_models(spark, sf_dir, "compose")
    reduction = compose_reduced(models, requests)

    def join_requests(df: DataFrame) -> DataFrame:
        return skew_join(requests, df, FILE_PAIR_COLUMNS).drop(*FILE_PAIR_COLUMNS)

    states = reduction.system.states.drop("n_states")
    resolve_output_folder(spark, output).write_tables(
        states=join_requests(states), edges=join_requests(reduction.edges)
    )
    deadlock_flags = deadlocks(reduction.system).selectExpr(
        *FILE_PAIR_COLUMNS, "true AS has_deadlock"
    )
    return join_requests(
        reduction.sizes()
        .join(deadlock_flags, list(FILE_PAIR_COLUMNS), "left")
        .fillna(False)
    )


def determinize_models(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each valid file's minimal deterministic system to ``states`` and ``edges``, and return its size."""
    models = load_aut_library(spark, sf_dir).models
    minimized, determinism_flags = run_concurrently(
        spark,
        partial(subsets.determinize_and_minimize, models),
        partial(subsets.is_deterministic, models),
    )
    resolve_output_folder(spark, output).write_tables(
        states=minimized.system.states.drop("n_states"), edges=minimized.edges
    )
    column_mapping = {
        "n_blocks": "n_states",
        "n_reduced_edges": "n_edges",
        "deterministic": "was_deterministic",
    }
    return (
        minimized.sizes()
        .join(determinism_flags, "file_id")
        .withColumnsRenamed(column_mapping)
    )


def similar_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the file pairs whose sets of action bigrams have a Jaccard similarity of at least 0.8."""
    return similarity.similar_models(load_aut_library(spark, sf_dir).models)


SIMILAR_MODELS_SQL = f"""
WITH {LIBRARY_CTE},
profiles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (
        SELECT DISTINCT a.file_id, a.label AS one, b.label AS two
        FROM edge_lines a JOIN edge_lines b ON a.file_id = b.file_id AND a.dst = b.src
        WHERE a.file_id IN (SELECT file_id FROM valid_files)))
SELECT a.file_id AS left_file, b.file_id AS right_file, count(*) / (a.size + b.size - count(*)) AS similarity
FROM profiles a JOIN profiles b ON a.one = b.one AND a.two = b.two AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size HAVING similarity >= 0.8"""
