"""Queries that learn models from the execution logs in ``run_steps`` and replay the logged runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from statefold.operators import stochastic
from statefold.operators.prediction import predict_next_actions
from statefold.operators.runs import Traces, exact_automaton, infer_by_tails, replay
from statefold.queries.inputs import resolve_output_folder, system, table


def _load_traces(spark: SparkSession, sf_dir: str) -> Traces:
    return Traces.from_log(table(spark, sf_dir, "run_steps"))


def run_log_automaton(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges of the minimal deterministic automaton that accepts exactly the logged traces."""
    return exact_automaton(_load_traces(spark, sf_dir)).withColumnRenamed(
        "n_steps", "n_runs"
    )


def infer_model_from_runs(spark: SparkSession, sf_dir: str, k: int = 2) -> DataFrame:
    """Return the edges of a model inferred by k-tails, which merges prefixes with the same next ``k`` steps."""
    return infer_by_tails(_load_traces(spark, sf_dir), k).drop("dst_final")


def replay_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay each run against the main transition system and report how far it matches."""
    return replay(_load_traces(spark, sf_dir), system(spark, sf_dir))


def next_action_model(
    spark: SparkSession, sf_dir: str, train_before: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Return the actual and predicted actions, from step 2 on, for runs starting at or after ``train_before``."""
    traces = _load_traces(spark, sf_dir)
    is_training_run = col("started_at") < lit(train_before.isoformat()).cast(
        "timestamp_ntz"
    )
    return predict_next_actions(
        traces.where(is_training_run), traces.where(~is_training_run)
    ).where("step_no >= 2")


def learn_stochastic_automaton(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Learn a probabilistic automaton from all runs and return each run's likelihood; outliers have high perplexity.

    The automaton is written to the ``transitions`` and ``contexts`` tables.
    """
    traces = _load_traces(spark, sf_dir)
    automaton = stochastic.learn_stochastic_automaton(traces)
    resolve_output_folder(spark, output).write_tables(
        transitions=automaton.transitions, contexts=automaton.contexts
    )
    return automaton.score(traces)
