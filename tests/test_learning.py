"""Tests that the learners recover a known process from synthetic runs, evaluated on held-out runs."""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from statefold.operators import stochastic
from statefold.operators.prediction import predict_next_actions
from statefold.operators.runs import Traces
from statefold.operators.stochastic import _merge_contexts, learn_stochastic_automaton
from statefold.plans.checkpoints import materialize
from tests.support.samples import frame

# Maps each state to (label, probability, next state) tuples. The action after "wait" depends on the one before it.
PROCESS_TRANSITIONS = {
    "ready": [
        ("read", 0.3, "reading"),
        ("write", 0.3, "writing"),
        ("quit", 0.2, "over"),
        ("exit", 0.2, "over"),
    ],
    "reading": [("wait", 1.0, "read_done")],
    "writing": [("wait", 1.0, "write_done")],
    "read_done": [("data", 0.9, "ready"), ("error", 0.1, "ready")],
    "write_done": [("ack", 0.8, "ready"), ("error", 0.2, "ready")],
}


def make_traces(spark, runs):
    timestamp = datetime(2025, 1, 1)
    rows = [
        (run_id, step_no, timestamp, label)
        for run_id, run in enumerate(runs)
        for step_no, label in enumerate(run, 1)
    ]
    return Traces.from_log(frame(spark, rows, "run_steps"))


def simulate_runs(seed, n_runs):
    """Return random runs of the process and their true total log-likelihood."""
    rng = random.Random(seed)
    runs = [[] for _ in range(n_runs)]
    log_likelihood = 0
    for run in runs:
        state = "ready"
        while transitions := PROCESS_TRANSITIONS.get(state):
            ((label, probability, state),) = rng.choices(
                transitions, [transition[1] for transition in transitions]
            )
            run.append(label)
            log_likelihood += math.log(probability)
    return runs, log_likelihood


@pytest.fixture(scope="module")
def training(spark):
    return make_traces(spark, simulate_runs(1, 2000)[0])


@pytest.fixture(scope="module")
def automaton(training):
    return learn_stochastic_automaton(training)


def test_automaton_recovers_process_states_and_is_deterministic(automaton):
    probability_sums = (
        automaton.transitions.groupBy("src").agg(F.sum("probability")).collect()
    )
    assert dict(probability_sums) == pytest.approx(
        dict.fromkeys(range(len(PROCESS_TRANSITIONS) + 1), 1)
    )
    assert (
        automaton.transitions.groupBy("src", "label")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    assert {row.label for row in automaton.transitions.where("src = 0").collect()} == {
        "read",
        "write",
        "quit",
        "exit",
    }


def test_held_out_log_likelihood_is_close_to_true_value(spark, automaton):
    runs, true_log_likelihood = simulate_runs(2, 500)
    scores_df = automaton.score(make_traces(spark, runs))
    assert scores_df.agg(F.sum("log_likelihood")).first()[0] == pytest.approx(
        true_log_likelihood, rel=0.02
    )


def test_anomalous_runs_have_high_but_finite_perplexity(spark, automaton):
    runs = [
        ["read", "wait", "data", "quit"],
        ["read", "wait", "ack", "quit"],
        ["read", "unheard of", "data", "quit"],
    ]
    baseline, *anomalous = (
        row.perplexity
        for row in automaton.score(make_traces(spark, runs)).sort("run_id").collect()
    )
    assert all(3 * baseline < perplexity < math.inf for perplexity in anomalous)


@pytest.mark.parametrize("between", ["xy", "uvwxyz"])
def test_learns_long_range_dependencies(spark, between):
    automaton = learn_stochastic_automaton(
        make_traces(spark, [f"a{between}b", f"c{between}d"] * 500)
    )
    seen, unseen = (
        automaton.score(make_traces(spark, [f"a{between}b", f"a{between}d"]))
        .sort("run_id")
        .collect()
    )
    assert (
        seen.log_likelihood == pytest.approx(math.log(0.5), abs=0.05)
        and unseen.log_likelihood < -8
    )


def test_merges_contexts_with_same_uniform_distribution(spark):
    runs = [
        [first_action, f"option {n}"] for first_action in "ab" for n in range(20)
    ] * 30
    initial_transitions = (
        learn_stochastic_automaton(make_traces(spark, runs))
        .transitions.where("src = 0")
        .collect()
    )
    assert (
        len(initial_transitions) == 2
        and initial_transitions[0].dst == initial_transitions[1].dst
    )


def test_merges_similar_contexts_despite_more_frequent_dissimilar_ones(spark):
    # Each first action is followed by "a" with probability 3/5, and otherwise by one of two rarer actions.
    distributions = {
        "p": ("de", 90),
        "q": ("fg", 80),
        "r": ("hi", 70),
        "x": ("bc", 60),
        "y": ("bc", 50),
        "z": ("fg", 40),
    }
    rows = [
        ([first_action], "a", 3 * n) for first_action, (_, n) in distributions.items()
    ]
    rows += [
        ([first_action], symbol, n)
        for first_action, (rare_symbols, n) in distributions.items()
        for symbol in rare_symbols
    ]
    counts_df = materialize(
        spark.createDataFrame(
            rows, "context array<string>, symbol string, n long"
        ).coalesce(1)
    ).frame
    assignments = _merge_contexts(
        counts_df, counts_df.select("context").distinct(), 4.0
    ).collect()
    clusters = {
        "".join(
            sorted(
                other.context[0] for other in assignments if other.leader == row.leader
            )
        )
        for row in assignments
    }
    assert clusters == {"p", "qz", "r", "xy"}


def test_dissimilar_contexts_need_few_comparisons_each(spark, monkeypatch):
    def spy_alike(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_alike(pairs_df, *args)

    original_alike = stochastic._alike
    pair_counts = []
    monkeypatch.setattr(stochastic, "_alike", spy_alike)
    symbol_counts_expr = (
        "stack(2, 'common', 600L, concat('own ', id), 400L) AS (symbol, n)"
    )
    counts_df = materialize(
        spark.range(2000).selectExpr("array(string(id)) AS context", symbol_counts_expr)
    ).frame
    assignments_df = _merge_contexts(
        counts_df, counts_df.select("context").distinct(), 4.0
    )
    assert (
        assignments_df.where("context = leader").count() == 2000
        and sum(pair_counts) < 8 * 2000
    )


def test_prediction_uses_longer_context_when_informative(spark, training):
    held_out_traces = make_traces(
        spark,
        [
            ["read", "wait", "error"],
            ["write", "wait", "error"],
            ["x", "unheard of", "error"],
        ],
    )
    predictions_df = (
        predict_next_actions(training, held_out_traces)
        .where("step_no = 3")
        .select("run_id", "predicted")
    )
    assert dict(predictions_df.collect()) == {0: "data", 1: "ack", 2: "wait"}
