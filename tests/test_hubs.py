"""Tests that skewed many-to-many joins are balanced across tasks and return complete results."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import spark_partition_id

from statefold import read_aut
from statefold.operators.composition import compose
from statefold.operators.failures import failures_refinement
from statefold.operators.runs import replay
from statefold.operators.simulation import simulates
from statefold.operators.subsets import shortest_missing_traces
from statefold.plans import joins, placement
from tests.support.samples import make_aut_lines, frame, make_lts, number_lines
from tests.support.sessions import track_shuffle_metrics, override_rows_per_task
from tests.test_learning import make_traces

ROWS_PER_TASK = 2_000
SPOKES = range(10, 130)
# Two hub states, each with an "a" edge to each of its spokes. Only the first hub's spokes have outgoing edges.
HUB_EDGES = [
    edge for n in SPOKES for edge in ((0, "a", n), (n, "b", 2), (1, "a", 1000 + n))
]


@contextmanager
def assert_balanced_joins(spark, monkeypatch, at_least, rows_per_task=ROWS_PER_TASK):
    """Assert that some join outputs ``at_least`` rows or more and no join partition exceeds ``3 * rows_per_task``."""
    partition_sizes = []
    original_join = joins.counted_join

    def join_and_record_sizes(*args):
        joined_df, count = original_join(*args)
        if count > rows_per_task:
            partition_sizes.append(
                [
                    size
                    for _, size in joined_df.groupBy(spark_partition_id())
                    .count()
                    .collect()
                ]
            )
        return joined_df, count

    for module in (joins, placement):
        monkeypatch.setattr(module, "counted_join", join_and_record_sizes)
    with override_rows_per_task(spark, rows_per_task):
        yield
    assert (
        max(map(sum, partition_sizes)) >= at_least
        and max(map(max, partition_sizes)) <= 3 * rows_per_task
    )


def make_lts_from_edges(spark, edges):
    return make_lts(
        spark, {state for src, _, dst in edges for state in (src, dst)}, edges
    )


def test_composition_balances_skewed_join(spark, monkeypatch):
    star_lines = make_aut_lines(901, [(0, "a", n) for n in range(1, 901)])
    models = read_aut(
        frame(spark, number_lines([star_lines, star_lines]), "aut_lines")
    ).models
    with assert_balanced_joins(spark, monkeypatch, 900**2, rows_per_task=100_000):
        product = compose(
            models, frame(spark, [(0, 1)], "left_file bigint, right_file bigint")
        )
    assert product.transitions.count() == product.states.count() - 1 == 900**2


def test_simulation_balances_skewed_join(spark, monkeypatch):
    with assert_balanced_joins(spark, monkeypatch, len(SPOKES) ** 2):
        result_df = simulates(
            make_lts_from_edges(spark, HUB_EDGES),
            frame(spark, [(0, 1), (1, 0)], "leader bigint, follower bigint"),
        )
    assert sorted(result_df.collect()) == [(0, 1, False), (1, 0, True)]


def test_trace_inclusion_between_hubs_shuffles_few_rows(spark):
    pairs_df = frame(spark, [(0, 1), (1, 0)], "left_start bigint, right_start bigint")
    with override_rows_per_task(spark, ROWS_PER_TASK), track_shuffle_metrics(
        spark
    ) as get_metrics:
        assert shortest_missing_traces(
            make_lts_from_edges(spark, HUB_EDGES), pairs_df
        ).collect() == [(0, 1, 2, "a\nb")]
        assert get_metrics().rows <= 3 * ROWS_PER_TASK


def test_trace_inclusion_of_one_hub_in_many_states_balances_skewed_join(
    spark, monkeypatch
):
    pairs_df = frame(
        spark, [(0, n) for n in SPOKES], "left_start bigint, right_start bigint"
    )
    with assert_balanced_joins(spark, monkeypatch, len(SPOKES) ** 2):
        missing_traces = shortest_missing_traces(
            make_lts_from_edges(spark, HUB_EDGES), pairs_df
        ).collect()
    assert sorted(missing_traces) == [(0, n, 1, "a") for n in SPOKES]


def test_failures_refinement_avoids_cross_join_of_branches(spark):
    branch_edges = [
        edge for n in range(2, 302) for edge in ((0, "a", n), (n, f"own {n}", 1))
    ]
    files = [
        make_aut_lines(302, branch_edges),
        make_aut_lines(302, [*branch_edges, (1, "more", 1)]),
    ]
    models = read_aut(frame(spark, number_lines(files), "aut_lines")).models
    with track_shuffle_metrics(spark) as get_metrics:
        result_df = failures_refinement(
            models,
            frame(spark, [(0, 1), (1, 0)], "left_file bigint, right_file bigint"),
        )
        assert sorted(result_df.collect()) == [
            (0, 1, False, "refusal", 2, "a\nown 10"),
            (1, 0, False, "trace", 3, "a\nown 10\nmore"),
        ]
        assert get_metrics().rows < 300**2


def test_replay_balances_skewed_join(spark, monkeypatch):
    traces = make_traces(spark, [["a", "b"], *(["a", f"other {n}"] for n in SPOKES)])
    with assert_balanced_joins(spark, monkeypatch, len(SPOKES) ** 2):
        outcome_counts = (
            replay(traces, make_lts_from_edges(spark, HUB_EDGES))
            .groupBy("n_matched", "n_end_states")
            .count()
            .collect()
        )
    assert sorted(outcome_counts) == [(1, len(SPOKES), len(SPOKES)), (2, 1, 1)]
