"""Tests for bisimilarity queries that are only resolved in the late refinement rounds of a large system."""

from statefold.operators import questions
from tests.support.samples import frame, make_lts, make_stable_block_edges
from tests.support.sessions import force_multiple_task_waves
from tests.test_fixpoint import make_chain, get_edge_states


def test_compares_pairs_at_increasing_intervals_and_after_last_round(
    spark, monkeypatch
):
    def spy_with_equal(*args):
        calls.append(args)
        return original_with_equal(*args)

    calls = []
    original_with_equal = questions._with_equal
    monkeypatch.setattr(questions, "_with_equal", spy_with_equal)
    edges = (
        make_stable_block_edges() + make_chain(0, "aaaaab") + make_chain(10, "aaaaac")
    )
    pairs_df = frame(spark, [(0, 10), (1000, 1001)], "a bigint, b bigint")
    with force_multiple_task_waves(spark, len(edges)):
        result_df = questions.are_bisimilar(
            make_lts(spark, get_edge_states(edges), edges), pairs_df, max_radius=0
        )
    assert (
        sorted(result_df.collect()) == [(0, 10, False), (1000, 1001, True)]
        and len(calls) == 5
    )
