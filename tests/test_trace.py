"""Tests that the refinement trace of a large system is computed incrementally from states that change block."""

from statefold.operators.bisimulation import refinement_trace
from tests.support.samples import make_lts, make_stable_block_edges
from tests.support.sessions import track_full_rounds, force_multiple_task_waves
from tests.test_fixpoint import make_chain, get_edge_states


def test_trace_updates_largest_block_size_without_rescanning_block(spark):
    edges = (
        make_stable_block_edges(n_states=100)
        + make_chain(0, "aaa")
        + [(n, "a", n) for n in range(100, 300)]
    )
    with force_multiple_task_waves(
        spark, len(edges)
    ), track_full_rounds() as full_rounds:
        trace = refinement_trace(
            make_lts(spark, get_edge_states(edges), edges)
        ).collect()
    assert sorted(trace) == [
        (0, 1, 304),
        (1, 3, 203),
        (2, 4, 202),
        (3, 5, 201),
        (4, 6, 200),
        (5, 6, 200),
    ]
    # The first round reassigns a third of the states, so the second round also scans every edge.
    assert len(full_rounds) == 2
