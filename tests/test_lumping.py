"""Tests that lumping a large system compares transition probabilities only around states that changed block."""

from statefold.operators.bisimulation import markov_lumping
from tests.support import plain
from tests.support.samples import make_lts, make_stable_block_edges
from tests.support.sessions import track_full_rounds, force_multiple_task_waves
from tests.test_fixpoint import make_chain, get_edge_states


def test_late_rounds_distinguish_probabilities_without_full_edge_scan(spark):
    targets_by_src = {50: (0, 10), 51: (0, 10, 20, 30), 52: (0, 10, 20), 53: (0, 0, 10)}
    edges = (
        make_stable_block_edges()
        + make_chain(0, "ab")
        + make_chain(10, "ac")
        + make_chain(20, "ab")
        + make_chain(30, "ac")
    )
    edges += [
        (src, "go", dst) for src, targets in targets_by_src.items() for dst in targets
    ]
    with force_multiple_task_waves(
        spark, len(edges)
    ), track_full_rounds() as full_rounds:
        blocks = dict(
            markov_lumping(make_lts(spark, get_edge_states(edges), edges)).collect()
        )
    assert blocks == plain.lumping_classes(blocks, set(edges)) and len(full_rounds) == 1
    assert [blocks[state] for state in targets_by_src] == [50, 50, 52, 50]
