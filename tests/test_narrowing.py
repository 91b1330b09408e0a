"""Tests that narrow rounds, which process only the edges into split blocks, produce the same blocks as full rounds."""

from statefold.operators.fixpoint import DOUBLING, NARROW, WORKLIST
from tests.support import plain
from tests.support.samples import make_lts, make_stable_block_edges
from tests.support.sessions import force_multiple_task_waves, override_rows_per_task
from tests.test_fixpoint import make_chain, run_refinement, get_edge_states

# The first round reassigns many states; the next three split only the blocks of the two chains.
EDGES = (
    make_stable_block_edges(100, 100)
    + [(n, "idle", n) for n in range(100, 150)]
    + make_chain(0, "aaab")
    + make_chain(10, "aaac")
)
STATES = get_edge_states(EDGES)


def test_narrow_rounds_continue_after_doubling(spark):
    edges = (
        make_chain(0, "a" * 14)
        + make_chain(20, "a" * 15)
        + [(40, "b", 0), (41, "b", 20), (42, "b", 21), (43, "b", 12)]
    )
    with override_rows_per_task(spark, 100):
        blocks, refinement = run_refinement(
            make_lts(spark, range(100), edges), patience=3
        )
    assert blocks == plain.strong_classes(blocks, edges) and refinement.steps[DOUBLING]
    assert 1 < refinement.steps[NARROW] < 6


def test_narrow_rounds_compare_transition_probabilities(spark):
    targets_by_src = {50: (0, 10), 51: (0, 10, 20, 30), 52: (0, 10, 20), 53: (0, 0, 10)}
    edges = (
        make_chain(0, "ab")
        + make_chain(10, "ac")
        + make_chain(20, "ab")
        + make_chain(30, "ac")
    )
    edges += [
        (src, "go", dst) for src, targets in targets_by_src.items() for dst in targets
    ]
    with override_rows_per_task(spark, 100):
        blocks, refinement = run_refinement(
            make_lts(spark, range(100), edges), by_share=True
        )
    assert (
        blocks == plain.lumping_classes(blocks, set(edges))
        and refinement.steps[NARROW] == 2
    )


def test_switches_to_worklist_when_large_block_splits_repeatedly(spark):
    edges = (
        make_chain(0, "a" * 7)
        + [(n, "a", n) for n in range(100, 300)]
        + [(n + 200, "b", n) for n in range(100, 300)]
    )
    with force_multiple_task_waves(spark, len(edges)):
        blocks, refinement = run_refinement(
            make_lts(spark, get_edge_states(edges), edges)
        )
    assert blocks == plain.strong_classes(blocks, edges)
    assert refinement.steps[NARROW] == 3 and refinement.steps[WORKLIST] == 3
