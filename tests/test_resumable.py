"""Tests that refining a large system checkpoints and resumes worklist rounds like any other round."""

from statefold.jobs.resumable import refine_with_checkpoints
from tests.support import plain
from tests.support.samples import make_lts, make_stable_block_edges
from tests.support.sessions import track_full_rounds, force_multiple_task_waves
from tests.test_fixpoint import make_chain, get_edge_states


def test_each_run_scans_all_edges_only_in_first_round(spark, tmp_path):
    edges = make_stable_block_edges() + make_chain(0, "aaaa")
    states = get_edge_states(edges)
    with force_multiple_task_waves(
        spark, len(edges)
    ), track_full_rounds() as full_rounds:
        stopped = refine_with_checkpoints(
            make_lts(spark, states, edges), str(tmp_path), stop_after=2
        )
        resumed = refine_with_checkpoints(
            make_lts(spark, states, edges), str(tmp_path), save_every=2
        )
    expected_blocks = plain.strong_classes(states, edges)
    assert (
        dict(stopped.partition.collect()) == expected_blocks | {1: 0, 2: 0}
        and not stopped.finished
    )
    assert (
        dict(resumed.partition.collect()) == expected_blocks and len(full_rounds) == 2
    )
    assert (resumed.resumed_from, resumed.last_round, resumed.finished) == (2, 5, True)
