"""Tests that pointer doubling in a large system processes only the chain states."""

from statefold.operators import chains
from statefold.operators.refinement import initial_signatures
from tests.support import plain
from tests.support.samples import make_lts
from tests.support.sessions import inspect_snapshots, override_rows_per_task
from tests.test_fixpoint import make_chain


def test_non_chain_states_are_not_rewritten_every_step(spark):
    edges = make_chain(0, "a" * 8) + make_chain(10, "a" * 6)
    lts = make_lts(spark, range(1000), edges)
    row_counts = []
    with override_rows_per_task(spark, 500), inspect_snapshots(
        lambda _, snapshot: row_counts.append(snapshot.rows)
    ):
        refined, n_steps = chains.refine_by_pointer_doubling(
            lts.rows, initial_signatures(lts), (), 1000 + len(edges)
        )
    blocks = plain.map_to_min_key(
        dict(refined.frame.select("state", "signature").collect())
    )
    assert blocks == plain.strong_classes(range(1000), edges)
    assert row_counts.count(1000) == 2 < n_steps
