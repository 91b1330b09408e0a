"""Tests that models too large for one task share a single refinement with all other models."""

from statefold import read_aut
from statefold.operators import bisimulation
from statefold.operators.comparison import equivalent_model_groups
from statefold.operators.fixpoint import Refinement
from tests.support.samples import make_aut_lines, frame, number_lines
from tests.support.sessions import override_rows_per_task


def test_groups_large_and_small_models_in_one_distributed_refinement(
    spark, monkeypatch
):
    def record_refinement(*args, **kwargs):
        refinements.append(Refinement(*args, **kwargs))
        return refinements[-1]

    def make_cycle(labels):
        return make_aut_lines(
            len(labels),
            [(n, label, (n + 1) % len(labels)) for n, label in enumerate(labels)],
        )

    refinements = []
    files = [
        make_cycle("ab" * 40),
        make_cycle("ab"),
        make_cycle("ba" * 40),
        make_cycle("ba" * 50),
        make_cycle("a"),
    ]
    monkeypatch.setattr(bisimulation, "Refinement", record_refinement)
    with override_rows_per_task(spark, 100):
        groups = equivalent_model_groups(
            read_aut(frame(spark, number_lines(files), "aut_lines")).models
        ).collect()
    assert (
        sorted(groups) == [(0, 0, 2), (1, 0, 2), (2, 2, 2), (3, 2, 2), (4, 4, 1)]
        and len(refinements) == 1
    )
