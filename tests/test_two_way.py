"""Tests for skew in two-way bisimulation, where a state with high in-degree has a backward move per incoming edge."""

from statefold.operators.bisimulation import two_way_bisimulation
from statefold.operators.refinement import (
    run_full_rounds,
    initial_signatures,
    build_move_routes,
)
from tests.support.samples import make_lts
from tests.support.sessions import track_shuffle_metrics, override_rows_per_task


def test_high_degree_state_does_not_cause_second_shuffle_of_all_moves(spark):
    edges = [
        (state, f"x{n}", (state + n) % 200) for state in range(200) for n in range(20)
    ]
    edges += [(0, f"y{n}", state) for state in range(200) for n in range(3)]
    lts = make_lts(spark, range(200), edges)
    with build_move_routes(lts) as routes:
        expected = sorted(
            run_full_rounds(routes, initial_signatures(lts), 1).signatures.collect()
        )
    with override_rows_per_task(spark, 800), build_move_routes(lts) as routes:
        first_round_df = run_full_rounds(routes, initial_signatures(lts), 1).signatures
        with track_shuffle_metrics(spark) as get_shuffle_metrics:
            run_full_rounds(routes, first_round_df, 1)
            assert get_shuffle_metrics().rows < len(edges) + 3 * 200
    assert sorted(first_round_df.collect()) == expected


def test_split_hot_target_matches_equivalent_unsplit_state(spark):
    edges = [(state, "a", 0) for state in range(3, 400)] + [(2, "a", 1)]
    with override_rows_per_task(spark, 600):
        blocks = dict(
            two_way_bisimulation(make_lts(spark, range(400), edges)).collect()
        )
    assert blocks == dict.fromkeys(range(400), 2) | {0: 0, 1: 0}
