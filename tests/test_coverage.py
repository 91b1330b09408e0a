"""Tests that a covering suite computes the common prefix of its test cases only once."""

from statefold.operators.coverage import build_covering_suite
from tests.support.samples import make_lts
from tests.support.sessions import inspect_snapshots
from tests.test_fixpoint import make_chain, get_edge_states


def test_path_to_state_is_built_once_for_all_outgoing_edges(spark):
    edges = (
        make_chain(0, "a" * 6)
        + [(6, "b", leaf) for leaf in range(100, 300)]
        + [(0, "b", 0)]
    )
    row_counts = []
    with inspect_snapshots(lambda _, snapshot: row_counts.append(snapshot.rows)):
        suite = build_covering_suite(make_lts(spark, get_edge_states(edges), edges))
    path_prefix = "0,0,1,0,2,0,3,0,4,0,5,0,6,1,"
    expected = {
        (src, label, dst): (src + 1, f"{path_prefix}{max(dst, 100)}")
        for src, label, dst in edges
    }
    assert {row[:3]: row[3:] for row in suite.coverage.collect()} == expected | {
        (0, "b", 0): (1, "0,1,0")
    }
    assert suite.steps.count() == 7 * 200 + 1 and max(row_counts) < 3 * len(edges)
