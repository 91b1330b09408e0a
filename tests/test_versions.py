"""Tests that two versions of a system are compared without first joining their edges to the states."""

from dataclasses import replace

from statefold.operators.changes import compare_versions
from tests.support.samples import make_lts
from tests.support.sessions import inspect_snapshots


def test_dangling_edges_need_no_semi_join_and_do_not_leak_across_versions(spark):
    dangling_edges = [
        (2, "a", -1),
        (-4, "a", 0),
        (-3, "b", -1),
        (3, "b", 9),
        (9, "a", 0),
    ]
    plans = []
    old_lts, new_lts = (
        replace(
            make_lts(spark, range(4), [(0, "a", 2), (1, label, 3), *dangling_edges]),
            may_dangle=True,
        )
        for label in "ab"
    )
    with inspect_snapshots(lambda plan, _: plans.append(plan)):
        result = compare_versions(old_lts, new_lts).collect()
    assert sorted(result) == [
        (0, 0, 0, False),
        (1, 0, 1, True),
        (2, 2, 2, False),
        (3, 2, 2, False),
    ]
    assert not [plan for plan in plans if "LeftSemi" in plan]
