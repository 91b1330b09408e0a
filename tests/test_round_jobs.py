"""Tests that late rounds on a large system write few snapshots, since each snapshot task adds driver overhead."""

from statefold.operators.bisimulation import certified_bisimulation
from tests.support import plain
from tests.support.samples import frame, make_lts
from tests.support.sessions import inspect_snapshots, force_multiple_task_waves
from tests.test_narrowing import EDGES, STATES


def test_certified_bisimulation_writes_few_snapshots(spark):
    plans = []
    with force_multiple_task_waves(spark, len(EDGES)), inspect_snapshots(
        lambda plan, _: plans.append(plan)
    ):
        blocks = dict(certified_bisimulation(make_lts(spark, STATES, EDGES)).collect())
    assert blocks == plain.strong_classes(STATES, EDGES) and len(plans) < 30


def test_small_rounds_find_split_blocks_without_broadcast_join(spark):
    plan_lines = []
    with force_multiple_task_waves(spark, len(EDGES)), inspect_snapshots(
        lambda plan, _: plan_lines.extend(plan.splitlines())
    ):
        blocks = dict(certified_bisimulation(make_lts(spark, STATES, EDGES)).collect())
    broadcast_joins = [
        line
        for line in plan_lines
        if "BroadcastHashJoin [block#" in line and "LeftSemi" in line
    ]
    # The only remaining broadcast join follows the last full round.
    assert blocks == plain.strong_classes(STATES, EDGES) and len(broadcast_joins) == 1
