"""Tests that late iterations on a large system avoid loading the driver and reshuffling stored tables."""

from statefold.operators.fixpoint import WORKLIST, Refinement
from statefold.plans.checkpoints import materialize
from statefold.plans.placement import MergeOnReadTable
from tests.support import plain
from tests.support.samples import frame, make_lts, make_stable_block_edges
from tests.support.sessions import (
    track_shuffle_metrics,
    inspect_snapshots,
    force_multiple_task_waves,
    override_rows_per_task,
)
from tests.test_fixpoint import make_chain, get_edge_states


def test_worklist_rounds_do_not_broadcast_states_or_lookup_keys(spark):
    edges = make_stable_block_edges() + make_chain(0, "aab") + make_chain(10, "aac")
    plan_lines = []
    with force_multiple_task_waves(spark, len(edges)), Refinement(
        make_lts(spark, get_edge_states(edges), edges)
    ) as refinement:
        refinement.advance()
        with inspect_snapshots(lambda plan, _: plan_lines.extend(plan.splitlines())):
            while not refinement.stable:
                refinement.advance()
        blocks = dict(refinement.finish().collect())
    assert refinement.steps[WORKLIST] > 1 and blocks == plain.strong_classes(
        blocks, edges
    )
    assert not [
        line
        for line in plan_lines
        if "BroadcastHashJoin" in line and ("state#" in line or "_key_echo#" in line)
    ]


def test_lookup_with_more_partitions_does_not_shuffle_updated_table(spark):
    with override_rows_per_task(spark, 2000):
        table = MergeOnReadTable(
            spark.range(4000).selectExpr("id", "0L AS value"), ["id"]
        )
        table.update(
            materialize(
                frame(spark, [(-1, 7), (1, 5), (2, None)], "id bigint, value bigint")
            )
        )
        keys_df = spark.range(10).selectExpr("id % 5 - 2 AS id").distinct()
        with track_shuffle_metrics(spark) as get_shuffle_metrics:
            result = materialize(table.look_up(keys_df), 2 * table.partitions)
            assert get_shuffle_metrics().rows < 50
    assert (
        sorted(result.frame.collect()) == [(-1, 7), (0, 0), (1, 5), (2, None)]
        and table.frame.count() == 4001
    )
    table.discard()


def test_compacts_large_delta_without_shuffling_base_table(spark):
    with override_rows_per_task(spark, 2000):
        table = MergeOnReadTable(
            spark.range(4000).selectExpr("id", "0L AS value"), ["id"], complete=True
        )
        with track_shuffle_metrics(spark) as get_shuffle_metrics:
            table.update(materialize(spark.range(600).selectExpr("id", "id AS value")))
            result = materialize(table.look_up(spark.range(598, 602)), table.partitions)
            assert get_shuffle_metrics().rows == 604
    assert sorted(result.frame.collect()) == [
        (598, 598),
        (599, 599),
        (600, 0),
        (601, 0),
    ]
    assert dict(table.frame.collect()) == {n: n if n < 600 else 0 for n in range(4000)}
    table.discard()
