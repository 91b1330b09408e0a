"""Tests that an iteration with few changed values stores its messages in few partitions."""

from statefold.operators.reachability import distances_from, forward_routes
from tests.support import plain
from tests.support.samples import make_lts
from tests.support.sessions import inspect_snapshots, force_multiple_task_waves
from tests.test_fixpoint import make_chain, get_edge_states


def test_sparse_step_uses_fewer_partitions_than_routing_table(spark):
    def record_message_partitions(_, snapshot):
        if "sender" in snapshot.frame.columns:
            partition_counts.append(snapshot.frame.rdd.getNumPartitions())

    edges = make_chain(0, "a" * 6) + [
        (0, f"x{n}", state) for state in range(100, 200) for n in range(10)
    ]
    lts = make_lts(spark, get_edge_states(edges), edges)
    partition_counts = []
    with force_multiple_task_waves(spark, len(edges)), forward_routes(
        lts.states, lts.rows
    ) as routes:
        with inspect_snapshots(record_message_partitions):
            distances = dict(distances_from(routes, lts.initial_states).collect())
    assert (
        distances == plain.forward_distances([0], edges)
        and max(partition_counts) < routes.partitions
    )
