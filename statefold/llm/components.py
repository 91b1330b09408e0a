"""Connected components of an undirected graph, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from statefold.llm.tasks import Columns, map_partitions
from statefold.plans.checkpoints import Snapshot, store
from statefold.plans.joins import skew_join
from statefold.plans.sizing import get_rows_per_task


def connected_components(edges_df: DataFrame) -> Snapshot:
    """Return ``node, component`` for each node connected to another in the two-column edge list ``edges_df``.

    A component's id is its smallest node. Each round merges every node into the member of its neighbourhood with the
    lowest random priority. This shrinks even a path graph by a constant factor, and high-degree nodes only appear in a
    pre-aggregated minimum or a skew join. Once the remaining edges fit in a single task, that task finishes locally.
    """
    edges = store(_normalize_edges(edges_df.toDF("a", "b")))
    snapshots = []
    while edges.rows > get_rows_per_task(edges_df.sparkSession):
        priority = f"xxhash64({len(snapshots)}, {{}})".format
        candidates = edges.frame.selectExpr(
            "explode(array(a, b)) AS node",
            f"if({priority('a')} < {priority('b')}, a, b) AS best",
        )
        leaders = store(
            candidates.groupBy("node").agg(
                expr(f"min_by(best, {priority('best')}) AS leader")
            )
        )
        contracted = edges.frame
        for _ in range(2):
            joined = skew_join(contracted, leaders.frame.toDF("a", "leader"), ["a"])
            contracted = joined.selectExpr("b AS a", "leader AS b")
        previous_edges = edges
        edges = store(_normalize_edges(contracted))
        previous_edges.discard()
        snapshots.append(leaders)

    labels = map_partitions(
        edges.frame.coalesce(1), _finish, "node long, component long"
    )
    for leaders in reversed(snapshots):
        labels = skew_join(
            leaders.frame, labels.toDF("leader", "root"), ["leader"], "left"
        )
        labels = labels.selectExpr("node", "coalesce(root, leader) AS root")
    result = store(labels)
    if snapshots:
        component_ids = result.frame.groupBy("root").agg(
            F.min("node").alias("component")
        )
        snapshots.append(result)
        result = store(
            skew_join(result.frame, component_ids, ["root"]).select("node", "component")
        )
    for snapshot in (edges, *snapshots):
        snapshot.discard()
    return result


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest reachable node for each node in ``range(n_nodes)``, given edge endpoints ``a`` and ``b``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := (a := roots[a]) != (b := roots[b])).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_arrays := [np.column_stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        yield {
            "node": nodes,
            "component": nodes[
                min_reachable_nodes(endpoints[::2], endpoints[1::2], len(nodes))
            ],
        }
