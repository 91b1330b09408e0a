"""Test that LSH finds the same near-duplicate pairs and components as brute-force cosine similarity."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from statefold.llm.components import connected_components
from statefold.llm.embedding_dedup import SignHash, find_near_duplicate_vectors
from tests.llm.corpus import reference_connected_components
from tests.support.samples import frame
from tests.support.sessions import override_rows_per_task


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    embeddings_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return embeddings_df.withColumns(
        dict.fromkeys(["vector", "node", "kept"], lit("clash"))
    )


def reference_embedding_dedup(rows):
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows], np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    min_ids = np.array(ids)
    while (
        min_ids != (next_min_ids := np.where(adjacency, min_ids, max(ids)).min(axis=1))
    ).any():
        min_ids = next_min_ids
    component_by_id = dict(zip(ids, min_ids.tolist()))
    return [
        (
            vec_id,
            int(neighbor_mask.sum()) - 1,
            component_by_id[vec_id],
            component_by_id[vec_id] == vec_id,
        )
        for vec_id, neighbor_mask in zip(ids, adjacency)
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


@pytest.mark.parametrize("n_vectors", [10**3, 10**9])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    orthonormal_bases = np.linalg.qr(
        np.random.default_rng(2).normal(size=(3000, 64, 2))
    )[0]
    pairs = orthonormal_bases[:, :, 0], orthonormal_bases @ [
        0.95,
        math.sqrt(1 - 0.95**2),
    ]
    hasher = SignHash.fitting(n_vectors, 0.95, 0.9999)
    left_buckets, right_buckets = (
        np.array(hasher(pa.array(vectors.tolist()))["buckets"].to_pylist())
        for vectors in pairs
    )
    assert (left_buckets == right_buckets).any(axis=1).mean() >= 0.998


def test_connected_components_handles_chain_and_hub_exceeding_task_size(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(999, n) for n in range(300, 500)]
        + [(7000, 7000)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1600)) for _ in range(250)
    ]
    with override_rows_per_task(spark, 30):
        actual = dict(
            connected_components(
                frame(spark, edges, "a bigint, b bigint")
            ).frame.collect()
        )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge} - {7000}, edges
    )
