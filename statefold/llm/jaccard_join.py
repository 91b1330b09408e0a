"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

1. Identical texts are deduplicated into one node, and each node gets join keys from its parity sketch.
2. Each node drops as many of its most frequent keys as the pigeonhole principle allows, which suppresses matches on
   boilerplate. Nodes that still share a key, directly or transitively, form a candidate cluster.
3. Each cluster's texts are shuffled once for verification. A large cluster is split into slices, each with a copy of
   its most central text (the centre). Only "loose" texts, those not connected to the centre, then need to be
   compared across slices.
4. If the loose texts fill more than a few slices, the cluster is the result of a shared template. It is first split
   into smaller clusters by prefix filtering on the shingles that its texts do not all share.

The connected components are exact, but pairs are never materialised: each task emits one spanning edge per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from statefold.llm.arrays import bounds_from_lengths, chunk_slices
from statefold.llm.components import connected_components
from statefold.llm.documents import (
    fingerprint,
    alias_columns,
    partitions_for_input,
    clean_text,
)
from statefold.llm.parity_sketch import BAND_MASK, Similarity
from statefold.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_groups,
    map_groups,
    with_computed_columns,
)
from statefold.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from statefold.llm.words import RaggedArray
from statefold.plans.checkpoints import Snapshot, store, temporary_snapshots, union_all
from statefold.plans.joins import skew_join

_HASH_COLUMNS = ["hash_a", "hash_b"]
# Minimum weight of a text, in shingles. This also bounds the number of texts per slice.
_MIN_WEIGHT = 1000
# Kept small because cross-slice comparison replicates a cluster once per loose slice.
_MOST_LOOSE_SLICES = 2


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    slice_weight: int = 500_000,
) -> DataFrame:
    """Return only ``doc_id, n_shingles, component_id, kept`` and the text's ``hash_a, hash_b`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in the connected
    component, and the document with that id is marked ``kept``. Texts without words, including null texts, never
    match. A null id is used as the component id only if the component has no other id. If different texts share
    that id, one of them is kept.

    Args:
        percent: Minimum Jaccard similarity for a match, as a percentage.
        slice_weight: Approximate number of shingles per cluster slice. Does not affect the result.
    """
    similarity = Similarity(shingle_words, percent)

    def compute_join_keys(texts: pa.Array) -> Columns:
        shingle_sets = similarity.shingle_sets(texts)
        keys = [similarity.join_keys(tokens) for tokens in shingle_sets]
        return {
            "n_shingles": [len(tokens) for tokens in shingle_sets],
            "spare": [similarity.spare_keys(len(tokens)) for tokens in shingle_sets],
            "keys": RaggedArray(
                np.concatenate(keys),
                bounds_from_lengths([len(text_keys) for text_keys in keys]),
            ).to_arrow(),
        }

    texts = docs.select(
        col("doc_id").cast("long"),
        *alias_columns(fingerprint(clean_text())),
        clean_text().alias("text"),
    )
    first_value_aggs = [
        first(name).alias(name) for name in ("n_shingles", "spare", "keys")
    ]
    nodes = store(
        with_computed_columns(
            texts,
            col("text"),
            compute_join_keys,
            "n_shingles long, spare int, keys array<long>",
        )
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("doc_id").alias("first_id"), *first_value_aggs)
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = _find_candidates(nodes.frame, texts)
    edge_snapshots = _verify_clusters(candidates.frame, similarity, slice_weight)
    components = connected_components(
        union_all([edges.frame for edges in edge_snapshots])
    )

    labelled = nodes.frame.join(components.frame, "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    representative_agg = expr(
        "min(struct(first_id IS NULL, first_id, hash_a, node)) AS winner"
    )
    representatives = labelled.groupBy("component").agg(representative_agg)
    text_components = store(
        skew_join(labelled, representatives, ["component"]).selectExpr(
            *_HASH_COLUMNS,
            "n_shingles",
            "winner.first_id AS smallest_id",
            "winner.node = node AS wins",
        )
    )
    for snapshot in (nodes, candidates, *edge_snapshots, components):
        snapshot.discard()
    return skew_join(
        texts.drop("text"), text_components.frame, _HASH_COLUMNS
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, smallest_id) AS component_id",
        "n_shingles = 0 OR wins AND doc_id <=> smallest_id AS kept",
        *_HASH_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all their columns, deduplicated on id and text."""
    join_keys = ["id", *_HASH_COLUMNS]
    non_null_id = coalesce(col("doc_id").cast("string"), lit("")).alias("id")
    kept_keys = (
        near_duplicate_groups(docs, shingle_words, percent)
        .where("kept")
        .select(non_null_id, *_HASH_COLUMNS)
    )
    keyed_rows = docs.select(
        non_null_id, *alias_columns(fingerprint(clean_text())), struct("*").alias("row")
    )
    return (
        keyed_rows.dropDuplicates(join_keys)
        .join(kept_keys.distinct(), join_keys)
        .select("row.*")
    )


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> Snapshot:
    """Return ``node, cluster, weight, centrality, text`` for the nodes that may have a near-duplicate."""
    node_keys = nodes.select("node", "spare", explode("keys").alias("key"))
    shared_keys = node_keys.groupBy("key").count().where("count > 1")
    frequency_window = Window.partitionBy(
        "node", col("key").bitwiseAND(BAND_MASK)
    ).orderBy(desc("count"), "key")
    required_keys = store(
        skew_join(node_keys, shared_keys, ["key"])
        .withColumn("rank", row_number().over(frequency_window))
        .where("rank > spare")
        .select("node", "key", "count")
    )
    with temporary_snapshots() as scope:
        weights = nodes.select(
            "node",
            *_HASH_COLUMNS,
            greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight"),
        )
        candidates = _cluster_by_shared_keys(required_keys.frame).join(weights, "node")
        with_texts = (
            skew_join(texts.drop("doc_id"), candidates, _HASH_COLUMNS)
            .drop(*_HASH_COLUMNS)
            .dropDuplicates(["node"])
        )
        snapshot = scope.keep(store(with_texts))
    required_keys.discard()
    return snapshot


def _cluster_by_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Cluster the nodes that share a key, mapping ``node, key, count`` rows to ``node, cluster, centrality``."""
    hubs = node_keys.groupBy("key").agg(F.min("node").alias("hub"))
    clusters = connected_components(
        skew_join(node_keys, hubs, ["key"]).select("node", "hub")
    ).frame
    return clusters.toDF("node", "cluster").join(
        node_keys.groupBy("node").agg(F.sum("count").alias("centrality")), "node"
    )


def _apply_prefix_filter(candidates: DataFrame, similarity: Similarity) -> Snapshot:
    """Prune ``candidates`` by prefix filtering and regroup the remaining nodes into smaller clusters.

    With shingles ordered from rarest to most frequent, two texts share nothing before their rarest common shingle, so
    their overlap is at most the length of either suffix from that position (``rest``). A shingle is required as a
    join key only if that suffix is long enough to match the smallest text containing the shingle. Template shingles
    sort last, so a text with enough unique content requires none of them.
    """

    def compute_shingles(texts: pa.Array) -> Columns:
        sets = similarity.shingle_sets(texts)
        return {
            "tokens": RaggedArray(
                np.concatenate(sets).view(np.int64),
                bounds_from_lengths([len(tokens) for tokens in sets]),
            ).to_arrow()
        }

    def can_reach_threshold(other_size: Column) -> Column:
        return (
            col("rest") * (100 + similarity.percent)
            >= (col("size") + other_size) * similarity.percent
        )

    with temporary_snapshots() as scope:
        shingle_sets = with_computed_columns(
            candidates.select("node", "cluster", "text"),
            col("text"),
            compute_shingles,
            "tokens array<long>",
        )
        node_keys = shingle_sets.selectExpr(
            "node",
            "cluster",
            "bigint(size(tokens)) AS size",
            "explode(tokens) AS token",
        )
        node_keys = node_keys.select(
            "node", "size", xxhash64("cluster", "token").alias("key")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "key")
        prefix_keys = store(
            skew_join(
                node_keys, node_keys.groupBy("key").count().where("count > 1"), ["key"]
            )
            .withColumn("rest", row_number().over(frequency_window).cast("long"))
            .where(can_reach_threshold(expr(f"size * {similarity.percent} DIV 100")))
        ).frame
        min_sizes = prefix_keys.groupBy("key").agg(F.min("size").alias("smallest"))
        required_keys = store(
            skew_join(prefix_keys, min_sizes, ["key"]).where(
                can_reach_threshold(col("smallest"))
            )
        ).frame
        return scope.keep(
            store(
                candidates.select("node", "weight", "text").join(
                    _cluster_by_shared_keys(required_keys), "node"
                )
            )
        )


def _verify_clusters(
    candidates: DataFrame,
    similarity: Similarity,
    slice_weight: int,
    may_split: bool = True,
) -> list[Snapshot]:
    """Return snapshots of ``node, root`` edges with the same connectivity as the matching pairs in each cluster."""

    def count_slices(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, least("weight", lit(slice_weight))).otherwise(0))
            / slice_weight
        )

    def compare_tiles(tiles: DataFrame) -> Snapshot:
        rows = tiles.select(
            "cluster",
            *TILE_COLUMNS,
            "slice",
            "node",
            "text",
            expr("node = centre AS is_centre"),
        )
        group_keys = ["cluster", *TILE_COLUMNS]
        num_partitions = partitions_for_input(candidates)
        edges = map_groups(
            rows,
            group_keys,
            lambda table: _connect_within_tiles(table, similarity),
            "node long, root long",
            num_partitions,
        )
        return store(edges)

    cluster_aggs = max_by("node", "centrality").alias("centre"), count_slices(
        lit(True)
    ).alias("n")
    clusters = store(
        candidates.groupBy("cluster").agg(*cluster_aggs), most_slices=F.max("n")
    )
    with_cluster_stats = skew_join(candidates, clusters.frame, ["cluster"])
    slice_id = expr(
        "explode(if(node = centre, sequence(0L, n - 1), array(pmod(xxhash64(node), n))))"
    )
    edge_snapshots = [
        compare_tiles(
            with_cluster_stats.withColumn("slice", slice_id).withColumns(
                dict.fromkeys(TILE_COLUMNS, col("slice"))
            )
        )
    ]
    if (clusters.metrics["most_slices"] or 0) > 1:
        is_loose = col("node") != col("centre")
        is_loose &= ~col("root").eqNullSafe(col("centre"))
        large_clusters = with_cluster_stats.where("n > 1").join(
            edge_snapshots[0].frame.distinct(), "node", "left"
        )
        slice_counts = large_clusters.groupBy("cluster").agg(
            count_slices(is_loose).alias("n_loose"),
            count_slices(~is_loose).alias("n_tied"),
        )
        slice_counts = store(slice_counts, most_loose=F.max("n_loose"))
        large_clusters = skew_join(large_clusters, slice_counts.frame, ["cluster"])
        n_loose = col("n_loose")
        n_tied = col("n_tied")
        node_hash = xxhash64("node")
        if may_split and slice_counts.metrics["most_loose"] > _MOST_LOOSE_SLICES:
            template_clusters = skew_join(
                candidates,
                slice_counts.frame.where(n_loose > _MOST_LOOSE_SLICES),
                ["cluster"],
                "left_semi",
            )
            subclusters = _apply_prefix_filter(template_clusters, similarity)
            edge_snapshots += _verify_clusters(
                subclusters.frame, similarity, slice_weight, may_split=False
            )
            subclusters.discard()
            large_clusters = large_clusters.where(n_loose <= _MOST_LOOSE_SLICES)
        # Loose slices are numbered first and compared with every slice. Slices already connected to the centre
        # ("tied") need not be compared with each other.
        slice_id = when(is_loose, pmod(node_hash, n_loose)).otherwise(
            n_loose + pmod(node_hash, n_tied)
        )
        edge_snapshots.append(
            compare_tiles(
                replicate_to_tiles(
                    large_clusters,
                    slice_id,
                    when(is_loose, n_loose + n_tied).otherwise(n_loose),
                )
            )
        )
        slice_counts.discard()
    clusters.discard()
    return edge_snapshots


def _connect_within_tiles(table: pa.Table, similarity: Similarity) -> Columns:
    """Return an edge from each text to the first text of its component in the tile. The centre sorts first in its slice."""
    columns = {
        name: table[name].to_numpy()
        for name in ("node", "slice", "is_centre", *TILE_COLUMNS)
    }
    texts = table["text"].chunk(0)
    roots = np.arange(len(table))
    shingle_sets = [
        tokens
        for chunk in chunk_slices(texts, CHUNK_BYTES)
        for tokens in similarity.shingle_sets(texts[chunk])
    ]
    for tile in iter_groups(table, ["cluster", *TILE_COLUMNS]):
        order = tile.start + np.lexsort(
            [~columns["is_centre"][tile], columns["slice"][tile]]
        )
        left_slice, right_slice = (columns[name][tile.start] for name in TILE_COLUMNS)
        n_left = (
            None
            if left_slice == right_slice
            else np.count_nonzero(columns["slice"][tile] == left_slice)
        )
        roots[order] = order[
            similarity.connect([shingle_sets[row] for row in order], n_left)
        ]
    non_root_rows = np.flatnonzero(roots != np.arange(len(table)))
    return {
        "node": columns["node"][non_root_rows],
        "root": columns["node"][roots[non_root_rows]],
    }
