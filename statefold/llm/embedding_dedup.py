"""Near-duplicate vector detection using random-hyperplane LSH, exact cosine similarity and connected components.

Each hash table buckets a vector by the signs of its projections onto random hyperplanes. Vectors that share a bucket
are compared exactly with one matrix product. A link (a near-duplicate pair) is counted only in the first table that
finds it, so tasks emit a link count and one spanning edge per vector instead of the pairs themselves.

Large groups of near-duplicates skip pairwise comparison. Vectors within half the threshold angle of the same pivot form
a *clique*: its internal links follow from its size, so members are compared only with non-members in their buckets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from statefold.llm.components import connected_components, min_reachable_nodes
from statefold.llm.documents import fingerprint, alias_columns
from statefold.llm.tasks import (
    Columns,
    iter_groups,
    map_groups,
    map_partitions,
    with_computed_columns,
)
from statefold.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from statefold.plans.checkpoints import Snapshot, store, union_all
from statefold.plans.joins import skew_join

_HASH_COLUMNS = ["hash_a", "hash_b"]
_BUCKET_COLUMNS = ["table", "bucket"]
_VECTORS_PER_BUCKET = 64
_LEAST_BITS, _MOST_BITS = 8, 40
_VALUES_PER_TASK = 32_000_000
# Each hash table shuffles a full copy of the vectors, so limit how many are processed at once.
_TABLES_PER_PASS = 3
# Every vector is compared with every pivot. Groups beyond this cap are compared in tiles, like any oversized bucket.
_MAX_PIVOTS = 256


@dataclass(frozen=True)
class SignHash:
    """Random-hyperplane LSH with ``tables`` independent hash tables of ``bits`` hyperplanes each."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def fitting(cls, n_vectors: int, min_cosine: float, recall: float) -> SignHash:
        """Choose enough bits to keep buckets small and enough tables to reach ``recall`` at the threshold."""
        bits = min(
            _MOST_BITS,
            max(_LEAST_BITS, (n_vectors // _VECTORS_PER_BUCKET).bit_length()),
        )
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), bits)

    def __call__(self, vectors: pa.Array) -> Columns:
        """Return each vector's bucket in every table. Vectors of different lengths never share a bucket."""
        lengths = pc.list_value_length(vectors).to_numpy()
        buckets = np.empty((len(vectors), self.tables), np.int64)
        for length in np.unique(lengths).tolist():
            codes = self.codes(_rescale_rows(vectors.filter(lengths == length)))
            buckets[lengths == length] = codes | length << _MOST_BITS
        return {
            "buckets": pa.FixedSizeListArray.from_arrays(buckets.ravel(), self.tables)
        }

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """Pack the projection sign bits into one integer per row and table."""
        sign_bits = (
            rows
            @ _random_hyperplanes(self.seed, rows.shape[1], self.tables * self.bits)
            >= 0
        )
        return sign_bits.reshape(-1, self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    slice_rows: int = 1000,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row. Other columns are dropped.

    Two vectors are linked if their cosine similarity is at least ``min_cosine``. ``component_id`` is the smallest id
    in the connected component, and the row with that id is ``kept``. Null, empty and zero vectors, and those with a
    null or non-finite element, have no links. Vectors of different lengths are never linked. Duplicate rows are
    linked like any other identical vectors. ``component_id`` is null only if the component has no non-null id.

    Args:
        recall: Probability of finding a link at exactly ``min_cosine``; it is higher for more similar pairs.
        slice_rows: Buckets larger than this are split into slices, and each task compares two slices.
    """
    if not 0 < min_cosine < 1 or not 0 < recall < 1:
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    is_valid = expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    vectors = embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )
    vectors = vectors.select("*", *alias_columns(fingerprint(col("vector"))))
    lsh = SignHash.fitting(embeddings.count(), min_cosine, recall)
    distinct_vectors = (
        vectors.where("vector IS NOT NULL")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    hashed = with_computed_columns(
        distinct_vectors, col("vector"), lsh, "buckets array<long>"
    )
    snapshot = store(hashed, numbers=F.sum(size("vector")))

    n_partitions = math.ceil(
        (snapshot.metrics["numbers"] or 0) * _TABLES_PER_PASS / _VALUES_PER_TASK
    )
    n_partitions = max(
        n_partitions,
        int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    nodes = _with_cliques(snapshot, min_cosine, slice_rows)
    edges = union_all(
        [
            _count_clique_links(nodes),
            *_verify_candidates(
                _build_tiles(nodes, slice_rows), lsh, min_cosine, n_partitions
            ),
        ]
    )
    components = connected_components(edges.select("node", "root")).frame
    labelled = (
        nodes.drop("vector", "buckets")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    per_vector = skew_join(
        labelled.join(degrees, "node", "left"), component_ids, ["component"]
    )
    return skew_join(
        vectors.drop("vector"), per_vector, _HASH_COLUMNS, "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _with_cliques(nodes: Snapshot, min_cosine: float, slice_rows: int) -> DataFrame:
    """Add ``clique``: the index of the first pivot within half the threshold angle, or -1 if there is none."""
    if not (pivots := _select_pivots(nodes.frame, min_cosine, slice_rows)):
        return nodes.frame.withColumn("clique", lit(-1))

    def assign_cliques(vectors: pa.Array) -> Columns:
        lengths = pc.list_value_length(vectors).to_numpy()
        cliques = np.full(len(vectors), -1)
        for length in {len(pivot) for pivot in pivots} & set(lengths.tolist()):
            pivot_ids = np.flatnonzero([len(pivot) == length for pivot in pivots])
            cosines = _cosine_similarities(
                _rescale_rows(vectors.filter(lengths == length)),
                np.array([pivots[i] for i in pivot_ids]),
            )
            is_near = cosines >= _half_angle_cosine(min_cosine)
            cliques[lengths == length] = np.where(
                is_near.any(axis=1), pivot_ids[is_near.argmax(axis=1)], -1
            )
        return {"clique": cliques}

    snapshot = store(
        with_computed_columns(nodes.frame, col("vector"), assign_cliques, "clique int")
    )
    nodes.discard()
    return snapshot.frame


def _select_pivots(
    nodes: DataFrame, min_cosine: float, slice_rows: int
) -> list[np.ndarray]:
    """Return the mean directions of the first table's largest buckets, merging those that are close together."""

    def sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for bucket in pc.unique(batch["bucket"]).to_pylist():
                rows = _rescale_rows(
                    batch["vector"].filter(pc.equal(batch["bucket"], bucket))
                )
                total = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).sum(axis=0)
                yield {
                    "bucket": np.full(len(total), bucket),
                    "axis": np.arange(len(total)),
                    "total": total,
                }

    bucketed = nodes.select(col("buckets")[0].alias("bucket"), "vector")
    large_buckets = (
        bucketed.groupBy("bucket").count().where(col("count") > slice_rows // 4)
    )
    top_buckets = [
        row.bucket
        for row in large_buckets.orderBy(desc("count"), "bucket")
        .limit(_MAX_PIVOTS)
        .collect()
    ]
    if not top_buckets:
        return []
    partial_sums = map_partitions(
        bucketed.where(col("bucket").isin(top_buckets)),
        sum_unit_vectors,
        "bucket long, axis int, total double",
    )
    directions = defaultdict(list)
    for bucket, _, total in sorted(
        partial_sums.groupBy("bucket", "axis").sum("total").collect()
    ):
        directions[bucket].append(total)
    pivots = []
    threshold = _half_angle_cosine(min_cosine)
    for direction in filter(
        np.any, (np.array([directions[bucket]]) for bucket in top_buckets)
    ):
        matches = [
            pivot
            for pivot in pivots
            if pivot.size == direction.size
            and _cosine_similarities(pivot, direction) >= threshold
        ]
        if matches:
            matches[0] += direction
        else:
            pivots.append(direction)
    return [pivot[0] for pivot in pivots]


def _count_clique_links(nodes: DataFrame) -> DataFrame:
    """Return ``node, links, root`` for clique members, deriving the link counts from the clique size."""
    members = nodes.where("clique >= 0")
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return skew_join(members, cliques, ["clique"]).selectExpr(
        "node", "size - copies AS links", "root"
    )


def _verify_candidates(
    tiles: DataFrame, lsh: SignHash, min_cosine: float, n_partitions: int
) -> Iterator[DataFrame]:
    """Yield ``node, links, root`` for each tile in which a node has new links; ``root`` is in the node's component."""

    def compare_tiles(rows: pa.Table) -> Columns:
        columns = {
            name: rows[name].to_numpy()
            for name in ("node", "copies", "clique", "table", "slice", *TILE_COLUMNS)
        }
        links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for tile in iter_groups(rows, [*_BUCKET_COLUMNS, *TILE_COLUMNS]):
            vectors = _rescale_rows(rows["vector"].chunk(0)[tile])
            cliques = columns["clique"][tile]
            low, high = (
                np.flatnonzero(columns["slice"][tile] == columns[side][tile])
                for side in TILE_COLUMNS
            )
            is_close = _cosine_similarities(vectors[low], vectors[high]) >= min_cosine
            if columns["low_slice"][tile.start] == columns["high_slice"][tile.start]:
                is_close = np.triu(is_close, 1)
            src, dst = (
                side[matches]
                for side, matches in zip((low, high), np.nonzero(is_close), strict=True)
            )
            if len(src):
                clique_keys = np.where(
                    cliques < 0, -1 - np.arange(len(cliques)), cliques
                )
                for group_keys in (
                    clique_keys,
                    *lsh.codes(vectors)[:, : columns["table"][tile.start]].T,
                ):
                    is_new = group_keys[src] != group_keys[dst]
                    src, dst = src[is_new], dst[is_new]
                np.add.at(
                    links[tile],
                    np.concatenate([src, dst]),
                    columns["copies"][tile][np.concatenate([dst, src])],
                )
                roots[tile] = tile.start + min_reachable_nodes(src, dst, len(vectors))
        linked = np.flatnonzero(links)
        # A clique is already connected, so one edge per (root, clique) pair is enough.
        members = linked[columns["clique"][linked] >= 0]
        _, first_indices = np.unique(
            roots[members] * _MAX_PIVOTS + columns["clique"][members], return_index=True
        )
        redundant = np.delete(members, first_indices)
        roots[redundant] = redundant
        return {
            "node": columns["node"][linked],
            "links": links[linked],
            "root": columns["node"][roots[linked]],
        }

    for first_table in range(0, lsh.tables, _TABLES_PER_PASS):
        pass_tiles = tiles.where(
            col("table").between(first_table, first_table + _TABLES_PER_PASS - 1)
        )
        yield store(
            map_groups(
                pass_tiles,
                [*_BUCKET_COLUMNS, *TILE_COLUMNS],
                compare_tiles,
                "node long, links long, root long",
                n_partitions,
            )
        ).frame


def _build_tiles(nodes: DataFrame, slice_rows: int) -> DataFrame:
    """Assign vectors to tiles in every table, skipping pairs within an oversized bucket's largest clique."""
    entries = nodes.select(
        "node",
        "copies",
        "clique",
        "vector",
        posexplode("buckets").alias(*_BUCKET_COLUMNS),
    )
    oversized_buckets = store(
        entries.groupBy(*_BUCKET_COLUMNS, "clique")
        .count()
        .groupBy(*_BUCKET_COLUMNS)
        .agg(
            F.sum("count").alias("size"),
            expr("max(struct(if(clique < 0, 0, count) AS size, clique)) AS largest"),
        )
        .where(col("size") > slice_rows)
    ).frame
    n_other_slices = coalesce(ceil(expr("size - largest.size") / slice_rows), lit(1))
    n_clique_slices = coalesce(ceil(col("largest.size") / slice_rows), lit(0))
    in_largest_clique = expr("clique >= 0 AND clique <=> largest.clique")
    node_hash = xxhash64("node")
    slice_id = when(
        in_largest_clique, n_other_slices + pmod(node_hash, n_clique_slices)
    ).otherwise(pmod(node_hash, n_other_slices))
    n_partners = when(in_largest_clique, n_other_slices).otherwise(
        n_other_slices + n_clique_slices
    )
    return replicate_to_tiles(
        skew_join(entries, oversized_buckets, _BUCKET_COLUMNS, "left"),
        slice_id,
        n_partners,
    ).drop("size", "largest")


def _half_angle_cosine(min_cosine: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + min_cosine) / 2) + 1e-9


def _cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def _rescale_rows(vectors: pa.Array) -> np.ndarray:
    """Scale each row by a power of two, which avoids rounding and keeps squares from overflowing or underflowing."""
    rows = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
        .astype(np.float64)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=4)
def _random_hyperplanes(seed: int, length: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((length, count))
