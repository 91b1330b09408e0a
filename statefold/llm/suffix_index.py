"""Sparse suffix arrays, stored in a logarithmic number of levels, for finding candidate long repeated substrings.

A *window* is a fixed number of consecutive bytes of a text. Its *anchor* (minimizer) is the suffix starting in the
window whose *head*, a prefix of one quarter of the window length, has the smallest hash. Identical windows have
anchors with identical heads regardless of position, and adjacent windows usually share an anchor. Sorting only the
anchors (two or three per window length) by head is therefore enough to find every repeat.

One index supports several window ``lengths``. A longer window uses the anchor of the shortest window at the same start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from statefold.llm.arrays import buffers, chunk_slices, run_bounds
from statefold.llm.documents import address, alias_columns
from statefold.llm.sorted_runs import SortedRuns
from statefold.llm.tasks import CHUNK_BYTES, Columns, map_partitions
from statefold.plans.checkpoints import store, temporary_snapshots, union_all
from statefold.plans.joins import skew_join
from statefold.sources.versioned import AppendTable

# Small enough for temporary arrays to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
# Position of a suffix and its context; see ``find_anchors``.
_POSITION_SCHEMA = "doc_key long, text_hash long, offset int, start int, windows int, size int, copies int, context_hash long"
_POSITION_COLUMNS = [column.split()[0] for column in _POSITION_SCHEMA.split(",")]


class SuffixIndex:
    """Bucketed suffix arrays of ``head, n_suffixes`` and a position, sorted bytewise by head within each bucket.

    Suffixes with the same head are aggregated into one entry, so even a passage found in a third of all documents
    causes no bucket skew. The scan that first detects a duplicate head moves its positions to the unbucketed
    ``matches`` table. Anchors are computed only once per text. See ``SortedRuns`` for ``buckets`` and ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        buckets: int,
        lengths: Sequence[int] = (400,),
        folder: str | None = None,
    ):
        self._lengths = lengths
        position_aggs = (
            min_by(name, "doc_key").alias(name) for name in _POSITION_COLUMNS
        )
        self._combine = [F.sum("n_suffixes").alias("n_suffixes"), *position_aggs]
        entry_schema = f"head binary, n_suffixes long, {_POSITION_SCHEMA}"
        self.runs = SortedRuns(
            spark, entry_schema, ["head"], self._combine, buckets, folder
        )
        self._matches = AppendTable(
            spark, f"{self.runs.folder}/matches", f"head_hash long, {_POSITION_SCHEMA}"
        )

    @property
    def matches(self) -> DataFrame:
        """One row with the ``head_hash`` and position of each suffix whose head is not unique."""
        return self._matches.read(range(1, self.runs.batches + 1)).drop("version")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return the ``matches`` rows for its suffixes and the earlier suffixes they match."""
        batch_id = self.runs.batches + 1
        with temporary_snapshots():
            suffixes = store(find_anchors(docs, self._lengths)).frame
            entries = (
                suffixes.withColumn("n_suffixes", col("copies"))
                .groupBy("head")
                .agg(*self._combine)
            )
            with self.runs.staged(entries) as staged:
                duplicates = store(
                    _with_head_hash(
                        staged.where("n_suffixes > 1").unionByName(self._scan(staged))
                    )
                ).frame
                new_matches = skew_join(
                    _with_head_hash(suffixes), duplicates, ["head_hash"], "left_semi"
                )
                self._matches.append(
                    batch_id,
                    new_matches.unionByName(
                        duplicates.where("n_suffixes = 1").drop("n_suffixes")
                    ),
                )
                self.runs.add(staged)
        head_hashes = self._matches.read([batch_id]).select("head_hash").distinct()
        return skew_join(self.matches, head_hashes, ["head_hash"], "left_semi")

    def _scan(self, staged: DataFrame) -> DataFrame:
        """Merge-join ``staged`` with each level by bucket and return one aggregated entry per already indexed head."""
        level_matches = [
            level.join(staged.hint("merge"), "head", "left_semi")
            for level in self.runs.levels
        ]
        return (
            union_all(level_matches).groupBy("head").agg(*self._combine)
            if level_matches
            else staged.limit(0)
        )


def _with_head_hash(suffixes: DataFrame) -> DataFrame:
    return suffixes.withColumn("head_hash", xxhash64("head")).drop("head")


def text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def find_anchors(docs: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return each text's anchors as ``head, doc_key, text_hash, offset, start, windows, size, copies, context_hash``.

    An anchor covers ``windows`` consecutive windows beginning at ``start``; the ``size`` bytes they span are its
    *context*. Consecutive identical contexts, which occur in periodic text, become one row with a count in ``copies``.
    """
    min_length = min(lengths)
    max_length = max(lengths)
    head_length = max(1, min_length // 4)

    def find_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["bytes"], CHUNK_BYTES)
        ):
            offsets, data = buffers(rows["bytes"])
            text_idx, starts, window_counts, anchors = _anchor_runs(
                data, offsets, min_length, head_length
            )
            view, ends = memoryview(data), np.minimum(
                starts + window_counts + max_length - 1, offsets[text_idx + 1]
            )
            contexts = (
                view[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            )
            context_hash = np.fromiter(
                map(xxhash.xxh3_64_intdigest, contexts), np.uint64
            ).view(np.int64)
            bounds = run_bounds(text_idx, context_hash)
            run_starts = bounds[:-1]
            heads = pa.py_buffer(
                sliding_window_view(data, head_length)[anchors[run_starts]]
            )
            yield {
                "doc_key": rows["doc_key"].take(text_idx[run_starts]),
                "text_hash": rows["text_hash"].take(text_idx[run_starts]),
                "offset": (anchors - offsets[text_idx])[run_starts],
                "head": pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(head_length), len(run_starts), [None, heads]
                ),
                "start": (starts - offsets[text_idx])[run_starts],
                "windows": window_counts[run_starts],
                "size": (ends - starts)[run_starts],
                "copies": np.diff(bounds),
                "context_hash": context_hash[run_starts],
            }

    texts = docs.select(*alias_columns(address()), text_bytes().alias("bytes")).where(
        F.length("bytes") >= min_length
    )
    return map_partitions(texts, find_in_partition, f"head binary, {_POSITION_SCHEMA}")


def window_hashes(data: np.ndarray, length: int, dtype: type = np.uint64) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes."""
    multiplier = dtype(0x9E3779B97F4A7C15 & np.iinfo(dtype).max)
    shift = dtype(np.iinfo(dtype).bits // 2)

    def mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = left * multiplier
        hashes ^= hashes >> shift
        hashes += right
        return hashes

    return np.concatenate(
        [
            _sliding_reduce(block.astype(dtype), length, mix_hashes)
            for _, block in _blocks(data, length)
        ]
    )


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, head_length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, window count and anchor for each run of windows with the same text and anchor."""
    change_points, anchors = [], []
    for block_start, block in _blocks(data, length):
        ranks = window_hashes(block, head_length, np.uint32).astype(
            np.uint64
        ) << np.uint64(32)
        ranks |= np.arange(block_start, block_start + len(ranks), dtype=np.uint64)
        min_ranks = _sliding_reduce(ranks, length - head_length + 1, np.minimum)
        run_starts = run_bounds(min_ranks)[:-1]
        change_points.append(block_start + run_starts)
        anchors.append(min_ranks[run_starts].astype(np.uint32).astype(np.int64))
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    run_starts = run_bounds(anchors)[:-1]
    change_points = change_points[run_starts]
    anchors = anchors[run_starts]
    bounds = np.unique(
        np.concatenate([change_points, offsets[:-1], offsets[1:] - length + 1])
    )
    starts = bounds[:-1]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[text_idx + 1]
    run_anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    return (
        text_idx[in_bounds],
        starts[in_bounds],
        np.diff(bounds)[in_bounds],
        run_anchors[in_bounds],
    )


def _blocks(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Split ``data`` into overlapping ``(offset, block)`` pairs so that each window fits in exactly one block."""
    return (
        (start, data[start : start + _BLOCK_SIZE + length - 1])
        for start in range(0, len(data) - length + 1, _BLOCK_SIZE)
    )


def _sliding_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``length`` values by doubling. The halves in the last step may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
