"""Learn word vectors by random indexing and pool them into one vector per document.

Every word has a fixed sparse random index vector. Its context vector is the sum of its neighbours' index vectors
over the whole corpus, so words used in similar contexts get similar vectors. Words are hashed into a fixed-size
table. Each word also contributes to the row for its word shape, such as ``Aa.`` or ``A!!``, which gives rare and
unseen words a meaningful vector. The sums are integers, so they do not depend on how the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from statefold.llm.arrays import chunk_slices, hash_strings, mix64
from statefold.llm.documents import clean_text
from statefold.llm.tasks import CHUNK_BYTES, Columns, map_groups, map_partitions
from statefold.llm.words import Words

# Character class patterns, each with the character that replaces a run of that class in a word shape.
_SHAPE_CLASSES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
_NONZEROS = 2
_ROWS_PER_BLOCK = 32
_TASKS_PER_LANE = 1024
_SUMS_SCHEMA = "block int, lane int, sums binary"


@dataclass(frozen=True)
class WordVectors:
    """Hashed word embeddings. ``table`` holds one unit vector per hash bucket, or zeros for an empty bucket."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        return 4 * self.table.shape[1] + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word and shape vectors into their mean, standard deviation and adjacent-word similarity.

        A text with no words gets a zero vector.
        """
        words = Words.between_white_space(texts)
        width = self.table.shape[1]
        rows = np.column_stack(_table_rows(words, len(self.table))[1:])
        sums = np.zeros((len(texts), 3, 2 * width), np.float32)
        for text_sums, codes in zip(sums, words.codes, strict=True):
            # Process in chunks to limit memory use on very long texts.
            for start in range(0, len(codes), 4096):
                vectors = self.table[rows[codes[start : start + 4097]]].reshape(
                    -1, 2 * width
                )
                chunk = vectors[:4096]
                text_sums += (
                    chunk.sum(0),
                    np.einsum("ij,ij->j", chunk, chunk),
                    np.einsum("ij,ij->j", vectors[1:], vectors[:-1]),
                )
        mean, mean_square, lag_product = (
            sums / np.maximum(words.codes.lengths, 1)[:, None, None]
        ).transpose(1, 0, 2)
        std = np.sqrt(np.maximum(mean_square - mean**2, 0))
        return np.hstack([mean, std, lag_product.reshape(-1, 2, width).sum(2)]).astype(
            np.float32
        )


def learn_word_vectors(
    docs: DataFrame, buckets: int = 1 << 16, width: int = 32
) -> WordVectors:
    """Accumulate context vectors over ``docs`` in a single pass.

    Each task builds a table of partial sums. These are merged by a two-level tree aggregation, keyed by block of
    rows. Only the final ``buckets * width`` values are collected to the driver.
    """
    if buckets % _ROWS_PER_BLOCK:
        raise ValueError(f"buckets must be a multiple of {_ROWS_PER_BLOCK}")
    n_blocks = buckets // _ROWS_PER_BLOCK

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(buckets * width, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"], CHUNK_BYTES):
                _accumulate_contexts(
                    sums,
                    Words.between_white_space(batch["text"][chunk]),
                    buckets,
                    width,
                )
        blocks = sums.reshape(n_blocks, -1)
        block_ids = np.flatnonzero(blocks.any(axis=1))
        lane = TaskContext.get().partitionId() // _TASKS_PER_LANE
        yield {
            "block": block_ids,
            "lane": [lane] * len(block_ids),
            "sums": [_compress_sums(blocks[i]) for i in block_ids],
        }

    def merge_sums(partials: pa.Table) -> Columns:
        totals: dict[int, np.ndarray] = {}
        for block, sums in zip(
            partials["block"].to_pylist(), partials["sums"].to_pylist(), strict=True
        ):
            totals[block] = totals.get(block, 0) + _decompress_sums(sums, width)
        return {
            "block": list(totals),
            "lane": [0] * len(totals),
            "sums": list(map(_compress_sums, totals.values())),
        }

    num_partitions = min(n_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    sums_df = map_partitions(
        docs.select(clean_text().alias("text")), accumulate, _SUMS_SCHEMA
    )
    for _ in range(2):
        sums_df = map_groups(
            sums_df, ["block", "lane"], merge_sums, _SUMS_SCHEMA, num_partitions
        )
    table = np.zeros((n_blocks, _ROWS_PER_BLOCK * width))
    for row in sums_df.collect():
        table[row.block] = _decompress_sums(row.sums, width)
    return WordVectors(_to_unit_vectors(table.reshape(buckets, width)))


def _table_rows(
    words: Words, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, word row index and shape row index of each vocabulary word."""
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_CLASSES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_hashes = hash_strings(words.vocabulary)
    shapes = shapes.dictionary_encode()
    shape_hashes = mix64(hash_strings(shapes.dictionary))[shapes.indices.to_numpy()]
    return (
        word_hashes,
        (word_hashes % np.uint64(buckets)).astype(np.int64),
        (shape_hashes % np.uint64(buckets)).astype(np.int64),
    )


def _accumulate_contexts(
    sums: np.ndarray, words: Words, buckets: int, width: int
) -> None:
    seed, *rows = _table_rows(words, buckets)
    codes = words.codes.values
    has_previous = np.ones(len(codes) + 1, bool)
    has_previous[words.codes.bounds] = False
    left = codes[:-1][has_previous[1:-1]]
    right = codes[1:][has_previous[1:-1]]
    # Left and right neighbours get different index vectors to capture word order.
    for word, neighbour in ((left, right), (right, left)):
        row_offsets = [row[word] * width for row in rows]
        for _ in range(_NONZEROS):
            seed = mix64(seed)
            position = (seed % np.uint64(width)).astype(np.int64)[neighbour]
            sign = (1 - 2 * (seed >> np.uint64(63)).astype(np.int64))[neighbour]
            for row_offset in row_offsets:
                np.add.at(sums, row_offset + position, sign)


def _to_unit_vectors(sums: np.ndarray) -> np.ndarray:
    """Remove the common component caused by co-occurrence with frequent words, then L2-normalize each row."""
    common_direction = sums.sum(axis=0)
    common_direction /= np.linalg.norm(common_direction) or 1.0
    residuals = sums - np.outer(sums @ common_direction, common_direction)
    return (
        residuals / np.maximum(np.linalg.norm(residuals, axis=1, keepdims=True), 1e-6)
    ).astype(np.float32)


def _compress_sums(sums: np.ndarray) -> bytes:
    return pa.compress(sums.tobytes(), "zstd", asbytes=True)


def _decompress_sums(sums: bytes, width: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(sums, 8 * _ROWS_PER_BLOCK * width, "zstd"), np.int64
    )
