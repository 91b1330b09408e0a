"""Parity sketches of word shingle sets.

A sketch hashes each token to a cell and XORs it in. A token present in only one of two sets changes one cell, while
shared tokens cancel out. The Hamming distance (the number of differing cells) is therefore a lower bound on the size
of the sets' symmetric difference. Two cell widths are used: 64-bit cells, which collide rarely enough to serve as join
keys, and 1-bit cells, which give a tight bound that is cheap to compute.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statefold.llm.arrays import hash_strings, mix64, run_bounds, slices_from_bounds
from statefold.llm.words import split_at_white_space

# The low bits of a join key encode its size band.
BAND_MASK = 63

_BITS_PER_TOKEN = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int
    percent: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text with fewer than ``shingle_words`` words forms a single shingle, or none if it has no words.
        """
        words, bounds = split_at_white_space(pc.ascii_lower(texts))
        ngram_hashes = [hash_strings(words)]
        for length in range(1, self.shingle_words):
            ngram_hashes.append(
                mix64(
                    ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + ngram_hashes[0][length:]
                )
            )

        def get_distinct_shingles(span: slice) -> np.ndarray:
            length = max(1, min(self.shingle_words, span.stop - span.start))
            hashes = np.sort(
                ngram_hashes[length - 1][span.start : span.stop - length + 1]
            )
            return hashes[run_bounds(hashes)[:-1]]

        return [get_distinct_shingles(span) for span in slices_from_bounds(bounds)]

    def join_keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return join keys such that any matching set shares more than ``spare_keys`` of them within one size band.

        A band covers the set sizes with the same bit length, and a pair is joined in the band of its smaller set. By
        the pigeonhole principle, sketches that differ in at most d cells agree in at least e of any d + e cells. This
        still holds if each set uses its most populated cells, which are the least likely to collide by chance.
        """
        keys = [np.empty(0, np.uint64)]
        for band in range(
            max(1, self._smallest_partner(len(tokens)).bit_length()),
            len(tokens).bit_length() + 1,
        ):
            max_size = 2**band - 1
            n_cells = self._n_keys(max_size) * 5 // 4
            cell_ids = (
                (tokens >> np.uint64(32)) * np.uint64(n_cells) >> np.uint64(32)
            ).astype(np.int64)
            sketch = np.arange(n_cells, dtype=np.uint64) * _HASH_MULTIPLIER
            np.bitwise_xor.at(sketch, cell_ids, mix64(tokens))
            cells_by_count = np.argsort(
                -np.bincount(cell_ids, minlength=n_cells), kind="stable"
            )
            keys.append(
                sketch[cells_by_count[: self._n_keys(min(len(tokens), max_size))]]
                & ~np.uint64(BAND_MASK)
                | band
            )
        return np.concatenate(keys).view(np.int64)

    def spare_keys(self, size: int) -> int:
        """Return how many of its most frequent keys a set of ``size`` tokens can drop per band without missing a match."""
        return self._surplus(self._smallest_partner(size))

    def connect(
        self, shingle_sets: list[np.ndarray], n_left: int | None = None
    ) -> np.ndarray:
        """Return, for each set, the index of the first set in its connected component.

        If ``n_left`` is given, only pairs between the first ``n_left`` sets and the remaining sets are compared. A pair
        is verified only if it is not already connected and its 1-bit sketches pass the Hamming distance filter.
        """
        sizes = np.array([len(tokens) for tokens in shingle_sets])
        roots = np.arange(len(shingle_sets))
        n_bits = 64 * (int(sizes.mean()) * _BITS_PER_TOKEN // 64 + 1)
        sketches = np.stack([bit_sketch(tokens, n_bits) for tokens in shingle_sets])
        for i in range(len(shingle_sets) - 1 if n_left is None else n_left):
            start = i + 1 if n_left is None else n_left
            candidates = start + np.flatnonzero(roots[start:] != roots[i])
            distance = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            distance = np.maximum(distance, np.abs(sizes[candidates] - sizes[i]))
            for j in candidates[
                self._allows(sizes[i] + sizes[candidates], distance)
            ].tolist():
                if roots[i] != roots[j]:
                    difference = len(
                        np.setxor1d(
                            shingle_sets[i], shingle_sets[j], assume_unique=True
                        )
                    )
                    if self._allows(sizes[i] + sizes[j], difference):
                        roots[roots == max(roots[i], roots[j])] = min(
                            roots[i], roots[j]
                        )
        return roots

    def _allows(self, total_size, difference):
        return 100 * (total_size - difference) >= self.percent * (
            total_size + difference
        )

    def _smallest_partner(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def _largest_difference(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def _surplus(self, smaller_size: int) -> int:
        return 2 + self._largest_difference(smaller_size) // 4

    def _n_keys(self, smaller_size: int) -> int:
        return self._largest_difference(smaller_size) + 1 + self._surplus(smaller_size)


def bit_sketch(tokens: np.ndarray, n_bits: int) -> np.ndarray:
    """Return a parity sketch with ``n_bits`` 1-bit cells, packed into 64-bit words."""
    counts = np.bincount(
        (tokens % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(counts & 1).view(np.uint64)
