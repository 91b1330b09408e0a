"""Represent texts as dictionary-encoded words so that expensive work runs once per distinct word."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statefold.llm.arrays import (
    bounds_from_lengths,
    buffers,
    hash_strings,
    slices_from_bounds,
    to_list,
)


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length list of numbers per text. The list for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[span] for span in slices_from_bounds(self.bounds))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of ``weights[value]`` over the values of each text."""
        return np.diff(bounds_from_lengths(weights[self.values])[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        offsets = lists.offsets.to_numpy()
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def between_white_space(cls, texts: pa.Array) -> Words:
        """Split ``texts`` with ``split_at_white_space`` and dictionary-encode the words."""
        return cls._coded(*split_at_white_space(texts))

    @classmethod
    def cut(cls, texts: pa.Array, split_table: np.ndarray) -> Words:
        """Split ``texts`` between bytes ``a`` and ``b`` wherever ``split_table[a, b]`` is set, preserving all bytes."""
        offsets, data = buffers(texts)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_start[offsets] = True
        starts = np.flatnonzero(is_start[:-1])
        return cls._coded(
            _to_string_array(data, starts), np.searchsorted(starts, offsets)
        )

    @classmethod
    def _coded(cls, words: pa.Array, bounds: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), bounds))


class WordCache:
    """Size-limited cache of token ids by word, backed by flat arrays and cleared when full.

    ``encode`` maps a list of uncached words to their token ids in ``pack_ids`` format.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], max_bytes: int = 40 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def tokens(self, words: Words) -> RaggedArray:
        """Return each text's token ids by concatenating the ids of its words in order."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        slots = hash_strings(words.vocabulary) % np.uint64(len(self._row_in_slot))
        rows = self._row_in_slot[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), words.vocabulary))
        new_words = words.vocabulary.take(misses).cast(pa.string())
        encoded = pa.array(self._encode(to_list(new_words)), pa.binary())
        self._row_in_slot[slots[misses]] = rows[misses] = len(self._words) + np.arange(
            len(misses)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, encoded])
        offsets, data = buffers(
            self._ids.take(rows).cast(pa.large_binary()).take(words.codes.values)
        )
        return RaggedArray(data.view("<i4"), offsets[words.codes.bounds] // 4)

    def _clear(self) -> None:
        self._words, self._ids = pa.array([""]), pa.array([b""])
        self._row_in_slot = np.zeros(self._max_bytes // 8, np.int32)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}i", *ids)


def split_at_white_space(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace (U+0009 to U+000D and U+0020) and return all words with each text's offset into them."""
    offsets, data = buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    words = _to_string_array(data[in_word], np.flatnonzero(is_start[in_word]))
    return words, np.searchsorted(np.flatnonzero(is_start), offsets)


def _to_string_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.append(starts, len(data)))
    return pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data))
