"""NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

_SHORT_STRING_BYTES = 64


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets, from 0, and the bytes of a string or binary array. The bytes are not copied."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def chunk_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Slices of a string, binary or list array with about ``size`` bytes or items each. No value is cut.

    An array of structs is measured by its first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    offsets = (
        values.offsets.to_numpy()
        if pa.types.is_list(values.type)
        else buffers(values)[0]
    )
    return slices_from_bounds(run_bounds(offsets[:-1] // size))


def slices_from_bounds(bounds: np.ndarray) -> Iterator[slice]:
    """The slices between consecutive ``bounds``."""
    return (slice(*pair) for pair in pairwise(bounds.tolist()))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """0 and the running totals of ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_duplicated(keys: np.ndarray, *checks: np.ndarray) -> np.ndarray:
    """For each row, whether another has the same key. Where keys are hashes, the ``checks`` must agree too."""
    order = np.argsort(keys)
    sizes = np.diff(run_bounds(*(column[order] for column in (keys, *checks))))
    found = np.empty(len(order), bool)
    found[order] = np.repeat(sizes > 1, sizes)
    return found


def to_list(values: pa.Array) -> list:
    """Strings or bytes as Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string. Short ones are hashed side by side, eight bytes at a time."""
    offsets, data = buffers(values)
    lengths = np.diff(offsets)
    eight_bytes_at = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    result = mix64(lengths.astype(np.uint64))
    active = np.flatnonzero((lengths > 0) & (lengths <= _SHORT_STRING_BYTES))
    for done in range(0, _SHORT_STRING_BYTES, 8):
        rest = lengths[active] - done
        foreign_bits = (8 * np.maximum(8 - rest, 0)).astype(np.uint64)
        result[active] = mix64(
            result[active] ^ (eight_bytes_at[offsets[active] + done] << foreign_bits)
        )
        active = active[rest > 8]
    for row in np.flatnonzero(lengths > _SHORT_STRING_BYTES):
        result[row] = xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one. The constants are those of the SplitMix64 generator."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
