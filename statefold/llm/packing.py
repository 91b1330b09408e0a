"""Pack tokenised documents into training sequences using online best-fit bin packing with bounded memory.

Each partition keeps a fixed number of windows (bins) open, and each document goes to the one it fits most tightly. If
none has room and the limit on open windows is reached, the fullest is emitted. Only the windows still open at the end
of a partition are shuffled: they are repacked, a bounded number of partitions at a time, until none remain.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from statefold.llm.arrays import chunk_slices
from statefold.llm.documents import clean_text
from statefold.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    batch_rows,
    map_partitions,
    iter_rows,
)
from statefold.llm.tokenizer import get_tokenizer
from statefold.plans.checkpoints import Snapshot, store, union_all

_ID_BYTES = 4
_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "lane int, is_open boolean"
)
_get_free_space = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, begin: int, end: int) -> Piece:
        return self._replace(
            start=self.start + begin, ids=self.ids[begin * _ID_BYTES : end * _ID_BYTES]
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Window:
        self.pieces.append(piece)
        self.room -= piece.length
        return self


class BestFitPacker:
    """Best-fit bin packer with at most ``max_open`` open windows, sorted by ascending free space."""

    def __init__(self, capacity: int, max_open: int, top_up: bool):
        self._capacity = capacity
        self._max_open = max_open
        self._top_up = top_up
        self.open: list[Window] = []

    def place_all(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack ``pieces``, yielding each window as it is closed."""
        for piece in pieces:
            for begin in range(0, piece.length, self._capacity):
                yield from self._place(piece.part(begin, begin + self._capacity))

    def _place(self, piece: Piece) -> Iterator[Window]:
        if len(self.open) == self._max_open and self.open[-1].room < piece.length:
            fullest = self.open.pop(0)
            if self._top_up:
                head = piece.part(0, fullest.room)
                piece = piece.part(fullest.room, piece.length)
                fullest.add(head)
            yield fullest
        best_index = bisect_left(self.open, piece.length, key=_get_free_space)
        window = (
            self.open.pop(best_index)
            if best_index < len(self.open)
            else Window(self._capacity)
        ).add(piece)
        if window.room:
            insort(self.open, window, key=_get_free_space)
        else:
            yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    open_windows: int = 16,
    top_up: bool = True,
    fan_in: int = 256,
) -> DataFrame:
    """Tokenise and pack ``docs``, returning one row per piece.

    The output columns are ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``; all others are dropped.

    Each document is encoded as its token ids followed by ``eos_id``, so a null or empty text yields only that id.
    ``ids`` holds a piece's token ids as little-endian 32-bit integers, and ``start`` is its token offset within the
    document. Every row is packed, including duplicates and rows with a null id. Sequence ids are unique but not
    consecutive. Each pass is checkpointed before the next reads it, so task retries cannot lose or duplicate a piece.

    Args:
        top_up: Fill each emitted window with the start of the document that did not fit, so that only the final
            sequence needs padding. Otherwise only documents longer than ``capacity`` are split.
        fan_in: Number of partitions whose open windows are merged by one task.
    """
    if capacity < 1 or open_windows < 1 or fan_in < 2:
        raise ValueError(
            "capacity and open_windows must be at least 1, and fan_in at least 2"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], CHUNK_BYTES):
                encoded = get_tokenizer(tokenizer_json).encode(batch["text"][chunk])
                for doc_id, ids in zip(
                    batch["doc_id"][chunk].to_pylist(), encoded, strict=True
                ):
                    yield Piece(doc_id, 0, ids.tobytes() + eos_bytes, len(ids) + 1)

    def deserialize_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        return (Piece(**row) for row in iter_rows(batches))

    def run_pass(
        df: DataFrame, read_pieces, pass_number: int, is_last: bool
    ) -> Snapshot:
        def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            packer = BestFitPacker(
                capacity, 1 if is_last and top_up else open_windows, top_up
            )
            return batch_rows(
                _piece_rows(packer, read_pieces(batches), pass_number, is_last)
            )

        return store(
            map_partitions(df, pack_partition, _SCHEMA),
            last_lane=expr("max(if(is_open, lane, NULL))"),
        )

    passes = [
        run_pass(
            docs.select(col("doc_id").cast("long"), clean_text().alias("text")),
            tokenize_documents,
            0,
            False,
        )
    ]
    while (max_partition_id := passes[-1].metrics["last_lane"]) is not None:
        num_partitions = max_partition_id // fan_in + 1
        open_pieces = (
            passes[-1]
            .frame.where("is_open")
            .repartitionById(num_partitions, expr(f"int(lane DIV {fan_in})"))
        )
        longest_first = open_pieces.sortWithinPartitions(
            desc("length"), "doc_id", "start"
        ).select(*Piece._fields)
        passes.append(
            run_pass(
                longest_first,
                deserialize_pieces,
                len(passes),
                is_last=num_partitions == 1,
            )
        )
    return (
        union_all([snapshot.frame for snapshot in passes])
        .where("NOT is_open")
        .drop("lane", "is_open")
    )


def build_sequences(pieces: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """Assemble the output of ``pack_documents`` into ``sequence_id, n_tokens, offsets, ids`` rows.

    ``offsets`` holds the start position of each piece. ``ids`` is padded to ``capacity``, unless its length is a
    power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(ids, padding).alias("ids"),
    )


def _piece_rows(
    packer: BestFitPacker, pieces: Iterable[Piece], pass_number: int, is_last: bool
) -> Iterator[dict]:
    def iter_windows() -> Iterator[tuple[Window, bool]]:
        yield from ((window, False) for window in packer.place_all(pieces))
        yield from ((window, not is_last) for window in packer.open)

    partition_id = TaskContext.get().partitionId()
    for sequence_id, (window, is_open) in enumerate(
        iter_windows(), start=pass_number << 58 | partition_id << 30
    ):
        placement = {
            "sequence_id": sequence_id,
            "offset": 0,
            "lane": partition_id,
            "is_open": is_open,
        }
        for piece in window.pieces:
            yield piece._asdict() | placement | {"length": piece.length}
            placement["offset"] += piece.length
