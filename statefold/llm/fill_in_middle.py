"""Fill-in-the-middle (FIM) transformation of training texts for left-to-right models, and its inverse.

Each text is split into prefix, middle and suffix at two random points seeded by its id. The sections are written in
``psm`` or ``spm`` order, each preceded by its marker; a text left unchanged has the form ``plain``. Split points fall
between *units*, where a unit is a run of ASCII letters or any other single character.

Texts are not reordered in memory. Each is emitted from left to right in chunks of units, keyed by document and
output position. A secondary sort delivers a document's chunks to one task in that order, where they are streamed.
To restore a text, the chunks are rekeyed by the preceding marker and sorted again.
"""

from __future__ import annotations

import hashlib
import math
import re
import struct
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from statefold.llm.documents import partitions_for_input, clean_text
from statefold.llm.tasks import (
    Columns,
    batch_rows,
    map_partitions,
    iter_rows,
    ship_package,
)

PREFIX, MIDDLE, SUFFIX = range(3)
MARKERS = ("<P>", "<M>", "<S>")
PLAIN = "plain"
# The sections of each form, in output order. A plain text is a single prefix section with no marker.
FORMS = {
    PLAIN: (PREFIX,),
    "psm": (PREFIX, SUFFIX, MIDDLE),
    "spm": (SUFFIX, PREFIX, MIDDLE),
}

_MARKER_PATTERN = re.compile(f"({'|'.join(MARKERS)})")
_LAYOUT_SCHEMA = (
    "doc_id long, n_units long, form string, prefix_chars long, middle_chars long"
)
# Document metadata is stored in a header row that sorts before the document's chunks.
_HEADER_POSITION = (-1, 0)
_BYTES_PER_PARTITION = 32 << 20
_CHARS_PER_SCAN = 1 << 16


class Layout(NamedTuple):
    doc_id: int | None
    n_units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


@dataclass(frozen=True)
class SplitPolicy:
    """Settings for splitting documents. Sampling is seeded only by ``seed`` and the id, so it is deterministic.

    Attributes:
        percent: Percentage of documents to transform. Empty texts and texts containing a marker always stay plain.
        spm_percent: Percentage of transformed documents that use ``spm`` (suffix-first) order.
        chunk_units: Number of units per chunk. Does not affect the result.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    chunk_units: int = 2048

    def __post_init__(self) -> None:
        if not (
            0 <= self.percent <= 100
            and 0 <= self.spm_percent <= 100
            and self.chunk_units >= 1
        ):
            raise ValueError(
                "The shares must lie from 0 to 100, and chunk_units must be at least 1"
            )

    def pieces(
        self, doc_id: int | None, text: str
    ) -> Iterator[tuple[tuple[int, int], str | Layout]]:
        """Yield the markers and chunks of ``text`` keyed by output position, followed by the layout."""
        n_units = sum(map(len, _iter_unit_ends(text)))
        form, section_bounds = self._draw(doc_id, text, n_units)
        chunk_bounds = [
            [*range(low, high, self.chunk_units), high]
            for low, high in pairwise(section_bounds)
        ]
        offsets = _unit_char_offsets(text, sorted(set(chain(*chunk_bounds))))
        n_chars = []
        for section, bounds in enumerate(chunk_bounds):
            output_index = FORMS[form].index(section)
            if form != PLAIN:
                yield (output_index, -1), MARKERS[section]
            for start, end in pairwise(bounds):
                yield (output_index, start), text[offsets[start] : offsets[end]]
            n_chars.append(offsets[bounds[-1]] - offsets[bounds[0]])
        yield _HEADER_POSITION, Layout(
            doc_id,
            n_units,
            form,
            *((None, None) if form == PLAIN else n_chars[:SUFFIX]),
        )

    def _draw(
        self, doc_id: int | None, text: str, n_units: int
    ) -> tuple[str, tuple[int, ...]]:
        """Sample the form and its section boundaries, measured in units."""
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        split_draw_a, split_draw_b, fim_draw, spm_draw = struct.unpack_from(
            ">4I", digest
        )
        if not text or fim_draw % 100 >= self.percent or _MARKER_PATTERN.search(text):
            return PLAIN, (0, n_units)
        low, high = sorted((split_draw_a % (n_units + 1), split_draw_b % (n_units + 1)))
        return "spm" if spm_draw % 100 < self.spm_percent else "psm", (
            0,
            low,
            high,
            n_units,
        )


def transform(docs: DataFrame, policy: SplitPolicy = SplitPolicy()) -> DataFrame:
    """Return ``doc_id, n_units, form, prefix_chars, middle_chars, output`` for each row. Other columns are dropped.

    Both lengths are in code points and are null for a plain text. Null texts and ids are treated as empty strings,
    and duplicate rows produce duplicate results. Equal split points give an empty middle.
    """

    def concat_chunks(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for _, layout, chunks in _iter_documents(pieces):
            yield *layout, "".join(chunks)

    return _to_dataframe(
        docs.sparkSession,
        _assemble_pieces(docs, policy).mapPartitions(concat_chunks),
        f"{_LAYOUT_SCHEMA}, output string",
    )


def restore(outputs: DataFrame) -> DataFrame:
    """Recover ``doc_id, text`` from each ``doc_id, form, output`` row. Other columns are dropped.

    A null output is treated as empty. The text is null if the form is unknown or the markers do not match it.
    """

    def parse_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_rows(batches):
            parser = _OutputParser(row["document"], row["form"])
            yield from parser.feed(row["output"])
            yield parser.head(doc_id=row["doc_id"])

    def concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        documents = _iter_restored_documents(batches)
        return batch_rows(
            header | {"text": "".join(chunks) if header["is_sound"] else None}
            for header, chunks in documents
        )

    rows = outputs.select(
        _document(),
        col("doc_id").cast("long"),
        "form",
        clean_text("output").alias("output"),
    )
    pieces = map_partitions(
        rows,
        lambda batches: batch_rows(parse_outputs(batches)),
        _piece_schema("doc_id long"),
    )
    return map_partitions(
        _sort_in_text_order(pieces), concat_chunks, "doc_id long, text string"
    )


def round_trip(docs: DataFrame, policy: SplitPolicy = SplitPolicy()) -> DataFrame:
    """Run ``transform`` and ``restore``, returning each layout with ``output_sha256`` and ``restored_sha256``.

    Both digests are computed incrementally over UTF-8 chunks, so neither text is ever materialised as one string.
    """

    def hash_and_parse_outputs(pieces: Iterator[tuple]) -> Iterator[dict]:
        for document, layout, chunks in _iter_documents(pieces):
            digest = hashlib.sha256()
            parser = _OutputParser(document, layout.form)
            for chunk in chunks:
                digest.update(chunk.encode())
                yield from parser.feed(chunk)
            yield parser.head(**layout._asdict(), output_sha256=digest.hexdigest())

    def hash_restored_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return batch_rows(
            header | {"restored_sha256": _sha256(chunks)}
            for header, chunks in _iter_restored_documents(batches)
        )

    header_schema = f"{_LAYOUT_SCHEMA}, output_sha256 string"
    parsed_rdd = _assemble_pieces(docs, policy).mapPartitions(hash_and_parse_outputs)
    pieces = _to_dataframe(docs.sparkSession, parsed_rdd, _piece_schema(header_schema))
    return map_partitions(
        _sort_in_text_order(pieces),
        hash_restored_texts,
        f"{header_schema}, restored_sha256 string",
    )


class _OutputParser:
    """Maps each part of a FIM output to its position in the original text, using only the markers and the form."""

    def __init__(self, document: int, form: str | None):
        self._document, self._form = document, form
        self._sections = [PREFIX] if form == PLAIN else []
        self._n_chunks = 0

    def feed(self, chunk: str) -> Iterator[dict]:
        """Yield the rows for the next ``chunk`` of the output, which must not end inside a marker."""
        for index, part in enumerate(
            [chunk] if self._form == PLAIN else _MARKER_PATTERN.split(chunk)
        ):
            if index % 2:
                self._sections.append(MARKERS.index(part))
            elif part and not self._sections:
                self._form = None
            elif part:
                self._n_chunks += 1
                yield self._row((self._sections[-1], self._n_chunks), part, None)

    def head(self, **metadata: Any) -> dict:
        """Return the header row, holding ``metadata`` and whether the output is valid for its form."""
        return self._row(
            _HEADER_POSITION,
            None,
            metadata | {"is_sound": tuple(self._sections) == FORMS.get(self._form)},
        )

    def _row(
        self, sort_key: tuple[int, int], chunk: str | None, header: dict | None
    ) -> dict:
        return {
            "document": self._document,
            "section": sort_key[0],
            "position": sort_key[1],
            "chunk": chunk,
            "head": header,
        }


def _iter_unit_ends(text: str) -> Iterator[np.ndarray]:
    """Yield the end offsets of the units in ``text``, scanning one fixed-size window at a time."""
    for start in range(0, len(text), _CHARS_PER_SCAN):
        window = f"{text[start : start + _CHARS_PER_SCAN + 1]} "[: _CHARS_PER_SCAN + 1]
        lowercased = np.frombuffer(window.encode("ascii", "replace"), np.uint8) | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        yield start + 1 + np.flatnonzero(~(is_letter[:-1] & is_letter[1:]))


def _unit_char_offsets(text: str, unit_counts: list[int]) -> dict[int, int]:
    """Map each of the ascending ``unit_counts`` to the character offset after that many units."""
    offsets, n_scanned = {0: 0}, 0
    for ends in _iter_unit_ends(text):
        window_counts = unit_counts[
            bisect_right(unit_counts, n_scanned) : bisect_right(
                unit_counts, n_scanned + len(ends)
            )
        ]
        offsets |= {count: int(ends[count - n_scanned - 1]) for count in window_counts}
        n_scanned += len(ends)
    return offsets


def _assemble_pieces(docs: DataFrame, policy: SplitPolicy) -> RDD:
    """Return ``((partition_key, document, position), piece)`` pairs, grouped by document and sorted in output order.

    The partition key does not depend on row order, so a retried task writes to the same partitions. It includes the
    input partition id, so identical rows from different tasks do not cause skew.
    """

    def to_keyed_pieces(row: tuple) -> Iterator[tuple]:
        partition_key, document, doc_id, text = row
        return (
            ((partition_key, document, position), piece)
            for position, piece in policy.pieces(doc_id, text)
        )

    ship_package(docs.sparkSession)
    # Partitions are sorted in Python, so size them by uncompressed bytes rather than by compressed file size.
    n_bytes = docs.agg(F.sum(octet_length(clean_text()))).first()[0] or 0
    n_partitions = max(
        partitions_for_input(docs), math.ceil(n_bytes / _BYTES_PER_PARTITION)
    )
    partition_key = F.hash("doc_id", "text", spark_partition_id())
    rows = docs.select(
        partition_key, _document(), col("doc_id").cast("long"), clean_text()
    )
    return rows.rdd.flatMap(to_keyed_pieces).repartitionAndSortWithinPartitions(
        n_partitions, itemgetter(0)
    )


def _iter_documents(
    pieces: Iterable[tuple],
) -> Iterator[tuple[int, Layout, Iterator[str]]]:
    """Yield the key, layout and output chunk iterator of each document in a sorted partition."""
    for document, group in groupby(pieces, lambda piece: piece[0][1]):
        values = map(itemgetter(1), group)
        yield document, next(values), values


def _sort_in_text_order(pieces: DataFrame) -> DataFrame:
    """Sort pieces into original text order. A document's pieces already share a partition, so no shuffle is needed."""
    return pieces.sortWithinPartitions("document", "section", "position")


def _iter_restored_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[str]]]:
    """Yield the header and text chunk iterator of each document in a partition sorted in text order."""
    for _, rows in groupby(iter_rows(batches), itemgetter("document")):
        yield next(rows)["head"], map(itemgetter("chunk"), rows)


def _document() -> Column:
    """Return a surrogate key for each row, since ids may be null or duplicated."""
    return monotonically_increasing_id().alias("document")


def _piece_schema(header_schema: str) -> str:
    return f"document long, section int, position long, chunk string, head struct<{header_schema}, is_sound boolean>"


def _to_dataframe(spark: SparkSession, rows: RDD, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema, verifySchema=False)


def _sha256(chunks: Iterable[str]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk.encode())
    return digest.hexdigest()
