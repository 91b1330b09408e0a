"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Each word is first split into characters. Adjacent pairs that form a piece are pushed onto a priority queue ordered
by piece score; the best pair is merged, and the resulting pairs with its neighbors are pushed in turn. Word
boundaries fall between characters that are never adjacent in any piece. No merge can cross such a boundary, so a
worker only needs to encode each distinct word once.

The ``sentencepiece`` library provides the vocabulary and is used to validate every Arrow batch: each newly encoded
word is checked, as is one full text out of every ``check_every``. Any mismatch fails the job.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from statefold.llm.arrays import buffers, slices_from_bounds
from statefold.llm.documents import clean_text
from statefold.llm.tasks import Columns, with_computed_columns
from statefold.llm.words import RaggedArray, WordCache, Words, pack_ids

_SPACE_MARK = "▁"
# Sentinel character that never merges. It separates a word from the dummy prefix space added by the library.
_BARRIER = "\x01"
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class LibraryMismatchError(RuntimeError):
    """Raised when a result does not match the output of the sentencepiece library."""


def encode(docs: DataFrame, model_path: str, check_every: int = 64) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` without BOS or EOS. Null or empty text yields an empty array."""
    model = read_model(model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": get_codec(model).encode(texts, check_every).to_arrow()}

    return with_computed_columns(docs, clean_text(), encode_batch, "ids array<int>")


def decode(docs: DataFrame, model_path: str, check_every: int = 64) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null arrays and elements are ignored; an unknown id fails the job."""
    model = read_model(model_path)

    def decode_batch(ids: pa.Array) -> Columns:
        return {
            "decoded": get_codec(model).decode(RaggedArray.from_arrow(ids), check_every)
        }

    ids = array_compact(coalesce(col("ids"), array()).cast("array<int>"))
    return with_computed_columns(docs, ids, decode_batch, "decoded string")


def round_trip(docs: DataFrame, model_path: str, check_every: int = 64) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass. The round trip is lossless except that U+2581 decodes as a space."""
    model = read_model(model_path)

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = get_codec(model).encode(texts, check_every)
        return {
            "ids": ids.to_arrow(),
            "decoded": get_codec(model).decode(ids, check_every),
        }

    return with_computed_columns(
        docs, clean_text(), round_trip_batch, "ids array<int>, decoded string"
    )


def read_model(path: str) -> bytes:
    """Read the serialized model so it can be sent with the tasks. Raises ValueError if the model is unsupported."""
    model = Path(path).read_bytes()
    get_codec(model)
    return model


@lru_cache(maxsize=2)
def get_codec(model: bytes) -> PieceCodec:
    """Return the codec for ``model``, cached per process so that its word cache is reused across tasks."""
    return PieceCodec(model)


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        self.is_byte = np.array(processor.is_byte(ids))
        self._is_control = np.array(processor.is_control(ids))
        normal_ids = [
            i
            for i in ids
            if not (self.is_byte[i] or self._is_control[i] or i == processor.unk_id())
        ]
        self._costs = {pieces[i]: -processor.get_score(i) for i in normal_ids}
        self._ids = {pieces[i]: pack_ids([i]) for i in normal_ids}
        self._byte_ids = [
            pack_ids([processor.piece_to_id(f"<0x{byte:02X}>")]) for byte in range(256)
        ]
        self._require_supported()

        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, _CONTINUATION_BYTES] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._cuts[pair] = False

        surfaces = [
            bytes.fromhex(piece[3:5]) if self.is_byte[i] else b""
            for i, piece in enumerate(pieces)
        ]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._starts_word = np.zeros(len(ids), bool)
        for i in normal_ids:
            surfaces[i], self._starts_word[i] = pieces[i].encode(), pieces[
                i
            ].startswith(" ")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, check_every: int) -> RaggedArray:
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        prefixed = pc.binary_join_element_wise(
            empty, pc.replace_substring(texts, _SPACE_MARK, " "), space
        )
        ids = self._cache.tokens(
            Words.cut(pc.if_else(pc.equal(texts, empty), empty, prefixed), self._cuts)
        )
        for text, row_ids in zip(
            texts[::check_every].to_pylist(),
            islice(ids, 0, None, check_every),
            strict=True,
        ):
            if row_ids.tolist() != self._library.encode(text):
                raise LibraryMismatchError(
                    f"A text of {len(text)} characters is encoded differently"
                )
        return ids

    def decode(self, ids: RaggedArray, check_every: int) -> list[str]:
        offsets, data = buffers(self._surfaces.take(ids.values))
        has_control = ids.totals(self._is_control) > 0
        texts = []
        for row, row_slice in enumerate(slices_from_bounds(ids.bounds)):
            row_ids, bounds = ids.values[row_slice], [row_slice.start, row_slice.stop]
            if has_control[row]:
                # A control token produces no output, but the bytes on either side must not combine into one character.
                bounds[1:1] = (
                    row_slice.start + np.flatnonzero(self._is_control[row_ids])
                ).tolist()
                row_ids = row_ids[~self._is_control[row_ids]]
            text = "".join(
                _decode_utf8_lossy(data[segment].tobytes())
                for segment in slices_from_bounds(offsets[bounds])
            )
            texts.append(
                text[1:] if len(row_ids) and self._starts_word[row_ids[0]] else text
            )
            if row % check_every == 0 and texts[-1] != (
                self._library.decode(ids.values[row_slice].tolist()) or ""
            ):
                raise LibraryMismatchError(
                    f"A list of {len(row_ids)} ids is decoded differently"
                )
        return texts

    def merge(self, word: str) -> list[str]:
        """Apply BPE merges to ``word`` and return its symbols. Higher scores merge first; ties go left to right."""
        symbols = list(word)
        end = len(word)
        get_cost = self._costs.get
        previous = list(range(-1, end))
        heap = [
            (cost, i, i + 1, i + 2)
            for i in range(end - 1)
            if (cost := get_cost(word[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, right, stop = heapq.heappop(heap)
            if (
                left + len(symbols[left]) != right
                or right + len(symbols[right]) != stop
            ):
                continue
            symbols[left], symbols[right], previous[stop] = word[left:stop], "", left
            if left and (cost := get_cost(word[previous[left] : stop])) is not None:
                heapq.heappush(heap, (cost, previous[left], left, stop))
            if (
                stop < end
                and (cost := get_cost(symbols[left] + symbols[stop])) is not None
            ):
                heapq.heappush(heap, (cost, left, stop, stop + len(symbols[stop])))
        return [symbol for symbol in symbols if symbol]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = [
            b"".join([self._ids.get(s) or self._fallback(s) for s in self.merge(word)])
            for word in words
        ]
        reference_ids = self._library.encode(
            [_BARRIER + word for word in words], num_threads=1
        )
        prefix = pack_ids(self._library.encode(_BARRIER))
        for word, actual, expected in zip(words, encoded, reference_ids, strict=True):
            if prefix + actual != pack_ids(expected):
                raise LibraryMismatchError(
                    f"A word of {len(word)} characters is encoded differently"
                )
        return encoded

    def _fallback(self, symbol: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in symbol.encode())

    def _require_supported(self) -> None:
        probe = " A  ﬁ\n"
        if self._library.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "The model must leave text as it is, apart from one added space"
            )
        if self.is_byte.sum() != 256:
            raise ValueError("The model must have byte fallback")


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
