"""Streaming byte-level BPE encoding and decoding that match the output of the ``tokenizers`` library.

The encoder consumes bytes in chunks with arbitrary boundaries. It emits a token once it is final: either its word
has ended, or the word continues beyond the merge list's lookahead. The decoder consumes ids and emits each
character once its last byte arrives. The state buffered between chunks is bounded by the vocabulary, so a task
needs only its input, its output and a fixed amount of working memory, regardless of text or word length.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from statefold.llm.arrays import buffers
from statefold.llm.documents import clean_text
from statefold.llm.merge_list import MergeList
from statefold.llm.tasks import Columns, with_computed_columns
from statefold.llm.word_splitter import WordSplitter
from statefold.llm.words import RaggedArray, WordCache, Words, pack_ids

# Vocabulary files map these bytes to the same code point, and all other bytes, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}

# Well-formed UTF-8: the valid range of each byte in a multi-byte sequence.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), _CONTINUATION_BYTES),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), _CONTINUATION_BYTES),
    (range(0xE1, 0xED), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xED, 0xEE), range(0x80, 0xA0), _CONTINUATION_BYTES),
    (range(0xEE, 0xF0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF0, 0xF1), range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF1, 0xF4), _CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    (range(0xF4, 0xF5), range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: continuations for leads, *continuations in _UTF8_SEQUENCES for lead in leads
}
_MAX_INCOMPLETE_BYTES = 3

# Number of bytes or ids fed to the encoder or decoder per call.
_CHUNK_SIZE = 1 << 20
_NO_ENDS = np.empty(0, np.int64)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text``. Null or empty text has no tokens, and special tokens get their own ids."""
    definition = read_tokenizer(tokenizer_path)

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": get_codec(definition).encode(texts).to_arrow()}

    return with_computed_columns(docs, clean_text(), encode_batch, "ids array<int>")


def decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = read_tokenizer(tokenizer_path)

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": get_codec(definition).decode(RaggedArray.from_arrow(ids))}

    ids = array_compact(coalesce(col("ids"), array()).try_cast("array<int>"))
    return with_computed_columns(docs, ids, decode_batch, "decoded string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add both ``ids`` and the text ``decoded`` from them, in one pass."""
    definition = read_tokenizer(tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> Columns:
        codec = get_codec(definition)
        ids = codec.encode(texts)
        return {"ids": ids.to_arrow(), "decoded": codec.decode(ids)}

    return with_computed_columns(
        docs, clean_text(), round_trip_batch, "ids array<int>, decoded string"
    )


def read_tokenizer(path: str) -> bytes:
    """Read the tokenizer JSON to ship with the tasks. Raises ValueError if the tokenizer is not supported."""
    definition = Path(path).read_bytes()
    get_codec(definition)
    return definition


@lru_cache(maxsize=2)
def get_codec(definition: bytes) -> BytePairCodec:
    """Return the codec for ``definition``, cached per process so that its word cache is reused across tasks."""
    return BytePairCodec(json.loads(definition))


class BytePairCodec:
    """Lookup tables for one tokenizer. Its truncation, padding and post-processing settings are ignored."""

    def __init__(self, definition: dict):
        _validate_byte_level_tokenizer(definition)
        model = definition["model"]
        vocabulary = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = MergeList(
            vocabulary,
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs],
        )
        self._added = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        self.splitter = WordSplitter(self._added)
        self.cache = WordCache(
            lambda words: [pack_ids(self.word_ids(word.encode())) for word in words]
        )

        id_to_bytes = {token_id: token for token, token_id in vocabulary.items()}
        id_to_bytes |= {
            token_id: _token_to_bytes(token.decode())
            for token, token_id in self._added.items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._surfaces = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array, portion: int = _CHUNK_SIZE) -> RaggedArray:
        """Stream all ``texts`` through one encoder in chunks of ``portion`` bytes."""
        offsets, data = buffers(texts)
        encoder = Encoder(self)
        ids = []
        bounds = []
        n_ids = 0
        for start in range(0, len(data) + 1, portion):
            ends = (
                offsets[slice(*np.searchsorted(offsets, [start, start + portion]))]
                - start
            )
            emitted, counts = encoder.feed(
                data[start : start + portion].tobytes(), ends
            )
            ids.append(emitted)
            bounds.append(n_ids + counts)
            n_ids += len(emitted)
        return RaggedArray(np.concatenate(ids), np.concatenate(bounds))

    def decode(self, ids: RaggedArray, portion: int = _CHUNK_SIZE) -> list[str]:
        """Stream all rows of ``ids`` through one decoder in chunks of ``portion`` ids."""
        decoder, texts = Decoder(self), []
        for row_ids in ids:
            parts = [
                decoder.feed(row_ids[start : start + portion])
                for start in range(0, len(row_ids), portion)
            ]
            texts.append("".join(parts) + decoder.finish())
        return texts

    def word_ids(self, word: bytes) -> list[int]:
        return [self._added[word]] if word in self._added else self.merges.encode(word)

    def spell(self, ids: np.ndarray) -> bytes:
        """Return the concatenated token bytes for ``ids``, skipping unknown ids."""
        indices = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        return buffers(self._surfaces.take(indices))[1].tobytes()


class Encoder:
    """Encodes a stream of UTF-8 texts into a stream of token ids."""

    def __init__(self, codec: BytePairCodec):
        self._codec = codec
        # Bytes not yet tokenized, preceded by a few already emitted bytes that the splitter needs as lookbehind.
        self._held, self._n_emitted = b"", 0

    @property
    def n_held(self) -> int:
        """Number of buffered bytes: less than the merge list's window plus twice the splitter's context."""
        return len(self._held)

    def feed(
        self, portion: bytes, text_ends: np.ndarray = _NO_ENDS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume a chunk and return the finalized ids, and how many of them precede each of ``text_ends``.

        Args:
            text_ends: The ascending offsets in ``portion`` at which a text ends.
        """
        codec = self._codec
        context = self._codec.splitter.context
        data = self._held + portion
        ends = text_ends + len(self._held)
        consumed = self._n_emitted
        text_start = int(ends.max(initial=0))
        stable_end = max(len(data) - context, text_start, consumed)
        word_bounds = codec.splitter.word_starts(data, ends)
        word_bounds = word_bounds[
            slice(*np.searchsorted(word_bounds, [consumed, stable_end], "right"))
        ]
        if text_start > word_bounds.max(initial=consumed):
            word_bounds = np.append(word_bounds, text_start)

        ids = np.empty(0, np.int32)
        counts = np.zeros(len(ends), np.int64)
        if len(word_bounds):
            # The first word may be partially emitted and start mid-character, so it bypasses the cache.
            head_ids = np.array(
                codec.word_ids(data[consumed : word_bounds[0]]), np.int32
            )
            tail_ids = codec.cache.tokens(_words(data, word_bounds, ends))
            ids = np.append(head_ids, tail_ids.values)
            counts = np.where(ends > consumed, len(head_ids) + tail_ids.bounds, 0)
            consumed = int(word_bounds[-1])
        stable_ids, n_bytes = codec.merges.stable_tokens(data[consumed:stable_end])
        buffer_start = max(text_start, consumed + n_bytes - context)
        self._held, self._n_emitted = (
            data[buffer_start:],
            consumed + n_bytes - buffer_start,
        )
        return np.append(ids, np.array(stable_ids, np.int32)), counts

    def finish(self) -> np.ndarray:
        """End the current text and return its remaining ids."""
        return self.feed(b"", np.zeros(1, np.int64))[0]


class Decoder:
    """Decodes a stream of token ids into text. Its only state is an incomplete character of at most three bytes."""

    def __init__(self, codec: BytePairCodec):
        self._codec, self._unfinished = codec, b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume ``ids`` and return the characters that they complete."""
        data = self._unfinished + self._codec.spell(ids)
        # A lead byte always resets the state machine, so the last few bytes alone determine the next state.
        expected, n_pending = [], 0
        for byte in data[-_MAX_INCOMPLETE_BYTES:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, [])
                n_pending = 1
        n_complete = len(data) - (n_pending if expected else 0)
        self._unfinished = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """End the current text. An incomplete trailing character is replaced with U+FFFD."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")


def _words(data: bytes, word_bounds: np.ndarray, text_ends: np.ndarray) -> Words:
    """Return the dictionary-encoded words between ``word_bounds``, with a row boundary at each of ``text_ends``."""
    words = pa.LargeStringArray.from_buffers(
        len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        RaggedArray(words.indices.to_numpy(), np.searchsorted(word_bounds, text_ends)),
    )


def _token_to_bytes(token: str) -> bytes:
    """Convert a vocabulary token to bytes. Tokens with characters outside the byte alphabet are encoded as UTF-8."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_byte_level_tokenizer(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or definition["normalizer"]
    ):
        raise ValueError("The tokenizer must be plain BPE without a normalizer")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "The tokenizer must split by the byte-level pattern and add no space"
        )
    if any(
        token[option]
        for token in definition["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError("Added tokens must match exactly as they are written")
