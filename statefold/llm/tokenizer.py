"""Encode text as token ids using ``tokenizers`` or ``tiktoken`` vocabulary files."""

from __future__ import annotations

import base64
import json
import string
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from statefold.llm.arrays import bounds_from_lengths, slices_from_bounds, to_list
from statefold.llm.words import RaggedArray, WordCache, Words, pack_ids

# Pre-tokenization pattern that byte-level rank files expect before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_CALL = 2048
# tiktoken's regex engine overflows its stack on much longer runs, so ``regex`` splits those with the same pattern.
_MAX_TIKTOKEN_LENGTH = 10_000
_PROBE_TEXT = " It's  a\ttest, isn't it?\n\n(Of 12\r\x0b\x0cwords: e.g. these; no!) "

# Split before whitespace, and between a letter and sentence punctuation.
_SPLIT_TABLE = np.zeros((256, 256), bool)
_SPLIT_TABLE[np.ix_(range(0x21, 0x7F), list(string.whitespace.encode()))] = True
_SPLIT_TABLE[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True


@lru_cache(maxsize=2)
def get_tokenizer(definition: str) -> BatchTokenizer:
    """Return the tokenizer for a JSON ``definition``, cached per process so that tasks reuse its word cache."""
    return BatchTokenizer(definition)


@lru_cache(maxsize=2)
def get_rank_tokenizer(rank_file: bytes) -> RankTokenizer:
    """Return the tokenizer for the contents of a rank file, cached per process."""
    return RankTokenizer(rank_file)


class RankTokenizer:
    """Encodes full texts using a byte-level rank file, encoding each distinct word only once."""

    def __init__(self, rank_file: bytes):
        self._rank_file = rank_file
        self._library = self._encoding(SPLIT_PATTERN)
        self._cache = WordCache(
            lambda words: [pack_ids(self._encode_word(word)) for word in words]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._cache.tokens(Words.cut(texts, _SPLIT_TABLE))

    def _encode_word(self, word: str) -> list[int]:
        if len(word) <= _MAX_TIKTOKEN_LENGTH:
            return self._library.encode_ordinary(word)
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, word)
            for token in self._merger.encode_ordinary(piece)
        ]

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """An encoding that applies BPE merges to its whole input without pre-tokenization."""
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


class BatchTokenizer:
    """Encodes full texts without adding special tokens, padding or truncating.

    If a probe text shows that the tokenizer already splits on whitespace and sentence punctuation, texts are
    pre-split at those boundaries and each distinct word is encoded only once.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(
            json.dumps(json.loads(definition) | {"truncation": None, "padding": None})
        )
        self._cache = WordCache(self._encode_words)
        self._cuts = _SPLIT_TABLE.copy()
        if not self._encode_text(string.whitespace):
            # Only safe if whitespace yields no tokens. Otherwise a whitespace run must stay intact, and it might
            # start with a non-ASCII space.
            self._cuts[0x80:, list(string.whitespace.encode())] = True
        probe_tokens = self._cache.tokens(
            Words.cut(pa.array([_PROBE_TEXT]), self._cuts)
        )
        self._is_wordwise = probe_tokens.values.tobytes() == self._encode_text(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._is_wordwise:
            return self._cache.tokens(Words.cut(texts, self._cuts))
        encoded = [self._encode_text(text) for text in to_list(texts)]
        return RaggedArray(
            np.frombuffer(b"".join(encoded), "<i4"),
            bounds_from_lengths([len(ids) // 4 for ids in encoded]),
        )

    def _encode_text(self, text: str) -> bytes:
        return pack_ids(self._library.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded: list[bytes] = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            result = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(result.ids, "<i4").tobytes()
            encoded += [
                ids[span]
                for span in slices_from_bounds(
                    4 * np.searchsorted(result.word_ids, np.arange(len(batch) + 1))
                )
            ]
        return encoded
