"""Find the word boundaries of byte-level BPE pre-tokenization using only a few neighbouring characters.

A word is a run of letters, digits or other symbols with an optional leading space; an English contraction; or a run
of whitespace, excluding its last character if more text follows. Added tokens are separate words and act as text
boundaries on both sides. Unlike a regex that matches whole words, these rules need only bounded context, so they can
be applied to a stream.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import product

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form one word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "0", _SIGN: "!"}
_NUM_CODE_POINTS = 0x110000
# A boundary depends on at most four characters before it and two after, each up to four bytes long.
_CHARACTER_CONTEXT = 20


class WordSplitter:
    """Finds word boundaries in UTF-8 text. Raises ValueError if two occurrences of ``added_tokens`` could overlap.

    Attributes:
        context: Maximum distance, in bytes, at which surrounding text can affect a boundary.
    """

    def __init__(self, added_tokens: Collection[bytes]):
        for a, b in product(added_tokens, added_tokens):
            if (a != b and a in b) or any(
                a.endswith(b[:size]) for size in range(1, len(b))
            ):
                raise ValueError(f"The added tokens {a!r} and {b!r} can overlap")
        self._added = (
            re.compile(b"|".join(map(re.escape, added_tokens)))
            if added_tokens
            else None
        )
        self._classes = np.full(_NUM_CODE_POINTS, _UNSEEN, np.uint8)
        self.context = _CHARACTER_CONTEXT + max(map(len, added_tokens), default=0)

    def word_starts(self, data: bytes, text_ends: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word starts in ascending order. ``data`` may begin and end mid-character."""
        byte_offsets, code_points = _decode_code_points(data)
        added_spans = (
            [match.span() for match in self._added.finditer(data)]
            if self._added
            else []
        )
        added_spans = np.searchsorted(
            byte_offsets, np.array(added_spans, np.int64).reshape(-1, 2)
        )
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[
            np.concatenate(
                [
                    [0, len(code_points)],
                    np.searchsorted(byte_offsets, text_ends),
                    added_spans.ravel(),
                ]
            )
        ] = True

        classes = self._classes_of(code_points)
        is_whitespace = classes == _BLANK
        is_word_start = is_text_start.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_start[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in added_spans.tolist():
            is_word_start[start + 1 : end] = False
        return byte_offsets[is_word_start[:-1]]

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters with one cached ``tokenizers`` lookup each, as Unicode versions disagree on letters."""
        classes = self._classes[code_points]
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[classes == _UNSEEN]).tolist():
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(code))) == 1
            )
            self._classes[code] = next(matches, _BLANK)
        return self._classes[code_points]


def _decode_code_points(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and code point of each complete character."""
    code_points = np.frombuffer(data.decode(errors="ignore").encode("utf-32-le"), "<u4")
    return (
        np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            : len(code_points)
        ],
        code_points,
    )
