"""Estimate password strength as the minimum-cost segmentation into patterns that an attacker would try.

Costs are in bits (log2 of the number of guesses), so they are additive across segments. Pattern length is unbounded.
Words and dates are matched at every position. Repeats and keyboard walks are found once, as maximal spans, and the
dynamic programming pass prunes each span's start positions to those that can still be optimal.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise
from math import inf, log2
from typing import NamedTuple

# Common passwords and placeholder values, most likely first.
COMMON_WORDS = """
    password secret admin changeme example test default none null true false required optional redacted hidden
    placeholder dummy sample your my here token key api user root guest login welcome letmein master monkey dragon
    iloveyou sunshine princess football baseball shadow superman hunter trustno
""".split()

# US keyboard layout, unshifted and shifted. Each row starts half a key to the right of the one above.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")

# Maps uppercase letters and leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ4@31!05$7", "abcdefghijklmnopqrstuvwxyzaaeiiosst"
)

# Character classes and their sizes.
_ALPHABET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
# Date formats and the number of dates each can represent.
_DATE_PATTERNS = (
    (re.compile("(?:19|20)[0-9]{2}"), 200),
    (re.compile(rf"{_YEAR}([-./]?){_MONTH}\1{_DAY}"), 200 * 366),
    (re.compile(rf"{_DAY}([-./]?){_MONTH}\1{_YEAR}"), 200 * 366),
    (re.compile(rf"{_MONTH}([-./]?){_DAY}\1{_YEAR}"), 200 * 366),
)
_DATE_LENGTHS = (4, 6, 8, 10)

_KEY_POSITIONS = {
    key: (row, 2 * column + row, is_shifted)
    for is_shifted, rows in enumerate((KEY_ROWS, SHIFTED_KEY_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
# Per-segment overhead: the attacker also has to guess which of the five pattern kinds comes next.
_SEGMENT_BITS = log2(5)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int


class Guess(NamedTuple):
    bits: float
    segments: list[Segment]


@dataclass
class _PatternSpan:
    """A span ``first:last`` in which every substring of at least ``shortest`` characters matches pattern ``kind``.

    A substring costs ``log2(length) + entry(start) + exit(end)`` bits.
    """

    kind: str
    first: int
    last: int
    shortest: int
    entry: Callable[[int], float] = lambda _: 0.0
    exit: Callable[[int], float] = lambda _: 0.0
    _starts: list[tuple[float, int]] = field(default_factory=list)

    def cheapest(self, end: int, prefix_bits: float) -> tuple[float, str, int]:
        """Return the best ``(bits, kind, start)`` for each successive ``end``, given the cost up to the latest start."""
        latest_start = end - self.shortest
        base_bits = prefix_bits + self.entry(latest_start)
        # Prune starts dominated by a later one with a lower base cost, or by an earlier one that is already cheaper.
        candidates, self._starts, min_bits = (
            [
                *(item for item in self._starts if item[0] < base_bits),
                (base_bits, latest_start),
            ],
            [],
            inf,
        )
        for candidate_bits, start in candidates:
            if (bits := candidate_bits + log2(end - start)) < min_bits:
                self._starts.append((candidate_bits, start))
                min_bits = bits
        return min_bits + self.exit(end), self.kind, self._starts[-1][1]


class GuessModel:
    """Models an attacker whose dictionary is ``COMMON_WORDS`` followed by ``words``, most likely first."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = dict.fromkeys(word.lower() for word in (*COMMON_WORDS, *words))
        self._word_bits = {
            word: log2(rank) for rank, word in enumerate(ranked_words, start=1)
        }
        self._longest_word = max(map(len, ranked_words))

    def guess(self, value: str) -> Guess:
        """Find the cheapest segmentation of ``value`` into words, dates, repeats, keyboard walks and brute force."""
        bits_per_char = log2(
            sum(
                size
                for pattern, size in _ALPHABET_SIZES.items()
                if re.search(pattern, value)
            )
            or 1
        )
        normalised, spans_by_min_end, active_spans = (
            value.translate(_LEET_TRANSLATION),
            defaultdict(list),
            [],
        )
        for span in (*_find_keyboard_walks(value), *_find_repeats(value)):
            spans_by_min_end[span.first + span.shortest].append(span)
        best: list[tuple[float, str, int]] = [(0.0, "", 0)] + [(inf, "", 0)] * len(
            value
        )
        # Minimum cost of reaching the current position with a final brute-force segment, and that segment's start.
        best_brute = (inf, 0)
        for start in range(len(value)):
            prefix_bits = best[start][0] + _SEGMENT_BITS
            bits, brute_start = min(best_brute, (prefix_bits, start))
            best_brute = (bits + bits_per_char, brute_start)
            best[start + 1] = min(
                best[start + 1], (best_brute[0], "brute", brute_start)
            )
            for kind, end, bits in (
                *self._words(value, normalised, start),
                *_find_dates(value, start),
            ):
                best[end] = min(best[end], (prefix_bits + bits, kind, start))
            end = start + 1
            active_spans = [
                span
                for span in (*active_spans, *spans_by_min_end.pop(end, ()))
                if end <= span.last
            ]
            for span in active_spans:
                best[end] = min(
                    best[end],
                    span.cheapest(end, best[end - span.shortest][0] + _SEGMENT_BITS),
                )
        segments, end = [], len(value)
        while end:
            _, kind, start = best[end]
            segments.append(Segment(kind, start, end))
            end = start
        return Guess(best[-1][0], segments[::-1])

    def _words(
        self, value: str, normalised: str, start: int
    ) -> Iterator[tuple[str, int, float]]:
        for end in range(start + 2, min(len(value), start + self._longest_word) + 1):
            if (bits := self._word_bits.get(word := normalised[start:end])) is not None:
                original = value[start:end]
                variation_bits = (
                    1
                    if original == word.upper()
                    else sum(a != b for a, b in zip(original, word, strict=True))
                )
                yield "word", end, bits + variation_bits


def _find_dates(value: str, start: int) -> Iterator[tuple[str, int, float]]:
    ends = [start + length for length in _DATE_LENGTHS if start + length <= len(value)]
    for pattern, count in _DATE_PATTERNS:
        if pattern.match(value, start):
            yield from (
                ("date", end, log2(count))
                for end in ends
                if pattern.fullmatch(value, start, end)
            )


def _find_keyboard_walks(value: str) -> Iterator[_PatternSpan]:
    """Yield runs of adjacent keys. The cost covers the first key, the length, each turn and each shift toggle."""

    def get_move(pair: tuple[str, str]) -> tuple[tuple[int, int], bool] | None:
        a, b = map(_KEY_POSITIONS.get, pair)
        return (
            (step, a[2] != b[2])
            if a and b and (step := (b[0] - a[0], b[1] - a[1])) in _ADJACENT_KEY_OFFSETS
            else None
        )

    run_start = 0
    for is_walk, run in groupby(map(get_move, pairwise(value)), bool):
        moves = list(run)
        if is_walk and len(moves) > 1:
            yield _keyboard_walk_span(run_start, moves)
        run_start += len(moves)


def _keyboard_walk_span(
    walk_start: int, moves: list[tuple[tuple[int, int], bool]]
) -> _PatternSpan:
    turn_bits = log2(len(_ADJACENT_KEY_OFFSETS))
    move_bits = (
        (step != prev_step) * turn_bits + toggles_shift
        for (prev_step, _), (step, toggles_shift) in pairwise(moves)
    )
    cumulative_bits = list(accumulate(move_bits, initial=0.0))

    def entry_bits(start: int) -> float:
        return (
            log2(len(_KEY_POSITIONS))
            + turn_bits
            + moves[start - walk_start][1]
            - cumulative_bits[start - walk_start]
        )

    return _PatternSpan(
        "walk",
        walk_start,
        walk_start + len(moves) + 1,
        3,
        entry_bits,
        lambda end: cumulative_bits[end - walk_start - 2],
    )


def _find_repeats(value: str) -> Iterator[_PatternSpan]:
    """Yield tandem repeats: spans of at least one period that match the text one period earlier.

    Probing once per period length finds every such span. A span found for one period is skipped for its multiples.
    """
    reversed_value = value[::-1]
    size = len(value)
    covered_by_period = defaultdict(list)
    for period in range(1, size // 2 + 1):
        covered = sorted(covered_by_period.pop(period, ()), reverse=True)
        probe = period
        while probe < size:
            if covered and covered[-1][0] + period <= probe:
                probe = max(probe, covered.pop()[1])
                continue
            if value[probe] == value[probe - period]:
                start = probe - _common_prefix_length(
                    reversed_value, size - probe, size - probe + period
                )
                probe += _common_prefix_length(value, probe - period, probe)
                if probe - start >= max(period, 2):
                    yield _PatternSpan("repeat", start, probe, max(period, 2))
                    for multiple in range(
                        2 * period, (probe - start + period) // 2 + 1, period
                    ):
                        covered_by_period[multiple].append((start - period, probe))
            probe += period


def _common_prefix_length(value: str, left: int, right: int) -> int:
    """Return the length of the longest common prefix of ``value[left:]`` and ``value[right:]``, for ``left < right``."""

    def has_mismatch(length: int) -> bool:
        return (
            right + length > len(value)
            or value[left : left + length] != value[right : right + length]
        )

    upper_bound = 1
    while not has_mismatch(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=has_mismatch)
        - 1
    )
