"""Byte-level BPE merge rules and the lookahead needed to apply them to a stream.

Consider applying the rules in order to a text and to the same text with an arbitrary suffix. Initially the two
tokenisations agree up to the end of the text. A rule ``left + right`` moves that boundary back by one ``left``, and
only if the token just after the boundary is ``right`` in one of them. That token is then ``left`` or a token merged
from it. Following these chains through the merge list bounds how far the boundary can move: the *lookahead*. See
Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), for why such a bound exists.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

# Ratio of the window size to the overlap that must be merged again in the next window.
_WINDOW_FACTOR = 8


class MergeList:
    """BPE ``merges`` in priority order, over a ``vocabulary`` that contains all 256 single-byte tokens.

    Raises ValueError if a token is used by one merge and produced by a later one, since the lookahead bound may not
    hold in that case.

    Attributes:
        lookahead: Number of bytes that must be known after a token before it is final.
        window: Maximum number of bytes merged at once.
    """

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        self._byte_ids = [vocabulary[bytes([byte])] for byte in range(256)]
        self._base = max(vocabulary.values()) + 1
        self._ranks = {
            vocabulary[left] * self._base + vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._results = [vocabulary[left + right] for left, right in merges]
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.window = _WINDOW_FACTOR * (self.lookahead + max(self._lengths.values()))

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids of a complete word of any length."""
        ids, consumed = self.stable_tokens(word)
        return ids + self.merge(word[consumed:])

    def stable_tokens(self, prefix: bytes) -> tuple[list[int], int]:
        """Return leading token ids common to all words that start with ``prefix``, and the number of bytes consumed.

        Fewer than ``window`` bytes are left unconsumed.
        """
        ids, consumed = [], 0
        while (end := consumed + self.window) <= len(prefix):
            for token in self.merge(prefix[consumed:end]):
                if consumed + self._lengths[token] > end - self.lookahead:
                    break
                ids.append(token)
                consumed += self._lengths[token]
        return ids, consumed

    def merge(self, data: bytes) -> list[int]:
        """Tokenise ``data`` as a complete input, applying merges in rank order and breaking ties from left to right."""
        get_rank = self._ranks.get
        base = self._base
        size = len(data)
        tokens: list[int | None] = [self._byte_ids[byte] for byte in data]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = (get_rank(left * base + right) for left, right in pairwise(tokens))
        heap = [
            (rank, pos, pos + 2) for pos, rank in enumerate(ranks) if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos, end = heapq.heappop(heap)
            if (
                tokens[pos] is None
                or next_pos[pos] >= end
                or next_pos[next_pos[pos]] != end
            ):
                continue
            tokens[next_pos[pos]], next_pos[pos], prev_pos[end] = None, end, pos
            tokens[pos] = token = self._results[rank]
            if (
                pos
                and (rank := get_rank(tokens[prev_pos[pos]] * base + token)) is not None
            ):
                heapq.heappush(heap, (rank, prev_pos[pos], end))
            if (
                end < size
                and (rank := get_rank(token * base + tokens[end])) is not None
            ):
                heapq.heappush(heap, (rank, pos, next_pos[end]))
        return [token for token in tokens if token is not None]


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return an upper bound on the number of trailing bytes whose tokens can change when more text is appended."""
    # For each token, how far from the end of the text it can start if it is the first unstable token.
    max_distance: dict[bytes, int] = {}
    used_tokens: set[bytes] = set()
    for left, right in merges:
        if (token := left + right) in used_tokens:
            raise ValueError(
                f"The token {token!r} is merged with another before it is made"
            )
        used_tokens |= {left, right}
        max_distance[left] = max(
            max_distance.get(left, 0), len(left) + max_distance.get(right, 0)
        )
        max_distance[token] = max(max_distance.get(token, 0), max_distance[left])
    return max(max_distance.values(), default=0)
