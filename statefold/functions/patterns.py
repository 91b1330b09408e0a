"""Regular expressions over sequences of action labels.

``.`` matches any action, ``[x y]`` any listed action and ``[^x y]`` any unlisted action. A space denotes concatenation,
``|`` alternation and ``*`` zero or more repetitions; parentheses group. Any other token is a literal action name.
"""

from __future__ import annotations

import re
from collections import deque
from typing import NamedTuple

_TOKEN = re.compile(r"\[[^][]*\]|[^][()|* ]+|[^ ]")
# Sentinel position that marks the end of the pattern.
_END = -1


class ActionSet(NamedTuple):
    """Matches the actions in ``names`` or, if ``negated``, all other actions."""

    names: frozenset[str]
    negated: bool


class Automaton(NamedTuple):
    """An NFA with nodes numbered from 0, the start node. ``steps[node]`` lists its ``(action set, target)`` transitions."""

    steps: list[list[tuple[ActionSet, int]]]
    accepting: set[int]


class _Fragment(NamedTuple):
    """A parsed subexpression: whether it matches the empty sequence, and its sets of first and last positions."""

    optional: bool
    first: set[int]
    last: set[int]


def compile_pattern(pattern: str) -> Automaton:
    """Compile ``pattern`` into an NFA. Raises ``ValueError`` if the pattern is malformed.

    Each node is a follow set: the pattern positions that can match next. There is at most one node per action set,
    plus the start node.
    """
    tokens = deque([*_TOKEN.findall(pattern), ""])
    action_sets: list[ActionSet] = []
    follow_sets: list[set[int]] = []

    def update_follow_sets(last: set[int], first: set[int]) -> None:
        for position in last:
            follow_sets[position] |= first

    def parse_alternation(terminator: str) -> _Fragment:
        left = parse_sequence()
        if (token := tokens.popleft()) == terminator:
            return left
        if token != "|":
            raise ValueError(f"The parentheses of {pattern!r} do not match")
        right = parse_alternation(terminator)
        return _Fragment(
            left.optional or right.optional,
            left.first | right.first,
            left.last | right.last,
        )

    def parse_sequence() -> _Fragment:
        optional, first, last = True, set(), set()
        while tokens[0] not in ("|", ")", ""):
            fragment = parse_repetition()
            update_follow_sets(last, fragment.first)
            first = first | fragment.first if optional else first
            last = last | fragment.last if fragment.optional else fragment.last
            optional &= fragment.optional
        return _Fragment(optional, first, last)

    def parse_repetition() -> _Fragment:
        fragment = (
            parse_alternation(")")
            if (token := tokens.popleft()) == "("
            else parse_action_set(token)
        )
        while tokens[0] == "*":
            tokens.popleft()
            update_follow_sets(fragment.last, fragment.first)
            fragment = fragment._replace(optional=True)
        return fragment

    def parse_action_set(token: str) -> _Fragment:
        if token in ("*", "[", "]"):
            raise ValueError(f"Unexpected {token!r} in {pattern!r}")
        spec = (
            "^"
            if token == "."
            else token[1:-1] if token.startswith("[") else f" {token}"
        )
        action_sets.append(
            ActionSet(
                frozenset(spec.removeprefix("^").split(" ")) - {""},
                spec.startswith("^"),
            )
        )
        follow_sets.append(set())
        return _Fragment(False, {len(action_sets) - 1}, {len(action_sets) - 1})

    root = parse_alternation("")
    update_follow_sets(root.last, {_END})
    nodes = list(
        dict.fromkeys(
            map(
                frozenset,
                [root.first | {_END} if root.optional else root.first, *follow_sets],
            )
        )
    )
    transitions = [
        [
            (action_sets[position], nodes.index(follow_sets[position]))
            for position in sorted(node - {_END})
        ]
        for node in nodes
    ]
    return Automaton(
        transitions, {node_id for node_id, node in enumerate(nodes) if _END in node}
    )
