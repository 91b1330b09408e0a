"""Tests that patterns follow Python regex semantics and that the search finds the shortest matching paths."""

import re
from itertools import product

import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from statefold.functions.patterns import compile_pattern

COMBINATOR_STRATEGY = strategies.sampled_from(["{} {}", "{}|{}", "({})*", "({}) {}"])
PATTERN_STRATEGY = strategies.recursive(
    strategies.sampled_from(["a", "b", ".", "[^a]", "[a c]", "[^a b]", "()"]),
    lambda subpatterns: strategies.builds(
        str.format, COMBINATOR_STRATEGY, subpatterns, subpatterns
    ),
    max_leaves=8,
)


def get_next_nodes(automaton, node, action):
    return {
        next_node
        for actions, next_node in automaton.steps[node]
        if (action in actions.names) != actions.negated
    }


def accepts(automaton, actions):
    nodes = {0}
    for action in actions:
        nodes = {
            next_node
            for node in nodes
            for next_node in get_next_nodes(automaton, node, action)
        }
    return bool(nodes & automaton.accepting)


def extract_action(label):
    return re.split("[( ]", label)[0]


@settings(deadline=None)
@for_all(PATTERN_STRATEGY)
def test_automaton_accepts_same_words_as_regex(pattern):
    automaton = compile_pattern(pattern)
    regex = re.compile(pattern.replace(" ", ""))
    for word in (word for length in range(5) for word in product("abc", repeat=length)):
        assert accepts(automaton, word) == bool(regex.fullmatch("".join(word)))


@pytest.mark.parametrize("pattern", ["(a", "a)", "* a", "a|*", "[a", "a]"])
def test_rejects_malformed_pattern(pattern):
    with pytest.raises(ValueError, match=re.escape(repr(pattern))):
        compile_pattern(pattern)
