"""Pure-Python reference algorithms, without digests or Spark. Edges are ``(src, label, dst)`` tuples."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

HEADER_PATTERN = re.compile(
    r"\s*des\s*\(\s*(\d+)\s*,\s*(\d+)\s*,\s*(\d+)\s*\)\s*", re.ASCII
)
EDGE_PATTERN = re.compile(
    r'\s*\(\s*(\d+)\s*,\s*(?:"(.*)"|([^",]*?))\s*,\s*(\d+)\s*\)\s*',
    re.ASCII | re.DOTALL,
)


def parse_line(text):
    """Return the kind of an AUT line and its three fields, or ``None`` if it has no fields."""
    if (match := HEADER_PATTERN.fullmatch(text)) and all(
        int(number) < 2**63 for number in match.groups()
    ):
        return "header", tuple(map(int, match.groups()))
    if (match := EDGE_PATTERN.fullmatch(text)) and max(
        int(match[1]), int(match[4])
    ) < 2**63:
        return "edge", (
            int(match[1]),
            match[3] if match[2] is None else match[2],
            int(match[4]),
        )
    return ("blank" if re.fullmatch(r"\s*", text, re.ASCII) else "malformed"), None


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def build_adjacency(edges):
    return group_by_key((src, (label, dst)) for src, label, dst in edges)


def map_to_min_key(values):
    """Map each key to the smallest key with an equal value."""
    min_keys = {}
    return {key: min_keys.setdefault(values[key], key) for key in sorted(values)}


def refinement_history(states, signature_fn, initial_key=lambda state: 0):
    """Return every partition from the initial one up to the first repeat, refining by ``signature_fn(state, blocks)``."""
    history = [map_to_min_key({state: initial_key(state) for state in states})]
    while len(history) < 2 or history[-1] != history[-2]:
        blocks = history[-1]
        history.append(
            map_to_min_key(
                {
                    state: (blocks[state], frozenset(signature_fn(state, blocks)))
                    for state in states
                }
            )
        )
    return history


def strong_refinement_history(states, edges, initial_key=lambda state: 0):
    adjacency = build_adjacency(edges)
    return refinement_history(
        states,
        lambda state, blocks: {(label, blocks[dst]) for label, dst in adjacency[state]},
        initial_key,
    )


def strong_classes(states, edges, initial_key=lambda state: 0):
    return strong_refinement_history(states, edges, initial_key)[-1]


def lumping_classes(states, edges):
    adjacency = build_adjacency(edges)

    def get_move_probabilities(state, blocks):
        counts = Counter((label, blocks[dst]) for label, dst in adjacency[state])
        return {
            (move, Fraction(count, len(adjacency[state])))
            for move, count in counts.items()
        }

    return refinement_history(states, get_move_probabilities)[-1]


def tau_closure(states, edges):
    tau_successors = group_by_key(
        (src, dst) for src, label, dst in edges if label == "tau"
    )
    return {
        state: set(distances([state], tau_successors.__getitem__)) for state in states
    }


def branching_classes(states, edges):
    adjacency = build_adjacency(edges)
    closure = tau_closure(states, edges)

    def compute_signature(state, blocks):
        inert_states = [
            other for other in closure[state] if blocks[other] == blocks[state]
        ]
        return {
            (label, blocks[dst])
            for other in inert_states
            for label, dst in adjacency[other]
        } - {("tau", blocks[state])}

    return refinement_history(states, compute_signature)[-1]


def divergence_classes(states, edges):
    """Return each state's block and whether it diverges (has an infinite inert path), following the definition."""
    adjacency = build_adjacency(edges)
    closure_cache = {}

    def compute_signature(state, blocks):
        if id(blocks) not in closure_cache:
            closure_cache[id(blocks)] = tau_closure(
                states, [e for e in edges if blocks[e[0]] == blocks[e[2]]]
            )
        closure = closure_cache[id(blocks)]
        steps = [
            (via, label, dst) for via in closure[state] for label, dst in adjacency[via]
        ]
        divergence_marker = {
            None for via, label, dst in steps if label == "tau" and via in closure[dst]
        }
        return {(label, blocks[dst]) for _, label, dst in steps} - {
            ("tau", blocks[state])
        } | divergence_marker

    history = refinement_history(states, compute_signature)
    return {
        state: (block, None in compute_signature(state, history[-1]))
        for state, block in history[-1].items()
    }


def weak_transitions(states, edges):
    adjacency = build_adjacency(edges)
    closure = tau_closure(states, edges)
    tau_edges = {(state, "tau", other) for state in states for other in closure[state]}
    return tau_edges | {
        (src, label, end)
        for src, _, via in tau_edges
        for label, dst in adjacency[via]
        for end in closure[dst]
    }


def greatest_fixpoint(pairs, predicate):
    """Remove the pairs that fail ``predicate(s, t, relation)`` until the relation stops changing."""
    relation = set(pairs)
    while rejected := {pair for pair in relation if not predicate(*pair, relation)}:
        relation -= rejected
    return relation


def classes_by_definition(states, edges, kind):
    """Compute strong, weak or branching bisimilarity from its definition as the largest bisimulation relation."""
    adjacency = build_adjacency(edges)
    closure = tau_closure(states, edges)
    candidate_moves = (
        build_adjacency(weak_transitions(states, edges))
        if kind == "weak"
        else adjacency
    )

    def has_matching_move(s, label, dst, t, relation):
        if kind == "branching" and label == "tau" and (dst, t) in relation:
            return True
        sources = (
            [via for via in closure[t] if (s, via) in relation]
            if kind == "branching"
            else [t]
        )
        return any(
            label == other and (dst, end) in relation
            for via in sources
            for other, end in candidate_moves[via]
        )

    def all_moves_match(s, t, relation):
        return all(
            has_matching_move(a, *move, b, relation)
            for a, b in ((s, t), (t, s))
            for move in adjacency[a]
        )

    return {
        state: min(others)
        for state, others in group_by_key(
            greatest_fixpoint(product(states, states), all_moves_match)
        ).items()
    }


def quotient(edges, blocks):
    return {(blocks[src], label, blocks[dst]) for src, label, dst in edges}


def dense_ranks(values, start=0):
    return {value: rank for rank, value in enumerate(sorted(set(values)), start)}


def distances(seeds, successors):
    distance = dict.fromkeys(seeds, 0)
    queue = list(distance)
    for node in queue:
        for neighbor in successors(node):
            if neighbor not in distance:
                distance[neighbor] = distance[node] + 1
                queue.append(neighbor)
    return distance


def forward_distances(seeds, edges):
    return distances(
        seeds, group_by_key((src, dst) for src, _, dst in edges).__getitem__
    )


def backward_distances(seeds, edges):
    return distances(
        seeds, group_by_key((dst, src) for src, _, dst in edges).__getitem__
    )


def inevitable_states(goals, edges):
    """Return the states from which every maximal path reaches a goal state."""
    adjacency, inevitable = build_adjacency(edges), set(goals)
    while (
        new_states := {
            state
            for state, moves in adjacency.items()
            if all(dst in inevitable for _, dst in moves)
        }
        - inevitable
    ):
        inevitable |= new_states
    return inevitable


def strongly_connected_components(states, edges):
    """Map each state to the smallest state in its strongly connected component, using Kosaraju's algorithm."""
    successors = group_by_key((s, d) for s, _, d in edges)
    predecessors = group_by_key((d, s) for s, _, d in edges)
    postorder = []
    visited = set()
    stack = [(state, False) for state in states]
    while stack:
        state, is_expanded = stack.pop()
        if is_expanded:
            postorder.append(state)
        elif state not in visited:
            visited.add(state)
            stack += [
                (state, True),
                *((neighbor, False) for neighbor in successors[state]),
            ]
    roots = {}
    for root in reversed(postorder):
        if root not in roots:
            roots |= dict.fromkeys(
                distances(
                    [root],
                    lambda state: [s for s in predecessors[state] if s not in roots],
                ),
                root,
            )
    return map_to_min_key(roots)


def explore(start, get_moves):
    """Return the states and edges reachable from ``start``; ``get_moves(state)`` is a set of ``(label, target)``."""
    states = distances([start], lambda state: [dst for _, dst in get_moves(state)])
    return set(states), {
        (state, *move) for state in states for move in get_moves(state)
    }


def subset_moves(adjacency, subset):
    return {
        label: frozenset(targets)
        for label, targets in group_by_key(
            move for s in subset for move in adjacency[s]
        ).items()
    }


def follow_trace(adjacency, start_states, trace):
    """Return the set of states reached after each executable prefix of ``trace``, including the empty prefix."""
    state_sets = [frozenset(start_states)]
    for label in trace:
        if not (next_states := subset_moves(adjacency, state_sets[-1]).get(label)):
            break
        state_sets.append(next_states)
    return state_sets


def parse_formula(text, pos=0):
    """Parse a modal formula into ``(predicate, depth, end)``; ``predicate(state, adjacency)`` uses label ids."""
    if text[pos] == "T":
        return (lambda state, adjacency: True), 0, pos + 1
    if text[pos] == "!":
        inner, depth, end = parse_formula(text, pos + 1)
        return (lambda state, adjacency: not inner(state, adjacency)), depth, end
    if text[pos] == "<":
        close_pos = text.index(">", pos)
        label_id, (inner, depth, end) = int(text[pos + 1 : close_pos]), parse_formula(
            text, close_pos + 1
        )
        return (
            (
                lambda state, adjacency: any(
                    n == label_id and inner(dst, adjacency)
                    for n, dst in adjacency[state]
                )
            ),
            depth + 1,
            end,
        )
    left, left_depth, operator_pos = parse_formula(text, pos + 1)
    right, right_depth, end = parse_formula(text, operator_pos + 1)
    assert text[pos] + text[operator_pos] + text[end] == "(&)"
    return (
        (lambda state, adjacency: left(state, adjacency) and right(state, adjacency)),
        max(left_depth, right_depth),
        end + 1,
    )
