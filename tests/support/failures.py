"""Reference implementation of failures-divergences refinement, based on the set of states each trace reaches."""

from __future__ import annotations

from tests.support import plain

VIOLATION_KINDS = ["trace", "divergence", "refusal"]


class ReferenceSystem:
    def __init__(self, model):
        self.out = plain.build_adjacency(model.edges)
        self.reach = plain.tau_closure(model.states, model.edges)
        self.start = frozenset(self.reach[model.initial])
        self.cyclic = {
            src
            for src, label, dst in model.edges
            if label == "tau" and src in self.reach[dst]
        }

    def moves(self, states):
        transitions = plain.subset_moves(self.out, states).items()
        return {
            label: frozenset().union(*map(self.reach.get, targets))
            for label, targets in transitions
            if label != "tau"
        }

    def offers(self, states):
        return [
            enabled_labels
            for state in states
            if "tau" not in (enabled_labels := {label for label, _ in self.out[state]})
        ]


class ReferenceRefinementChecker:
    def __init__(self, left, right):
        self.left = ReferenceSystem(left)
        self.right = ReferenceSystem(right)
        self.start = self.left.start, self.right.start

    def moves(self, product_state):
        left_states, right_states = product_state
        right_moves = self.right.moves(right_states)
        left_moves = (
            self.left.moves(left_states)
            if right_states and not right_states & self.right.cyclic
            else {}
        )
        return {
            label: (targets, right_moves.get(label, frozenset()))
            for label, targets in left_moves.items()
        }

    def after(self, trace):
        product_state = self.start
        for label in trace:
            product_state = self.moves(product_state)[label]
        return product_state

    def violation(self, product_state):
        left_states, right_states = product_state
        right_acceptances = self.right.offers(right_states)
        has_refusal_violation = any(
            not any(required <= offered for required in right_acceptances)
            for offered in self.left.offers(left_states)
        )
        violations = [
            kind
            for kind, is_violated in zip(
                VIOLATION_KINDS,
                (
                    not right_states,
                    left_states & self.left.cyclic,
                    has_refusal_violation,
                ),
            )
            if is_violated
        ]
        return (
            violations[0]
            if violations and not right_states & self.right.cyclic
            else None
        )

    def shortest_violation(self):
        trace_lengths = plain.distances(
            [self.start], lambda product_state: self.moves(product_state).values()
        )
        violations = [
            (length, kind)
            for product_state, length in trace_lengths.items()
            if (kind := self.violation(product_state))
        ]
        return min(
            violations,
            key=lambda violation: (violation[0], VIOLATION_KINDS.index(violation[1])),
            default=(None, None),
        )
