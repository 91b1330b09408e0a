"""Find the paths whose actions match a regular expression; see ``statefold.functions.patterns`` for the syntax.

The product of the system and the automata is never built. Instead, each state stores one value per automaton node:
the shortest distance from there to a match. A single backward search over the system's edges updates them all.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    create_map,
    explode,
    expr,
    least,
    lit,
    substring_index,
    when,
)

from statefold.functions.patterns import ActionSet, Automaton, compile_pattern
from statefold.model import Lts, join_state_columns
from statefold.plans.checkpoints import materialize
from statefold.plans.frontier import follow_pointers
from statefold.plans.routing import Routes

# An automaton node, identified by (scenario name, node index).
Node = tuple[str, int]


@dataclass(frozen=True)
class ScenarioSearch:
    """The result of ``search_scenarios``.

    Attributes:
        distances: ``state, to_go``, where ``to_go`` holds the distance to a match for each of ``nodes``. An element
            is null if no path leads to a match.
    """

    lts: Lts
    automata: Mapping[str, Automaton]
    nodes: list[Node]
    distances: DataFrame

    @property
    def matches(self) -> DataFrame:
        """``scenario, state, n_steps`` for each state that starts a matching path, with the shortest path length."""
        return self._starts.select("scenario", "state", "n_steps")

    def executions(self) -> DataFrame:
        """Return ``scenario, start, step_no, src, label, dst``: one shortest matching path from each initial state.

        A state that matches with the empty path has no rows.
        """
        edges = self.lts.rows
        starts = join_state_columns(
            self._starts, "state", self.lts.initial_states, how="left_semi"
        )
        edge_distances = join_state_columns(
            join_state_columns(edges, "src", self.distances, before="to_go"),
            "dst",
            self.distances,
            after="to_go",
        )
        candidate_transitions = [lit(None).cast("array<int>")]
        for node_id, transitions in enumerate(
            _build_transition_table(self.automata, self.nodes)
        ):
            for actions, next_node in transitions:
                on_shortest_path = col("before")[node_id] == col("after")[next_node] + 1
                candidate_transitions.append(
                    when(
                        _allows(actions, extract_action("label")) & on_shortest_path,
                        lit([node_id, next_node]),
                    )
                )
        next_edges = materialize(
            edge_distances.withColumn(
                "nodes", explode(array_compact(array(*candidate_transitions)))
            )
            .groupBy(expr("array(nodes[0], src) AS state"))
            .agg(
                expr(
                    "min(struct(array(nodes[1], dst) AS next, src, label, dst)) AS edge"
                )
            )
        ).frame
        origins = starts.selectExpr(
            "scenario", "state AS start", "array(node, state) AS state"
        )
        path_steps = join_state_columns(
            follow_pointers(origins, next_edges.select("state", "edge.next")),
            "state",
            next_edges,
            edge="edge",
        )
        return path_steps.selectExpr(
            "scenario",
            "start",
            "hops + 1 AS step_no",
            "edge.src",
            "edge.label",
            "edge.dst",
        )

    @property
    def _starts(self) -> DataFrame:
        """The ``matches`` with the index of each scenario's start ``node``."""
        start_node_entries = (
            lit(item)
            for name in self.automata
            for item in (name, self.nodes.index((name, 0)))
        )
        exploded = self.distances.select(
            "*", explode(create_map(*start_node_entries)).alias("scenario", "node")
        )
        return exploded.withColumn("n_steps", expr("to_go[node]")).where(
            "n_steps IS NOT NULL"
        )


def search_scenarios(lts: Lts, patterns: Mapping[str, str]) -> ScenarioSearch:
    """Search a single system, from every state, for paths whose full action sequence matches a named pattern."""
    lts.require_single()
    if not patterns:
        raise ValueError("At least one pattern is needed")
    automata = {name: compile_pattern(pattern) for name, pattern in patterns.items()}
    nodes = [
        (name, node)
        for name, automaton in automata.items()
        for node in range(len(automaton.steps))
    ]
    transition_table = _build_transition_table(automata, nodes)
    # Accepting nodes are always at distance 0, so only the other nodes' distances are propagated.
    transitions_by_column = {
        f"to_go_{node_id}": transitions
        for node_id, transitions in enumerate(transition_table)
        if transitions
    }
    distance_cols = [
        col(f"to_go_{node_id}") if transitions else lit(0).cast("long")
        for node_id, transitions in enumerate(transition_table)
    ]

    distance_aggs, has_decreased = [], lit(False)
    for name, transitions in transitions_by_column.items():
        candidate_distances = (
            when(_allows(actions, col("action")), distance_cols[next_node] + 1)
            for actions, next_node in transitions
        )
        min_distance = F.min(
            when(col("own"), col(name)).otherwise(
                least(*candidate_distances, lit(None))
            )
        )
        distance_aggs.append(min_distance.alias(name))
        has_decreased |= ~min_distance.eqNullSafe(F.min(when(col("own"), col(name))))

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        # A dangling edge source has no ``own`` row. Drop it so that it does not propagate the values it receives.
        agg_exprs = (
            *distance_aggs,
            has_decreased.alias("fresh"),
            bool_or("own").alias("is_state"),
        )
        return (
            messages.where("own OR fresh")
            .groupBy("state")
            .agg(*agg_exprs)
            .where("is_state")
            .drop("is_state")
        )

    links = lts.rows.withColumn("action", extract_action("label")).selectExpr(
        "dst AS sender", "src AS receiver", "action"
    )
    initial_values = lts.states.selectExpr(
        "state",
        *(f"bigint(NULL) AS {name}" for name in transitions_by_column),
        "true AS fresh",
    )
    with Routes(lts.states, links) as routes:
        converged = routes.iterate(initial_values, aggregate_messages)
    return ScenarioSearch(
        lts,
        automata,
        nodes,
        converged.select("state", array(*distance_cols).alias("to_go")),
    )


def extract_action(label: str) -> Column:
    """Return the part of the label before its first opening parenthesis or space."""
    return substring_index(substring_index(label, "(", 1), " ", 1)


def _build_transition_table(
    automata: Mapping[str, Automaton], nodes: list[Node]
) -> list[list[tuple[ActionSet, int]]]:
    """Return the outgoing transitions of each node, with targets given as indexes into ``nodes``.

    Accepting nodes get no transitions, because a shortest match ends as soon as it reaches one.
    """
    return [
        (
            [
                (actions, nodes.index((name, next_node)))
                for actions, next_node in automata[name].steps[node]
            ]
            if node not in automata[name].accepting
            else []
        )
        for name, node in nodes
    ]


def _allows(actions: ActionSet, action: Column) -> Column:
    return action.isin(sorted(actions.names)) != actions.negated
