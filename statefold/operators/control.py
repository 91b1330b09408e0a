"""Supervisory control: disable as few actions as possible while keeping a system safe and nonblocking."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from statefold.model import TAU, Lts, join_state_columns, get_endpoint_states
from statefold.operators.reachability import (
    backward_routes,
    distances_from,
    initial_distances,
)
from statefold.plans.checkpoints import (
    Snapshot,
    materialize,
    store,
    temporary_snapshots,
)
from statefold.plans.joins import skew_join
from statefold.plans.routing import Routes

_CHOICE_COLUMNS = ["src", "label"]


@dataclass(frozen=True)
class Controller:
    """The result of ``most_permissive_controller``.

    Attributes:
        controlled: The safe states and their allowed edges.
        decisions: ``state, label, allowed, in_use`` for each outgoing label of a safe state. ``in_use`` is true
            if the state is reachable in the controlled system.
    """

    controlled: Lts
    decisions: DataFrame


def most_permissive_controller(
    lts: Lts, forbidden: Column, goal: Column, uncontrollable: str = TAU
) -> Controller:
    """Synthesize a controller for a single system that avoids ``forbidden`` states and keeps a ``goal`` reachable.

    A controller can disable any label except ``uncontrollable``, and cannot choose between edges with the same
    label. Two kinds of states are alternately marked as losing until a fixpoint is reached: those with an
    uncontrollable path to a losing state, and those that can no longer reach a goal. A null condition counts as false.
    """
    lts.require_single()
    edges = store(lts.edges)
    with temporary_snapshots() as temp_snapshots:
        uncontrollable_edges = materialize(
            edges.frame.where(col("label") == uncontrollable).drop("label")
        ).frame
        with backward_routes(
            get_endpoint_states(uncontrollable_edges), uncontrollable_edges
        ) as uncontrollable_routes:
            losing_region = _LosingRegion(
                edges.frame,
                uncontrollable_routes,
                lts.states.where(forbidden).select("state"),
            )
            losing_region.give_up_stranded(lts.states, goal)
        losing_states = temp_snapshots.keep(losing_region.states).frame
        outgoing_edges = join_state_columns(
            edges.frame, "src", losing_states, how="left_anti"
        )
        flagged_edges = skew_join(
            outgoing_edges,
            losing_region.refused.frame.withColumn("allowed", lit(False)),
            _CHOICE_COLUMNS,
            "left",
        )
        flagged_edges = temp_snapshots.keep(
            store(flagged_edges.fillna({"allowed": True}))
        ).frame
    edges.discard()

    controlled = Lts(
        lts.states.join(losing_states, "state", "left_anti"),
        flagged_edges.where("allowed"),
    )
    state_labels = flagged_edges.selectExpr(
        "src AS state", "label", "allowed"
    ).distinct()
    decisions = join_state_columns(
        state_labels, "state", initial_distances(controlled), how="left", in_use="true"
    )
    return Controller(controlled, decisions.fillna({"in_use": False}))


class _LosingRegion:
    """Tracks the losing ``states`` and the ``src, label`` pairs to disable in the remaining states (``refused``)."""

    def __init__(
        self,
        edges: DataFrame,
        uncontrollable_routes: Routes,
        forbidden_states: DataFrame,
    ):
        self._edges = edges
        self._slips = uncontrollable_routes
        self.states: Snapshot | None = None
        self.refused: Snapshot | None = None
        self._give_up(forbidden_states)

    def give_up_stranded(self, states: DataFrame, goal: Column) -> None:
        """Mark blocking ``states`` as losing until every remaining state can reach a ``goal``.

        The full system is searched once to record each state's next hop towards a goal. Later iterations recheck
        only the states whose path was invalidated, searching for an alternative path to an unaffected state.
        """
        candidates = states.join(self.states.frame, "state", "left_anti")
        allowed_edges = self._allowed(
            join_state_columns(self._edges, "src", self.states.frame, how="left_anti")
        )
        next_hops = _find_next_hops(candidates.where(goal), candidates, allowed_edges)
        blocking = materialize(
            candidates.select("state").join(next_hops, "state", "left_anti")
        )
        invalidated = None
        if not blocking.rows:
            return
        with backward_routes(
            next_hops, next_hops.selectExpr("state AS src", "next AS dst").dropna()
        ) as upstream_routes:
            while blocking.rows:
                self._give_up(blocking.frame)
                blocking.discard()
                disabled_choices = self.refused.frame.selectExpr(
                    "src AS state", "xxhash64(label) AS choice"
                )
                disconnected = next_hops.join(
                    disabled_choices, ["state", "choice"], "left_semi"
                ).select("state")
                with temporary_snapshots() as temp_snapshots:
                    disconnected = materialize(
                        disconnected.join(invalidated.frame, "state", "left_anti")
                        if invalidated
                        else disconnected
                    )
                    upstream = (
                        distances_from(upstream_routes, disconnected.frame).select(
                            "state"
                        )
                        if disconnected.rows
                        else disconnected.frame
                    )
                    to_recheck = _union_distinct(invalidated, upstream).join(
                        self.states.frame, "state", "left_anti"
                    )
                    invalidated = temp_snapshots.keep(
                        _replace_snapshot(invalidated, to_recheck)
                    )
                    blocking = temp_snapshots.keep(
                        self._stranded_among(invalidated.frame)
                    )

    def _stranded_among(self, invalidated: DataFrame) -> Snapshot:
        allowed_edges = self._allowed(
            join_state_columns(self._edges, "src", invalidated, how="left_semi")
        ).drop("label")
        allowed_edges = materialize(
            join_state_columns(
                allowed_edges, "dst", invalidated, how="left", stays="true"
            )
        ).frame
        exit_states = (
            allowed_edges.where("stays IS NULL").selectExpr("src AS state").distinct()
        )
        with backward_routes(invalidated, allowed_edges.where("stays")) as routes:
            return materialize(
                invalidated.join(
                    distances_from(routes, exit_states), "state", "left_anti"
                )
            )

    def _give_up(self, states: DataFrame) -> None:
        with temporary_snapshots() as temp_snapshots:
            new_losing = materialize(
                states.union(
                    distances_from(self._slips, states).select("state")
                ).distinct()
            ).frame
            self.states = temp_snapshots.keep(
                _replace_snapshot(self.states, _union_distinct(self.states, new_losing))
            )
            unsafe_choices = _union_distinct(
                self.refused,
                join_state_columns(
                    self._edges, "dst", new_losing, how="left_semi"
                ).select(*_CHOICE_COLUMNS),
            )
            unsafe_choices = join_state_columns(
                unsafe_choices, "src", self.states.frame, how="left_anti"
            )
            self.refused = temp_snapshots.keep(
                _replace_snapshot(self.refused, unsafe_choices)
            )

    def _allowed(self, edges: DataFrame) -> DataFrame:
        return skew_join(edges, self.refused.frame, _CHOICE_COLUMNS, "left_anti")


def _find_next_hops(goals: DataFrame, states: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``state, next, choice``: the target and label hash of the first edge on a path to ``goals``.

    Both are null for goal states. A label hash collision only causes an unnecessary recheck of a state.
    """
    links = edges.selectExpr(
        "dst AS sender", "src AS receiver", "xxhash64(label) AS label_hash"
    )
    merge_exprs = [
        expr(
            f"if(max(own), max(if(own, {state_col}, NULL)), min_by({message_col}, xxhash64(sender, label_hash))) AS {state_col}"
        )
        for state_col, message_col in (("next", "sender"), ("choice", "label_hash"))
    ]
    is_new = expr("NOT max(own) AS fresh")
    with Routes(states, links) as routes:
        return routes.iterate(
            goals.selectExpr(
                "state",
                "if(false, state, NULL) AS next",
                "bigint(NULL) AS choice",
                "true AS fresh",
            ),
            lambda messages: messages.where("own OR fresh")
            .groupBy("state")
            .agg(*merge_exprs, is_new),
        )


def _union_distinct(previous: Snapshot | None, df: DataFrame) -> DataFrame:
    return (previous.frame.unionByName(df) if previous else df).distinct()


def _replace_snapshot(previous: Snapshot | None, df: DataFrame) -> Snapshot:
    snapshot = materialize(df)
    if previous:
        previous.discard()
    return snapshot
