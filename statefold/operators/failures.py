"""Check whether an implementation refines its specification in the failures-divergences model.

A trace is the sequence of visible labels along a path. It diverges if an infinite sequence of internal steps can
follow. A state without an internal step is stable, and its offer (acceptance set) is the set of its outgoing labels.
The implementation must not add traces or divergences, and each of its offers must be a superset of an offer that the
specification has after the same trace. Once the specification has diverged, any behaviour is allowed.

Internal steps are first merged into the visible steps that follow them, and all divergent states are collapsed into
one. The search for missing traces then explores the product of the two systems, and offers are compared in a single
pass over all visited positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, explode, isnull

from statefold.model import TAU, Lts, join_state_columns, remap_endpoints
from statefold.operators.blocks import with_move_digest
from statefold.operators.comparison import BehaviourIndex
from statefold.operators.deadlocks import deadlocks
from statefold.operators.reachability import (
    attractor,
    backward_routes,
    compute_out_degrees,
)
from statefold.operators.subsets import (
    POSITION_COLUMNS,
    QUERY_COLUMNS,
    search_state_subset_pairs,
    filter_empty_subsets,
)
from statefold.plans.checkpoints import materialize, union_all
from statefold.plans.frontier import breadth_first_search
from statefold.plans.joins import many_to_many_join, skew_join
from statefold.plans.placement import LookupTable

# Violation kinds, in tie-breaking order.
VIOLATION_KINDS = ("trace", "divergence", "refusal")

# Sentinel id for all divergent states. State ids in pooled models are never negative, so it cannot collide.
_CHAOS_STATE = -1


def failures_refinement(
    models: Lts, requests: DataFrame, internal: str = TAU
) -> DataFrame:
    """Add ``refines`` to each model pair in ``requests``: whether ``left_file`` refines ``right_file``.

    If it does not, ``counterexample`` is a shortest violating trace of ``n_steps`` newline-separated labels, and
    ``kind`` is the first entry of ``VIOLATION_KINDS`` that has a violation of that length.
    """
    behaviour_index = BehaviourIndex.of(models)
    system = behaviour_index.merged()
    state_mapping = _map_divergent_to_chaos(system, internal)
    queries = behaviour_index.with_starts(requests)
    for start_col in QUERY_COLUMNS:
        queries = (
            join_state_columns(queries, start_col, state_mapping, _name="name")
            .withColumn(start_col, col("_name"))
            .drop("_name")
        )
    queries = materialize(queries).frame

    edges = materialize(
        remap_endpoints(system.rows, state_mapping, "name")
        .where(col("src") != _CHAOS_STATE)
        .distinct()
    ).frame
    convergent_lts = Lts(
        state_mapping.where(col("name") != _CHAOS_STATE).select("state"), edges
    )
    observable = _ObservableSystem.of(
        convergent_lts, queries.select(explode(array(*QUERY_COLUMNS))), internal
    )
    search_result = search_state_subset_pairs(
        observable.system, queries, universal=_CHAOS_STATE
    )
    positions = materialize(search_result.positions).frame
    violating_positions = (
        filter_empty_subsets(positions),
        positions.where(col("left") == _CHAOS_STATE),
        observable.refusals(positions, search_result.members),
    )
    report_exprs = (
        f"struct(size(trace) AS n_steps, {rank}, '{kind}' AS kind, trace)"
        for rank, kind in enumerate(VIOLATION_KINDS)
    )
    violations = [
        df.selectExpr(*QUERY_COLUMNS, f"{report_expr} AS report")
        for df, report_expr in zip(violating_positions, report_exprs, strict=True)
    ]
    shortest_violations = (
        union_all(violations).groupBy(*QUERY_COLUMNS).agg(F.min("report").alias("best"))
    )
    return skew_join(queries, shortest_violations, QUERY_COLUMNS, "left").select(
        *requests.columns,
        isnull("best").alias("refines"),
        "best.kind",
        col("best.n_steps").cast("long").alias("n_steps"),
        array_join("best.trace", "\n").alias("counterexample"),
    )


def _map_divergent_to_chaos(lts: Lts, internal: str) -> DataFrame:
    """Return a ``state, name`` mapping of divergent states to ``_CHAOS_STATE`` and convergent states to themselves.

    A state is convergent if all of its internal steps lead to convergent states.
    """
    internal_edges = lts.transitions.where(col("label") == internal)
    with backward_routes(lts.states, internal_edges) as routes:
        convergent_states = attractor(
            routes,
            compute_out_degrees(lts.states, internal_edges).withColumnRenamed(
                "degree", "need"
            ),
        )
    flagged_states = join_state_columns(
        lts.states, "state", convergent_states, how="left", own="state"
    )
    return materialize(
        flagged_states.selectExpr("state", f"coalesce(own, {_CHAOS_STATE}) AS name")
    ).frame


@dataclass(frozen=True)
class _ObservableSystem:
    """The observable behaviour of a system without internal cycles, from its start states and visible-step targets.

    Attributes:
        system: The weak transitions of those states: any number of internal steps followed by a visible step.
        offers: ``state, offer``: the offer digests of the stable states reachable from them by internal steps.
        offered: ``offer, label``: the labels in each offer.
    """

    system: Lts
    offers: DataFrame
    offered: DataFrame

    @classmethod
    def of(cls, lts: Lts, start_states: DataFrame, internal: str) -> _ObservableSystem:
        internal_edges = lts.rows.where(col("label") == internal)
        visible_edges = lts.rows.where(col("label") != internal)
        entry_states = (
            visible_edges.select("dst")
            .union(start_states)
            .selectExpr("dst AS state", "dst AS via")
        )
        internal_successors = LookupTable(
            internal_edges.selectExpr("src AS via", "dst"), ["via"]
        )
        closure = breadth_first_search(
            entry_states,
            lambda frontier: frontier.join(internal_successors).select(
                "state", "dst AS via", "depth"
            ),
        ).frame
        outgoing_edges = visible_edges.withColumnRenamed("src", "via")
        weak_edges = many_to_many_join(
            closure.selectExpr("state AS src", "via"), outgoing_edges, ["via"]
        )

        labels = visible_edges.select("src", "label").distinct()
        stable_states = materialize(
            with_move_digest(deadlocks(lts.with_rows(internal_edges)), labels)
        ).frame
        offers = join_state_columns(
            closure, "via", stable_states, offer="moves"
        ).select("state", "offer")
        offer_labels = join_state_columns(
            labels, "src", stable_states, offer="moves"
        ).select("offer", "label")
        weak_edges, offers, offer_labels = (
            materialize(df.distinct()).frame
            for df in (weak_edges.drop("via"), offers, offer_labels)
        )
        return cls(lts.with_rows(weak_edges), offers, offer_labels)

    def refusals(self, positions: DataFrame, members: DataFrame) -> DataFrame:
        """Return the ``positions`` whose left state has an offer that includes no offer of the subset's ``members``.

        Exact matches are filtered out first, so only the remaining offers are compared with each member's offers.
        """

        def join_distinct(
            left: DataFrame, right: DataFrame, join_key: str, *columns: str
        ) -> DataFrame:
            return materialize(
                many_to_many_join(left.distinct(), right, [join_key])
                .select(*columns)
                .distinct()
            ).frame

        pair_columns = ["offer", "required"]
        spec_offers = join_distinct(
            members,
            self.offers.toDF("state", "required"),
            "state",
            "subset",
            "required",
        )
        impl_offers = join_distinct(
            positions.select(*POSITION_COLUMNS, "trace"),
            self.offers.toDF("left", "offer"),
            "left",
            "*",
        )
        impl_offers = materialize(
            skew_join(
                impl_offers,
                spec_offers.toDF("subset", "offer"),
                ["subset", "offer"],
                "left_anti",
            )
        ).frame
        candidate_pairs = join_distinct(
            impl_offers.select("subset", "offer"), spec_offers, "subset", "*"
        )
        distinct_pairs = candidate_pairs.select(*pair_columns).distinct()
        required_labels = many_to_many_join(
            distinct_pairs, self.offered.toDF("required", "label"), ["required"]
        )
        unsatisfied_pairs = (
            skew_join(required_labels, self.offered, ["offer", "label"], "left_anti")
            .select(*pair_columns)
            .distinct()
        )
        valid_offers = (
            skew_join(candidate_pairs, unsatisfied_pairs, pair_columns, "left_anti")
            .select("subset", "offer")
            .distinct()
        )
        return skew_join(impl_offers, valid_offers, ["subset", "offer"], "left_anti")
