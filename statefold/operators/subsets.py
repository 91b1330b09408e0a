"""Determinization and trace inclusion using the subset construction.

A subset of states is stored as one row per member, keyed by the subset's digest, rather than as an array.
Subsets of any size can therefore be built and compared with ordinary joins and aggregations. The number of
subsets can be exponential in the number of states, which is inherent to these problems.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, expr, isnull, struct

from statefold.functions.digests import digest, empty_digest, set_digest
from statefold.model import Lts
from statefold.operators.comparison import BehaviourIndex
from statefold.operators.reachability import reachable_part
from statefold.operators.reduction import Reduction, minimize, renumber_states
from statefold.plans.checkpoints import Snapshot, materialize, temporary_snapshots
from statefold.plans.frontier import VisitedSet, breadth_first_search
from statefold.plans.joins import skew_join
from statefold.plans.placement import Frontier, LookupTable

QUERY_COLUMNS = ["left_start", "right_start"]
POSITION_COLUMNS = [*QUERY_COLUMNS, "left", "subset"]
_SUBSET_LABEL_COLUMNS = ["subset", "label"]


def determinize(lts: Lts) -> Lts:
    """Return a trace-equivalent deterministic system whose states are the digests of the reachable subsets."""
    edges = LookupTable(
        lts.transitions.withColumnRenamed("src", "state"), lts.key("state")
    )
    transition_key = lts.key("subset", "label")

    def get_successors(members: Frontier) -> Frontier:
        return (
            members.join(edges)
            .select(*transition_key, "depth", "dst AS state")
            .then(lambda df: df.distinct())
        )

    def assign_subset_ids(successors: DataFrame) -> DataFrame:
        with_digests = skew_join(
            successors, _compute_set_digests(successors, transition_key), transition_key
        )
        return with_digests.selectExpr(*lts.scope, "name AS subset", "state", "depth")

    initial_states = lts.states.where("is_initial").select(
        *lts.key("state", "is_initial")
    )
    initial_members = skew_join(
        initial_states,
        _compute_set_digests(initial_states, lts.key("is_initial")),
        lts.key("is_initial"),
    )
    seeds = initial_members.selectExpr(*lts.scope, "name AS subset", "state")
    members = breadth_first_search(
        seeds, lambda frontier: get_successors(frontier).then(assign_subset_ids)
    )
    return Lts(
        members.frame.selectExpr(
            *lts.scope, "subset AS state", "depth = 0 AS is_initial"
        ).distinct(),
        _compute_set_digests(get_successors(members).frame, transition_key).selectExpr(
            *lts.scope, "subset AS src", "label", "name AS dst"
        ),
        lts.scope,
    )


def determinize_and_minimize(lts: Lts) -> Reduction:
    """Return the minimal trace-equivalent deterministic system, without a sink state for refused labels.

    Minimizing first prevents bisimilar states from inflating the number of subsets.
    """
    return minimize(renumber_states(determinize(minimize(lts).system)).materialized())


def is_deterministic(lts: Lts) -> DataFrame:
    """Return ``scope..., deterministic``: true if no reachable state has two distinct edges with the same label."""
    reachable_edges = reachable_part(lts).transitions
    uniqueness_checks = reachable_edges.groupBy(*lts.key("src", "label")).agg(
        expr("min(dst) = max(dst) AS unique")
    )
    all_checks = uniqueness_checks.select(*lts.key("unique")).union(
        lts.initial_states.selectExpr(*lts.scope, "true")
    )
    return all_checks.groupBy(*lts.scope).agg(bool_and("unique").alias("deterministic"))


def trace_inclusion(models: Lts, requests: DataFrame) -> DataFrame:
    """Add ``included`` to ``requests``: whether every trace of ``left_file`` is a trace of ``right_file``.

    If not, ``counterexample`` is a shortest missing trace, given as ``n_steps`` newline-separated
    labels. Requests are dropped if either file is missing from ``models``.
    """
    behaviour_index = BehaviourIndex.of(models)
    valid_requests = materialize(
        behaviour_index.with_starts(requests).dropna(subset=QUERY_COLUMNS)
    ).frame
    counterexamples = shortest_missing_traces(behaviour_index.merged(), valid_requests)
    return skew_join(valid_requests, counterexamples, QUERY_COLUMNS, "left").select(
        *requests.columns,
        isnull("n_steps").alias("included"),
        "n_steps",
        "counterexample",
    )


def shortest_missing_traces(lts: Lts, queries: DataFrame) -> DataFrame:
    """Return ``left_start, right_start, n_steps, counterexample`` where the left state has a trace the right lacks."""
    return (
        filter_empty_subsets(search_state_subset_pairs(lts, queries).positions)
        .groupBy(*QUERY_COLUMNS)
        .agg(F.min("trace").alias("trace"))
        .selectExpr(
            *QUERY_COLUMNS,
            "bigint(size(trace)) AS n_steps",
            r"array_join(trace, '\n') AS counterexample",
        )
    )


@dataclass(frozen=True)
class InclusionSearchResult:
    """The positions and subsets visited by a trace inclusion search.

    Attributes:
        positions: ``POSITION_COLUMNS..., trace``: each position with a shortest trace that reaches it.
        members: ``subset, state`` for the subsets referenced by the positions. May contain duplicates.
    """

    positions: DataFrame
    members: DataFrame


def search_state_subset_pairs(
    lts: Lts, queries: DataFrame, universal: int | None = None
) -> InclusionSearchResult:
    """Pair each state that a trace reaches on the left with the subset of states that it reaches on the right.

    The search is breadth-first. A branch is pruned when its subset contains the left state or the ``universal`` state,
    and a query terminates at its first empty subset, so most subsets are never built. Positions reference subsets by
    digest. Each level expands a subset once, regardless of how many left states and queries share it.
    """
    edges = LookupTable(lts.transitions.withColumnRenamed("src", "state"), ["state"])
    is_nontrivial = (col("right_start") != col("left_start")) & ~col(
        "right_start"
    ).eqNullSafe(universal)
    pending_queries = (
        queries.select(*QUERY_COLUMNS)
        .where(is_nontrivial)
        .distinct()
        .withColumn("subset", digest("right_start"))
    )
    level = materialize(
        pending_queries.selectExpr(
            *QUERY_COLUMNS,
            "left_start AS left",
            "subset",
            "array()::array<string> AS trace",
        )
    )
    members = materialize(
        level.frame.selectExpr("subset", "right_start AS state").distinct()
    )
    visited_positions = VisitedSet(level, POSITION_COLUMNS)
    visited_members = VisitedSet(members, ["subset", "state"])
    while level.rows:
        with temporary_snapshots() as snapshot_scope:
            right_successors = (
                Frontier.of(members)
                .join(edges)
                .select(*_SUBSET_LABEL_COLUMNS, "dst AS state")
            )
            targets = snapshot_scope.keep(
                right_successors.then(lambda df: df.distinct()).save()
            )
        level = visited_positions.advance(
            level, partial(_expand_positions, edges, targets, universal)
        )
        members = _members_of(level, targets)
        visited_members.add(members)
        targets.discard()
    return InclusionSearchResult(
        visited_positions.everything.frame, visited_members.everything.frame
    )


def filter_empty_subsets(positions: DataFrame) -> DataFrame:
    """Return the ``positions`` with an empty subset, meaning that the right state lacks their trace."""
    return positions.where(col("subset") == empty_digest())


def _expand_positions(
    edges: LookupTable, targets: Snapshot, universal: int | None, positions: Frontier
) -> Frontier:
    """Return the successor positions along each edge of the left state, given the ``targets`` per subset and label."""
    next_subsets = targets.frame.groupBy(*_SUBSET_LABEL_COLUMNS).agg(
        set_digest(digest("state")).alias("name"),
        bool_or(col("state").eqNullSafe(universal)).alias("allows_all"),
    )
    pending_positions = positions.then(
        lambda df: skew_join(
            df,
            filter_empty_subsets(df).select(*QUERY_COLUMNS),
            QUERY_COLUMNS,
            "left_anti",
        )
    )
    left_moves = pending_positions.select(
        *QUERY_COLUMNS, "subset", "trace", "left AS state"
    ).join(edges)
    left_successors = left_moves.frame.selectExpr(
        *QUERY_COLUMNS, *_SUBSET_LABEL_COLUMNS, "trace", "dst AS state"
    )
    next_positions = (
        skew_join(
            skew_join(
                left_successors,
                targets.frame,
                [*_SUBSET_LABEL_COLUMNS, "state"],
                "left_anti",
            ),
            next_subsets,
            _SUBSET_LABEL_COLUMNS,
            "left",
        )
        .where("allows_all IS NOT TRUE")
        .groupBy(
            *QUERY_COLUMNS,
            col("state").alias("left"),
            coalesce("name", empty_digest()).alias("subset"),
        )
        .agg(expr("min(array_append(trace, label)) AS trace"))
    )
    return Frontier(next_positions, left_moves.bound, left_moves.read + targets.rows)


def _members_of(positions: Snapshot, targets: Snapshot) -> Snapshot:
    """Return ``subset, state`` for the subsets in ``positions``, reading each from one matching group of ``targets``."""
    subset_sources = (
        _compute_set_digests(targets.frame, _SUBSET_LABEL_COLUMNS)
        .groupBy("name")
        .agg(F.min(struct(*_SUBSET_LABEL_COLUMNS)).alias("answer"))
    )
    referenced_subsets = subset_sources.join(
        positions.frame.selectExpr("subset AS name").distinct(), "name", "left_semi"
    )
    members = skew_join(
        targets.frame,
        referenced_subsets.select("name", "answer.*"),
        _SUBSET_LABEL_COLUMNS,
    )
    return Frontier(
        members.selectExpr("name AS subset", "state"), targets.rows, positions.rows
    ).save()


def _compute_set_digests(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys..., name``, where ``name`` is the digest of each group's distinct ``state`` rows."""
    return members.groupBy(*keys).agg(set_digest(digest("state")).alias("name"))
