"""Iterative traversal of graphs that are discovered during the search."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from statefold.plans.checkpoints import (
    Snapshot,
    materialize,
    temporary_snapshots,
    union_all,
)
from statefold.plans.joins import skew_join
from statefold.plans.placement import Frontier
from statefold.plans.sizing import (
    choose_partition_count,
    choose_fixed_partition_count,
    get_rows_per_task,
)

Step = Callable[[Frontier], Frontier]

_RUNS_PER_TIER = 8


class VisitedSet:
    """The rows visited by a search. Each level writes only its new rows.

    Uses tiered compaction: levels are merged into runs, and runs into larger runs. Both the number of times
    a row is rewritten and the number of checkpoints a plan reads are logarithmic in the search depth.
    """

    def __init__(self, initial_level: Snapshot, keys: Sequence[str]):
        self._keys = list(keys)
        self._tiers = [[initial_level]]

    @property
    def everything(self) -> Frontier:
        runs = [run for tier in self._tiers for run in tier]
        return Frontier(
            union_all([run.frame for run in runs]), sum(run.rows for run in runs)
        )

    def advance(self, level: Snapshot, step: Step, **metrics: Column) -> Snapshot:
        """Apply ``step`` to ``level``, then save and return the rows with unvisited keys.

        ``step`` must return one row per key. Compaction may discard ``level``.
        """
        with temporary_snapshots() as scope:
            candidates, visited = step(Frontier.of(level)), self.everything
            visited_keys_df = visited.frame.select(*self._keys)
            if visited.bound > get_rows_per_task(visited_keys_df.sparkSession):
                # Once Spark knows that a level is small, it can filter the visited rows without shuffling them.
                candidates = Frontier.of(candidates.save())
                visited_keys_df = visited_keys_df.join(
                    candidates.frame, self._keys, "left_semi"
                )
            unvisited = Frontier(
                candidates.frame.join(visited_keys_df, self._keys, "left_anti"),
                candidates.bound,
                candidates.read + visited.bound,
            )
            next_level = scope.keep(unvisited.save(**metrics))
        self.add(next_level)
        return next_level

    def add(self, level: Snapshot) -> None:
        """Append the rows of ``level`` without deduplicating. Compaction may discard earlier levels."""
        self._merge_full_tiers()
        self._tiers[0].append(level)

    def _merge_full_tiers(self) -> None:
        for tier_index, tier in enumerate(self._tiers):
            if len(tier) == _RUNS_PER_TIER:
                if tier is self._tiers[-1]:
                    self._tiers.append([])
                merged_df = union_all([run.frame for run in tier])
                partitions = choose_partition_count(
                    merged_df.sparkSession, sum(run.rows for run in tier)
                )
                self._tiers[tier_index + 1].append(
                    materialize(merged_df.repartition(partitions), partitions)
                )
                while tier:
                    tier.pop().discard()


def breadth_first_search(seeds: DataFrame, successors: Step) -> Frontier:
    """Return all distinct rows reachable from ``seeds`` via ``successors``, each with its minimum ``depth``.

    Each row is expanded once. ``successors`` must preserve ``depth`` and the seed columns, which must not be null.
    """
    keys = seeds.columns

    def expand(frontier: Frontier) -> Frontier:
        return (
            successors(frontier)
            .select(*keys, "depth + 1 AS depth")
            .then(lambda df: df.distinct())
        )

    level = materialize(seeds.distinct().selectExpr("*", "0L AS depth"))
    visited = VisitedSet(level, keys)
    while level.rows:
        level = visited.advance(level, expand)
    return visited.everything


def expand_levels(seeds: DataFrame, successors: Step) -> list[Snapshot]:
    """Expand ``seeds`` until a level is empty, returning one snapshot per level. The graph must be acyclic."""
    levels = [materialize(seeds)]
    while levels[-1].rows:
        with temporary_snapshots() as scope:
            levels.append(scope.keep(successors(Frontier.of(levels[-1])).save()))
    return levels


def follow_pointers(starts: DataFrame, pointers: DataFrame) -> DataFrame:
    """Repeat each row of ``starts`` for every ``state`` reachable along the ``(state, next)`` pointers.

    ``hops`` is the number of pointers followed up to the first visit. Uses pointer doubling, so a chain
    of n states takes about log n iterations. Chains may end in a cycle.
    """
    spark, keys = starts.sparkSession, starts.columns
    visited = materialize(starts.distinct().withColumn("hops", lit(0).cast("long")))
    jumps = materialize(pointers.select("state", "next"))
    jump_length = 1
    while True:
        partitions = choose_fixed_partition_count(spark, visited.rows + jumps.rows)
        advanced_df = skew_join(visited.frame, jumps.frame, ["state"]).withColumns(
            {"state": col("next"), "hops": col("hops") + jump_length}
        )
        min_hops_df = (
            visited.frame.unionByName(advanced_df.drop("next"))
            .groupBy(*keys)
            .agg(F.min("hops").alias("hops"))
        )
        previous_visited = visited
        visited = materialize(min_hops_df, partitions)
        previous_visited.discard()
        if visited.rows == previous_visited.rows:
            jumps.discard()
            return visited.frame
        previous_jumps = jumps
        jumps = materialize(_double_pointers(jumps.frame), partitions)
        previous_jumps.discard()
        jump_length *= 2


def find_chain_ends(pointers: Snapshot) -> DataFrame:
    """Return ``state, end``: the terminal state of each chain of ``(state, next)`` pointers, or null if it cycles.

    Uses pointer doubling, so a chain of n states takes about log n iterations.
    """
    partitions = choose_fixed_partition_count(
        pointers.frame.sparkSession, pointers.rows
    )
    jumps_df = pointers.frame.selectExpr("state", "next", "true AS is_open")
    n_open = pointers.rows
    snapshot = None
    while n_open:
        doubled_df = skew_join(
            jumps_df, jumps_df.toDF("next", "further", "goes_on"), ["next"], "left"
        )
        doubled_df = doubled_df.selectExpr(
            "state",
            "coalesce(further, next) AS next",
            "coalesce(goes_on, false) AS is_open",
        )
        previous_snapshot = snapshot
        snapshot = materialize(doubled_df, partitions, n_open=count_if("is_open"))
        if previous_snapshot:
            previous_snapshot.discard()
        # If an iteration resolves no chain, all remaining open chains lead to cycles.
        jumps_df = snapshot.frame
        n_open = (
            0 if snapshot.metrics["n_open"] == n_open else snapshot.metrics["n_open"]
        )
    return jumps_df.selectExpr("state", "if(is_open, NULL, next) AS end")


def with_shortcuts(edges: DataFrame) -> DataFrame:
    """Add shortcuts of 2, 4, 8, ... hops to the ``src, dst`` edges, following one outgoing edge per state.

    Reachability is unchanged, but a chain of n edges can be traversed in about log n steps.
    """
    sources_df = edges.selectExpr("src AS dst", "true AS goes_on").distinct()
    # Prefer a successor with outgoing edges, since choosing a sink would cut the chain short.
    preferred_successor = expr("min(struct(goes_on IS NULL, dst)).dst AS next")
    pointers_df = (
        skew_join(edges, sources_df, ["dst"], "left")
        .groupBy(col("src").alias("state"))
        .agg(preferred_successor)
    )
    levels = [materialize(pointers_df)]

    def count_distinct_targets(level: Snapshot) -> int:
        return level.frame.select("next").distinct().count()

    while levels[-1].rows:
        previous = levels[-1]
        doubled = materialize(
            _double_pointers(previous.frame),
            choose_fixed_partition_count(edges.sparkSession, previous.rows),
        )
        levels.append(doubled)
        # The row and target counts stop shrinking once all remaining pointers lead to cycles.
        if doubled.rows == previous.rows and count_distinct_targets(
            doubled
        ) == count_distinct_targets(previous):
            break
    levels[0].discard()
    return union_all([edges, *(level.frame.toDF("src", "dst") for level in levels[1:])])


def _double_pointers(pointers: DataFrame) -> DataFrame:
    return skew_join(pointers.toDF("origin", "state"), pointers, ["state"]).selectExpr(
        "origin AS state", "next"
    )
