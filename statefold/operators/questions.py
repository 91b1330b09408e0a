"""Check whether pairs of states are bisimilar, exploring only as much of the system as needed.

The neighbourhood within a given radius of the undecided pairs is extracted. Its boundary states are not expanded,
and two checks are run on it:

- Refining for ``radius`` rounds never depends on states beyond the boundary, so any pair that this separates is
  not bisimilar.
- If each boundary state starts in its own block, a bisimulation of the neighbourhood is also a bisimulation of the
  whole system, so any pair that stays in one block is bisimilar.

The remaining pairs are retried with twice the radius. If the neighbourhood exceeds the state budget or the maximum
radius, the whole system is refined instead, stopping early once all pairs are found to be separated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from statefold.model import Lts, join_state_columns, between, get_endpoint_states
from statefold.operators.bisimulation import k_bisimulation
from statefold.operators.fixpoint import NARROW, WORKLIST, Refinement
from statefold.operators.refinement import initial_signatures
from statefold.plans.checkpoints import (
    Snapshot,
    materialize,
    temporary_snapshots,
    union_all,
)
from statefold.plans.joins import prefilter_by_keys, skew_join

_PAIR_COLUMNS = ["src", "dst"]
# Local exploration is only worthwhile while it has visited at most 1/N of all states.
_EXPLORATION_BUDGET_DIVISOR = 8


def are_bisimilar(
    lts: Lts, pairs: DataFrame, name: str = "bisimilar", max_radius: int = 16
) -> DataFrame:
    """Add the column ``name`` to ``pairs``: whether ``a`` and ``b`` are bisimilar, or null if either is not a state.

    Args:
        max_radius: Maximum search depth before falling back to the whole system. Does not affect the result.
    """
    lts.require_single()
    with temporary_snapshots() as snapshots:
        distinct_pairs = materialize(
            pairs.selectExpr("bigint(a) AS src", "bigint(b) AS dst").dropna().distinct()
        ).frame
        valid_pairs = materialize(
            between(
                distinct_pairs,
                _filter_by_states(
                    lts.states,
                    "state",
                    materialize(get_endpoint_states(distinct_pairs)),
                ),
            )
        ).frame
        bisimilar_pairs = _bisimilar_pairs(
            lts, materialize(valid_pairs.where("src != dst")), max_radius
        )
        flagged_pairs = valid_pairs.join(
            bisimilar_pairs.withColumn("alike", lit(True)), _PAIR_COLUMNS, "left"
        )
        is_bisimilar = expr("src = dst OR alike IS NOT NULL").alias(name)
        results = snapshots.keep(
            materialize(
                flagged_pairs.select(
                    col("src").alias("a"), col("dst").alias("b"), is_bisimilar
                )
            )
        )
    input_df = pairs.drop(name)
    return skew_join(input_df, results.frame, ["a", "b"], "left").select(
        *input_df.columns, name
    )


def _bisimilar_pairs(lts: Lts, undecided: Snapshot, max_radius: int) -> DataFrame:
    """Return the ``src, dst`` pairs in ``undecided`` that are bisimilar."""
    confirmed = []
    radius = 2
    budget = lts.states.count() // _EXPLORATION_BUDGET_DIVISOR
    while (
        undecided.rows
        and radius <= max_radius
        and (extracted := _extract_neighbourhood(lts, undecided.frame, radius, budget))
    ):
        neighbourhood, has_boundary = extracted
        if not has_boundary:
            return union_all(
                [*confirmed, _find_unseparated_pairs(neighbourhood, undecided)]
            )
        undecided = _with_equal(
            undecided, k_bisimulation(neighbourhood, radius), "block"
        )
        start_signatures = initial_signatures(
            neighbourhood, [when(col("on_rim"), col("state"))]
        )
        confirmed.append(
            _find_unseparated_pairs(neighbourhood, undecided, start_signatures)
        )
        undecided = materialize(
            undecided.frame.join(confirmed[-1], _PAIR_COLUMNS, "left_anti")
        )
        radius = 2 * radius
    return union_all([*confirmed, _find_unseparated_pairs(lts, undecided)])


def _extract_neighbourhood(
    lts: Lts, pairs: DataFrame, radius: int, budget: int
) -> tuple[Lts, bool] | None:
    """Return the subsystem within ``radius`` steps of ``pairs`` and whether it has unexpanded boundary states.

    Returns None if the subsystem has more than ``budget`` states.
    """
    levels = [materialize(get_endpoint_states(pairs))]
    edges = []
    while sum(level.rows for level in levels) <= budget:
        if len(edges) == radius or not levels[-1].rows:
            states = [
                level.frame.withColumn("on_rim", lit(level is levels[-1]))
                for level in levels
            ]
            return (
                Lts(union_all(states), union_all(edges), may_dangle=True),
                levels[-1].rows > 0,
            )
        edges.append(materialize(_filter_by_states(lts.rows, "src", levels[-1])).frame)
        targets = edges[-1].selectExpr("dst AS state").distinct()
        unvisited = materialize(
            targets.join(
                union_all([level.frame for level in levels]), "state", "left_anti"
            )
        )
        levels.append(
            materialize(
                _filter_by_states(lts.states.select("state"), "state", unvisited)
            )
            if lts.may_dangle
            else unvisited
        )
    return None


def _filter_by_states(df: DataFrame, column: str, states: Snapshot) -> DataFrame:
    """Return the rows of ``df`` whose ``column`` is in ``states``.

    A small key set is pushed down to the scan to allow file skipping.
    """
    keys = states.frame.toDF(column)
    return join_state_columns(
        prefilter_by_keys(df, keys, column), column, states.frame, how="left_semi"
    )


def _find_unseparated_pairs(
    lts: Lts, pairs: Snapshot, start: DataFrame | None = None
) -> DataFrame:
    """Return the ``pairs`` that refining ``lts`` never separates, stopping early if none remain.

    Comparing the pairs scans every state, which narrow and worklist rounds avoid. The comparison therefore backs off
    exponentially, running after 1, 2, 4, 8... such rounds.
    """
    if pairs.rows:
        with Refinement(lts, start) as refinement:
            while pairs.rows and not refinement.stable:
                refinement.advance()
                if (
                    refinement.stable
                    or (
                        refinement.steps[NARROW] + refinement.steps[WORKLIST]
                    ).bit_count()
                    <= 1
                ):
                    pairs = _with_equal(pairs, refinement.signatures, "signature")
    return pairs.frame


def _with_equal(pairs: Snapshot, per_state: DataFrame, column: str) -> Snapshot:
    joined = join_state_columns(
        join_state_columns(pairs.frame, "src", per_state, one=column),
        "dst",
        per_state,
        other=column,
    )
    return materialize(joined.where("one = other").select(*_PAIR_COLUMNS))
