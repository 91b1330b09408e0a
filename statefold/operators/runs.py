"""Build automata from logged executions and replay those executions on a system.

Each trace prefix is keyed by the digest of its step numbers and labels. Runs with a common prefix
therefore share rows, and no run or prefix is ever collected into a list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, expr, lit, struct

from statefold.functions.digests import digest, empty_digest, xor_digests
from statefold.model import Lts, join_state_columns, remap_endpoints
from statefold.operators.bisimulation import k_bisimulation
from statefold.operators.blocks import with_move_digest
from statefold.plans.checkpoints import materialize, union_all
from statefold.plans.frontier import expand_levels
from statefold.plans.joins import skew_join
from statefold.plans.ordering import number_rows, running_digest
from statefold.plans.placement import Frontier, LookupTable


@dataclass(frozen=True)
class Traces:
    """The longest valid prefix of each logged run.

    Attributes:
        runs: ``run_id, n_steps, started_at``, including runs with an empty trace.
        steps: ``run_id, step_no, label, n_steps`` with ``step_no`` from 1 to ``n_steps``.
    """

    runs: DataFrame
    steps: DataFrame

    @classmethod
    def from_log(cls, log: DataFrame) -> Traces:
        """Truncate each run in ``run_id, step_no, logged_at, label`` before its first missing step or null label."""
        valid_steps = log.where("label IS NOT NULL AND step_no >= 1").selectExpr(
            "run_id", "bigint(step_no) AS step_no", "label"
        )
        # Find the first gap: a trace ends at the lowest step number, starting from 0, with no valid next step.
        run_starts = log.selectExpr(
            "run_id", "0L AS n_steps", "false AS continues", "logged_at"
        )
        candidate_ends = (
            valid_steps.selectExpr(
                "run_id",
                "stack(2, step_no, false, step_no - 1, true) AS (n_steps, continues)",
            )
            .unionByName(run_starts, allowMissingColumns=True)
            .groupBy("run_id", "n_steps")
            .agg(
                bool_or("continues").alias("continues"),
                F.min("logged_at").alias("logged_at"),
            )
        )
        runs = materialize(
            candidate_ends.groupBy("run_id").agg(
                expr("min(if(continues, NULL, n_steps)) AS n_steps"),
                F.min("logged_at").alias("started_at"),
            )
        ).frame
        steps = skew_join(
            valid_steps.distinct(), runs.drop("started_at"), ["run_id"]
        ).where("step_no <= n_steps")
        return cls(runs, materialize(steps).frame)

    def where(self, condition: Column) -> Traces:
        """Return the traces of the ``runs`` that satisfy ``condition``."""
        runs = self.runs.where(condition)
        return Traces(
            runs, skew_join(self.steps, runs.select("run_id"), ["run_id"], "left_semi")
        )

    @cached_property
    def walks(self) -> DataFrame:
        """``steps`` with the prefix digests before (``src``) and after (``dst``) each step."""
        step_digest = digest("step_no", "label")
        steps_with_prefix = running_digest(
            self.steps, ["run_id"], "step_no", step_digest, "dst"
        )
        return materialize(
            steps_with_prefix.withColumn("src", xor_digests("dst", step_digest))
        ).frame

    @cached_property
    def prefixes(self) -> DataFrame:
        """``state, is_initial, is_final, first`` per prefix, where ``first`` is its minimum ``(run_id, length)``."""
        visits = self.walks.selectExpr(
            "dst AS state", "run_id", "step_no", "n_steps"
        ).union(self.runs.select(empty_digest(), "run_id", lit(0), "n_steps"))
        return materialize(
            visits.groupBy("state").agg(
                expr("min(step_no) = 0 AS is_initial"),
                expr("bool_or(step_no = n_steps) AS is_final"),
                expr("struct(min(run_id) AS run_id, min(step_no) AS length) AS first"),
            )
        ).frame

    @property
    def prefix_tree(self) -> Lts:
        return Lts(self.prefixes, self.walks.select("src", "label", "dst").distinct())


def exact_automaton(traces: Traces) -> DataFrame:
    """Return the minimal DFA that accepts exactly these traces, as ``src, label, dst, dst_final, n_steps``.

    Prefixes with the same set of suffixes are merged into one state. Suffix digests are computed backwards
    from the end of each run, so this takes a single aggregation regardless of run length.
    """
    step_digest = digest("n_after", "label")
    steps_with_remaining = traces.walks.withColumn(
        "n_after", col("n_steps") - col("step_no")
    )
    suffixes = running_digest(
        steps_with_remaining, ["run_id"], "n_after", step_digest, "suffix"
    ).select("src", "suffix")
    prefixes_with_suffixes = with_move_digest(
        traces.prefixes, suffixes, name="suffixes"
    )
    return _merge_prefix_blocks(
        traces,
        prefixes_with_suffixes.withColumn("block", struct("suffixes", "is_final")),
    )


def infer_by_tails(traces: Traces, k: int = 2) -> DataFrame:
    """Infer an automaton with k-tails, merging prefixes that have the same continuations of up to ``k`` steps.

    Returns ``src, label, dst, dst_final, n_steps``. The prefix tree is deterministic, so having equal
    k-tails is equivalent to k-bisimilarity.
    """
    return _merge_prefix_blocks(
        traces, traces.prefixes.join(k_bisimulation(traces.prefix_tree, k), "state")
    )


def _merge_prefix_blocks(traces: Traces, prefixes: DataFrame) -> DataFrame:
    """Return the edges between the ``block`` values of ``prefixes``, numbering blocks from 0 by first visit."""
    prefixes = materialize(prefixes).frame
    blocks = prefixes.groupBy("block").agg(
        F.min("first").alias("first"), bool_or("is_final").alias("is_final")
    )
    numbered = skew_join(
        prefixes.select("state", "block"),
        number_rows(blocks, ["first"], "number"),
        ["block"],
    )
    state_mapping = materialize(
        numbered.selectExpr("state", "struct(number, is_final) AS merged")
    ).frame
    return (
        remap_endpoints(
            traces.walks.groupBy("src", "label", "dst").count(), state_mapping, "merged"
        )
        .selectExpr(
            "src.number AS src",
            "label",
            "dst.number AS dst",
            "dst.is_final AS dst_final",
            "count",
        )
        .groupBy("src", "label", "dst", "dst_final")
        .agg(F.sum("count").alias("n_steps"))
    )


def possible_steps(traces: Traces, lts: Lts) -> DataFrame:
    """Return ``prefix, longer, src, label, dst``: each edge that extends a path matching ``prefix`` to ``longer``."""
    lts.require_single()
    steps = traces.walks.selectExpr(
        "src AS prefix", "label", "dst AS longer"
    ).distinct()
    candidate_edges = skew_join(
        lts.transitions, traces.steps.select("label").distinct(), ["label"], "left_semi"
    ).distinct()
    prefix_lookup = LookupTable(steps, ["prefix"])
    edge_lookup = LookupTable(candidate_edges, ["label", "src"])
    columns = ["prefix", "longer", "src", "label", "dst"]

    def expand_frontier(frontier: Frontier) -> Frontier:
        positions = frontier.select("longer AS prefix", "dst AS src").then(
            lambda df: df.distinct()
        )
        return positions.join(prefix_lookup).join(edge_lookup).select(*columns)

    first_edges = join_state_columns(
        edge_lookup.frame, "src", lts.initial_states, how="left_semi"
    )
    first_steps = skew_join(
        first_edges, steps.where(col("prefix") == empty_digest()), ["label"]
    )
    return union_all(
        [
            level.frame
            for level in expand_levels(first_steps.select(*columns), expand_frontier)
        ]
    )


def replay(traces: Traces, lts: Lts) -> DataFrame:
    """Replay every trace on a single system from its initial states, following all branches.

    Returns ``run_id, n_steps, n_matched, conforms, n_end_states``: how many steps the system can match, and
    how many states those steps can end in. Each prefix is replayed once, however many runs share it.
    """
    end_states = possible_steps(traces, lts).selectExpr(
        "longer AS prefix", "dst AS state"
    )
    positions = end_states.union(lts.initial_states.select(empty_digest(), "state"))
    end_state_counts = positions.groupBy("prefix").agg(
        count_distinct("state").alias("count")
    )
    visits = traces.walks.selectExpr(
        "dst AS prefix", "run_id", "step_no", "n_steps"
    ).union(traces.runs.select(empty_digest(), "run_id", lit(0), "n_steps"))
    matched_step_sql = "if(count IS NULL, NULL, step_no)"
    return (
        skew_join(visits, end_state_counts, ["prefix"], "left")
        .groupBy("run_id", "n_steps")
        .agg(
            expr(f"coalesce(max({matched_step_sql}), 0) AS n_matched"),
            expr(f"coalesce(max_by(count, {matched_step_sql}), 0) AS n_end_states"),
        )
        .selectExpr(
            "run_id",
            "n_steps",
            "n_matched",
            "n_matched = n_steps AS conforms",
            "n_end_states",
        )
    )
