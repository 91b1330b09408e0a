"""Learn a probabilistic automaton from traces, and score traces by their likelihood under it."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from statefold.functions.digests import digest
from statefold.operators import histories
from statefold.operators.runs import Traces
from statefold.plans.checkpoints import materialize, temporary_snapshots
from statefold.plans.frontier import follow_pointers
from statefold.plans.joins import skew_join
from statefold.plans.ordering import number_rows

# Penalty for retaining a context, in parameters. So many long contexts are tested that encoding one must have a cost.
_CONTEXT_PENALTY = 2
# Short LSH bands match loosely similar contexts; long bands separate them from dissimilar ones with higher support.
_HASHES_PER_BAND = (2, 2, 4, 4, 8, 8)


@dataclass(frozen=True)
class StochasticAutomaton:
    """A deterministic automaton with per-state probabilities for each action and for termination.

    Attributes:
        contexts: ``context, state``. A history maps to the state of the longest context that is its suffix.
        counts: ``state, symbol, dst, n``: transition counts from the training runs. State 0 is the initial state.
    """

    contexts: DataFrame
    counts: DataFrame

    @property
    def transitions(self) -> DataFrame:
        """Transitions as ``src, label, dst, n_steps, probability``. A null label and target mark the end of a run."""
        return (
            skew_join(self.counts, self._totals, ["state"])
            .withColumn("label", histories.symbol_to_label("symbol"))
            .selectExpr(
                "state AS src",
                "label",
                "dst",
                "n AS n_steps",
                "n / total AS probability",
            )
        )

    def score(self, traces: Traces) -> DataFrame:
        """Return ``run_id, n_steps, log_likelihood, perplexity`` for each trace, scoring its termination as well.

        Witten-Bell smoothing towards the global symbol frequencies gives unseen steps a nonzero probability.
        """
        symbol_counts = self.counts.groupBy("symbol").agg(F.sum("n").alias("n_overall"))
        global_counts = materialize(symbol_counts, total=F.sum("n_overall"))
        steps = _assign_contexts(traces, self.contexts)
        steps = skew_join(steps, self.counts, ["state", "symbol"], "left")
        steps = skew_join(steps, self._totals, ["state"], "left")
        steps = skew_join(steps, global_counts.frame, ["symbol"], "left")

        backoff_probability = (col("n_overall") + 1) / (
            (global_counts.metrics["total"] or 0) + global_counts.rows + 1
        )
        log_probability = log(
            (col("n") + col("n_kinds") * backoff_probability)
            / (col("total") + col("n_kinds"))
        )
        return (
            steps.fillna({"n": 0, "total": 0, "n_kinds": 1, "n_overall": 0})
            .groupBy("run_id")
            .agg(
                (count("*") - 1).alias("n_steps"),
                F.sum(log_probability).alias("log_likelihood"),
                exp(-avg(log_probability)).alias("perplexity"),
            )
        )

    @property
    def _totals(self) -> DataFrame:
        return self.counts.groupBy("state").agg(
            F.sum("n").alias("total"), count("*").alias("n_kinds")
        )


def learn_stochastic_automaton(traces: Traces) -> StochasticAutomaton:
    """Learn an automaton in two passes by merging histories with statistically similar futures.

    The first pass drops older symbols that do not affect a history's next-action distribution. A history is
    extended while its remaining log loss exceeds the cost of a longer context; there is no other length limit.
    The second pass compares each remaining context with a few similar candidates of higher support, and merges it
    into the best-supported one whose distribution matches. Both passes use the Bayesian information criterion (BIC).
    """
    parameter_cost = (
        math.log(traces.runs.agg(F.sum(col("n_steps") + 1)).first()[0] or 1) / 2
    )

    def select_histories_to_extend(steps: DataFrame) -> DataFrame:
        log_loss = expr("sum(n) * ln(sum(n)) - sum(n * ln(n)) AS log_loss")
        losses = histories.history_counts(steps).groupBy("history").agg(log_loss)
        return losses.where(col("log_loss") > (1 + _CONTEXT_PENALTY) * parameter_cost)

    candidate_counts = histories.context_counts(
        histories.history_counts(
            histories.build_adaptive_histories(traces, select_histories_to_extend)
        )
    )
    selected_contexts = _select_informative_contexts(
        materialize(candidate_counts).frame, parameter_cost
    )
    steps = materialize(
        _assign_contexts(traces, selected_contexts).drop("history")
    ).frame
    counts = materialize(
        steps.groupBy("context", "symbol").agg(count("*").alias("n"))
    ).frame
    return _build_automaton(
        materialize(
            skew_join(
                steps,
                _merge_contexts(counts, selected_contexts, parameter_cost),
                ["context"],
            )
        ).frame
    )


def _assign_contexts(traces: Traces, contexts: DataFrame) -> DataFrame:
    """Left join each position in ``traces`` to its longest matching context."""
    histories_to_extend = contexts.where("size(context) > 0").selectExpr(
        "slice(context, 2, size(context)) AS tail"
    )
    histories_to_extend = materialize(
        histories_to_extend.select(
            explode(histories.suffixes("tail")).alias("history")
        ).distinct()
    ).frame
    steps = materialize(
        histories.build_adaptive_histories(traces, lambda _: histories_to_extend)
    ).frame
    return skew_join(
        steps,
        histories.match_longest_suffix(steps, "history", contexts),
        ["history"],
        "left",
    )


def _select_informative_contexts(counts: DataFrame, parameter_cost: float) -> DataFrame:
    """Return the contexts that predict better than their parent, plus all their contiguous subsequences.

    A context's parent is the context without its oldest symbol. Nearly all contexts are long and get rejected,
    so they are evaluated by digest, and only the accepted ones are read in full.
    """
    context_id = digest("context")
    parent_id = when(
        size("context") > 0, digest(expr("slice(context, 2, size(context))"))
    )
    with temporary_snapshots() as snapshot_scope:
        hashed_counts = materialize(
            counts.select(
                context_id.alias("context"), parent_id.alias("other"), "symbol", "n"
            )
        ).frame
        parent_pairs = (
            hashed_counts.where("other IS NOT NULL")
            .select("context", "other")
            .distinct()
        )
        redundant_contexts = _alike(
            parent_pairs, hashed_counts.drop("other"), parameter_cost, _CONTEXT_PENALTY
        )
        informative_ids = materialize(
            hashed_counts.select("context")
            .distinct()
            .join(redundant_contexts, "context", "left_anti")
            .toDF("name")
        ).frame
        subcontexts = (
            skew_join(
                counts.select("context", context_id.alias("name")),
                informative_ids,
                ["name"],
                "left_semi",
            )
            .distinct()
            .select(explode(histories.suffixes("context")).alias("suffix"))
            .distinct()
            .select(explode(histories.prefixes("suffix")).alias("context"))
        )
        return snapshot_scope.keep(materialize(subcontexts.distinct())).frame


def _merge_contexts(
    counts: DataFrame, kept: DataFrame, parameter_cost: float
) -> DataFrame:
    """Cluster similar contexts and return ``context, leader``, where ``leader`` is the cluster representative.

    The ``carried`` column holds a context's longest suffix that is a proper prefix of a context in ``kept``. Only
    contexts with the same ``carried`` value may merge, so their later futures agree and the automaton stays
    deterministic. An action is frequent if it has at least half the context's maximum count, so every context has
    one. Merge candidates share either a frequent action with a similar probability, or an LSH key of their
    next-action distributions.
    """
    context_prefixes = kept.selectExpr(
        "slice(context, 1, greatest(size(context) - 1, 0)) AS context"
    ).distinct()
    carried_suffixes = histories.match_longest_suffix(
        counts.selectExpr("context AS own"), "own", context_prefixes
    ).toDF("context", "carried")
    totals = (
        counts.groupBy("context")
        .agg(F.sum("n").alias("total"), F.max("n").alias("most"))
        .join(carried_suffixes, "context")
    )
    totals = materialize(totals).frame
    probability_bins = expr(
        "explode(array(floor(log2(total / n)), floor(log2(total / n)) + 1)) AS scale"
    )
    frequent_actions = (
        skew_join(counts, totals, ["context"])
        .where("2 * n >= most")
        .select("*", probability_bins)
    )
    blocking_keys = frequent_actions.select(
        "context", xxhash64("scale", "symbol").alias("key")
    ).union(_compute_lsh_keys(counts))
    bucket_members = materialize(skew_join(blocking_keys, totals, ["context"])).frame
    merge_chains = follow_pointers(
        counts.selectExpr("context", "context AS state"),
        _find_merge_targets(bucket_members, counts, parameter_cost),
    )
    return merge_chains.groupBy("context").agg(max_by("state", "hops").alias("leader"))


def _compute_lsh_keys(counts: DataFrame) -> DataFrame:
    """Return ``context, key``: one weighted MinHash key per LSH band of each next-action distribution.

    Each draw samples the action that minimizes an exponential variate divided by its count. The variates are the same
    for every context, so the more similar two distributions are, the more often they sample the same action.
    """
    bands = [
        band for band, n_draws in enumerate(_HASHES_PER_BAND) for _ in range(n_draws)
    ]
    exponential_variate = -log(
        (pmod(xxhash64("draw", "symbol"), lit(2**40)) + 0.5) / 2**40
    )
    return (
        counts.select("*", posexplode(lit(bands)).alias("draw", "band"))
        .groupBy("context", "band", "draw")
        .agg(
            min_by(xxhash64("symbol", "draw"), exponential_variate / col("n")).alias(
                "winner"
            )
        )
        .groupBy("context", "band")
        .agg(bit_xor("winner").alias("key"))
        .drop("band")
    )


def _find_merge_targets(
    bucket_members: DataFrame, counts: DataFrame, parameter_cost: float
) -> DataFrame:
    """Return ``state, next``: each context and the best-supported similar representative of its buckets, if any.

    A bucket's representative is its context with the highest support, so each context is compared once per key,
    regardless of bucket size.
    """
    bucket_columns = ["carried", "key"]
    representatives = bucket_members.groupBy(*bucket_columns).agg(
        expr("max(struct(total, context)).context AS other")
    )
    pairs = (
        skew_join(bucket_members, representatives, bucket_columns)
        .where("context != other")
        .select("context", "other")
        .distinct()
    )
    best_target = expr("max(struct(other_total, other)).other AS next")
    return (
        _alike(pairs, counts, parameter_cost)
        .groupBy(col("context").alias("state"))
        .agg(best_target)
    )


def _alike(
    pairs: DataFrame,
    counts: DataFrame,
    parameter_cost: float,
    extra_parameters: int = 0,
) -> DataFrame:
    """Return the ``context, other`` pairs whose pooling loses no more log-likelihood than the saved parameters cost."""

    def mixing_entropy(x: str, y: str) -> Column:
        return expr(f"{x} * ln(1 + {y} / {x}) + {y} * ln(1 + {x} / {y})")

    totals = counts.groupBy("context").agg(F.sum("n").alias("total"))
    counts_with_totals = skew_join(counts, totals, ["context"]).select(
        "context", "symbol", "n", "total"
    )
    other_counts = counts_with_totals.toDF("other", "symbol", "other_n", "other_total")
    pooling_loss = mixing_entropy("total", "other_total") - F.sum(
        mixing_entropy("n", "other_n")
    )
    return (
        skew_join(
            skew_join(counts_with_totals, pairs, ["context"]),
            other_counts,
            ["other", "symbol"],
        )
        .groupBy("context", "other", "total", "other_total")
        .agg(
            (pooling_loss <= (count("*") + extra_parameters) * parameter_cost).alias(
                "alike"
            )
        )
        .where("alike")
    )


def _build_automaton(steps: DataFrame) -> StochasticAutomaton:
    """Build an automaton with one state per ``leader`` from ``run_id, step_no, symbol, context, leader`` rows."""
    representatives = steps.groupBy("leader").agg(expr("min(step_no) = 1 AS starts"))
    steps = materialize(
        skew_join(
            steps,
            number_rows(representatives, [desc("starts"), "leader"], "state"),
            ["leader"],
        )
    ).frame
    next_steps = steps.selectExpr("run_id", "step_no - 1 AS step_no", "state AS dst")
    transitions = steps.join(next_steps, ["run_id", "step_no"], "left")
    counts = materialize(
        transitions.groupBy("state", "symbol", "dst").agg(count("*").alias("n"))
    ).frame
    return StochasticAutomaton(steps.select("context", "state").distinct(), counts)
