"""Build the history of actions preceding each step of a run, which is the input to both learners.

A *symbol* is a prefixed label, the padding before the start of a run, or the end-of-run marker. A *history* is the
array of the most recent symbols. A *context* is a possibly empty suffix of a history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from statefold.operators.runs import Traces
from statefold.plans.checkpoints import materialize, union_all
from statefold.plans.joins import skew_join

START, END = "^", "$"
_LABEL_PREFIX = ":"


def positions(traces: Traces, memory: int) -> DataFrame:
    """Return ``run_id, step_no, history, symbol`` for every step and for the end of every run.

    Each step is exploded to the positions whose history includes it, which avoids a window function over long runs.
    """
    if memory < 1:
        raise ValueError(f"memory must be at least 1, got {memory}")
    exploded_steps = traces.steps.selectExpr(
        "run_id",
        "step_no",
        f"concat('{_LABEL_PREFIX}', label) AS symbol",
        f"explode(sequence(0, {memory})) AS age",
    )
    end_markers = traces.runs.selectExpr("run_id", "n_steps + 1", f"'{END}'", "0")
    current_symbol, *lagged_symbols = (
        F.max(when(col("age") == lag, col("symbol"))) for lag in range(memory + 1)
    )
    history = array(
        *(coalesce(symbol, lit(START)) for symbol in reversed(lagged_symbols))
    )
    return (
        exploded_steps.union(end_markers)
        .withColumn("step_no", col("step_no") + col("age"))
        .groupBy("run_id", "step_no")
        .agg(history.alias("history"), current_symbol.alias("symbol"))
        .where("symbol IS NOT NULL")
    )


def build_adaptive_histories(
    traces: Traces, select_to_extend: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like ``positions``, but with variable-length histories that double in length until no longer selected.

    Args:
        select_to_extend: Takes all positions of the candidate histories and returns the ``history`` values to extend.
    """
    position_key = ["run_id", "step_no"]
    symbols = traces.steps.selectExpr(
        "run_id", "step_no AS at", f"concat('{_LABEL_PREFIX}', label) AS earlier"
    ).union(traces.runs.selectExpr("run_id", "0L", f"'{START}'"))
    steps = materialize(positions(traces, 2))
    finished = []
    length = 2
    while steps.rows:
        to_extend = select_to_extend(
            steps.frame.where(col("history")[0] != START)
        ).select("history")
        to_extend = materialize(to_extend).frame
        finished.append(skew_join(steps.frame, to_extend, ["history"], "left_anti"))
        lookback_expr = f"explode(sequence(greatest(step_no - {2 * length}, 0), step_no - {length + 1})) AS at"
        lookups = skew_join(
            steps.frame, to_extend, ["history"], "left_semi"
        ).selectExpr("*", lookback_expr)
        # Keep the history on one row per position; copying it to every exploded row would be quadratic in its length.
        payload = when(
            col("at") == col("step_no") - length - 1, struct("history", "symbol")
        ).alias("known")
        matched_symbols = lookups.select(*position_key, "at", payload).join(
            symbols, ["run_id", "at"]
        )
        older_symbols = sort_array(collect_list(struct("at", "earlier")))[
            "earlier"
        ].alias("older")
        extended = matched_symbols.groupBy(*position_key).agg(
            older_symbols, first("known", ignorenulls=True).alias("known")
        )
        extended = extended.select(*position_key, "older", "known.*")
        steps = materialize(
            extended.select(
                *position_key, concat("older", "history").alias("history"), "symbol"
            )
        )
        length *= 2
    return union_all([steps.frame, *finished])


def history_counts(steps: DataFrame) -> DataFrame:
    """Return ``history, symbol, n``: how often each symbol follows each history in the output of ``positions``."""
    return steps.groupBy("history", "symbol").agg(count("*").alias("n"))


def context_counts(counts: DataFrame) -> DataFrame:
    """Return ``context, symbol, n``: the ``history_counts`` summed by context, for every context length."""
    contexts = counts.withColumn("context", explode(suffixes("history")))
    return contexts.groupBy("context", "symbol").agg(F.sum("n").alias("n"))


def match_longest_suffix(df: DataFrame, column: str, contexts: DataFrame) -> DataFrame:
    """Join each distinct value of ``column`` to the row of ``contexts`` whose ``context`` is its longest suffix."""
    candidates = (
        df.select(column).distinct().withColumn("context", explode(suffixes(column)))
    )
    longest_match = max_by(struct(*contexts.columns), size("context")).alias("longest")
    return (
        skew_join(candidates, contexts, ["context"])
        .groupBy(column)
        .agg(longest_match)
        .select(column, "longest.*")
    )


def suffixes(column: str) -> Column:
    return expr(
        f"transform(sequence(0, size({column})), n -> slice({column}, size({column}) - n + 1, n))"
    )


def prefixes(column: str) -> Column:
    return expr(f"transform(sequence(0, size({column})), n -> slice({column}, 1, n))")


def symbol_to_label(symbol_col: str) -> Column:
    """Strip the prefix from a symbol to get its label, or return null for the end-of-run marker."""
    return when(col(symbol_col) != END, substr(symbol_col, lit(len(_LABEL_PREFIX) + 1)))
