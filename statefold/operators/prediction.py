"""Predict a run's next action from its most recent actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, size, sqrt, when

from statefold.operators.histories import (
    END,
    context_counts,
    history_counts,
    symbol_to_label,
    positions,
)
from statefold.operators.runs import Traces
from statefold.plans.checkpoints import materialize
from statefold.plans.joins import skew_join

# Minimum margin, in standard deviations, for a longer context's prediction to override a shorter context's.
_SWITCH_MARGIN = 2


def predict_next_actions(
    training: Traces, testing: Traces, memory: int = 2
) -> DataFrame:
    """Return ``run_id, step_no, actual, predicted`` for every step of ``testing``, given the preceding steps.

    The prediction is the action that most often followed the previous action in ``training``, falling back
    to the most frequent action overall. A longer context, of up to ``memory`` actions, overrides this
    only if its own counts significantly favour a different action.
    """
    is_action = col("symbol") != END
    counts = materialize(
        context_counts(history_counts(positions(training, memory).where(is_action)))
    ).frame
    test_steps = materialize(
        positions(testing, memory)
        .where(is_action)
        .withColumnRenamed("symbol", "actual")
    ).frame

    predictions = (
        test_steps.select("history")
        .distinct()
        .withColumn("symbol", lit(None).cast("string"))
    )
    for length in range(memory + 1):
        with_context = predictions.withColumn(
            "context", F.slice("history", memory - length + 1, length)
        )
        predictions = _update_predictions(
            with_context,
            counts.where(size("context") == length),
            lead=_SWITCH_MARGIN if length > 1 else 0,
        )
    return skew_join(test_steps, predictions, ["history"]).select(
        "run_id",
        "step_no",
        symbol_to_label("actual").alias("actual"),
        symbol_to_label("symbol").alias("predicted"),
    )


def _update_predictions(
    predictions: DataFrame, counts: DataFrame, lead: float
) -> DataFrame:
    """Replace each predicted ``symbol`` with the most frequent symbol for its ``context``.

    A prediction changes only if the difference in counts is at least ``lead`` standard deviations.
    """
    top_symbols = counts.groupBy("context").agg(
        expr("min(struct(-n, symbol)).symbol AS favourite"),
        F.max("n").alias("n_favourite"),
    )
    with_counts = skew_join(
        skew_join(predictions, top_symbols, ["context"], "left"),
        counts,
        ["context", "symbol"],
        "left",
    )
    top_count = col("n_favourite")
    current_count = coalesce("n", lit(0))
    predicted_symbol = when(
        top_count - current_count >= lead * sqrt(top_count + current_count),
        col("favourite"),
    ).otherwise(col("symbol"))
    return with_counts.select("history", predicted_symbol.alias("symbol"))
