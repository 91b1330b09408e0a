"""Validate a stream of run logs against a labelled transition system."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from statefold.model import Lts
from statefold.operators.successions import SuccessionIndex
from statefold.plans.concurrency import run_concurrently
from statefold.sources.versioned import AppendTable
from statefold.streaming.batches import start_foreach_batch


class RunMonitor:
    """Detects pairs of consecutive actions in a run that the system can never perform in sequence.

    One state store deduplicates resent steps. A second has one row per step, pairing it with its predecessor
    regardless of arrival order. A row is never updated once it is complete, so each pair is reported exactly once
    without a timeout. Arbitrarily late steps must still be processed, so there is no watermark.

    Attributes:
        violations: One row per invalid pair, keyed by the run ID and step number of its second step.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._pair_counts = AppendTable(
            spark, f"{folder}/pair_counts", "hour_start timestamp_ntz, n_pairs bigint"
        )
        self.violations = AppendTable(
            spark,
            f"{folder}/violations",
            "run_id bigint, step_no bigint, hour_start timestamp_ntz, first string, second string",
        )

    def start(
        self, log_df: DataFrame, lts: Lts, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Build the timestamp from its fields because date_trunc would convert through the session time zone.
        hour_expr = "make_timestamp_ntz(year(logged_at), month(logged_at), day(logged_at), hour(logged_at), 0, 0)"
        stack_expr = f"stack(2, step_no + 1L, label, NULL, NULL, bigint(step_no), NULL, label, {hour_expr})"
        steps_df = log_df.where("label IS NOT NULL").dropDuplicates(
            ["run_id", "step_no"]
        )
        pairs_df = (
            steps_df.selectExpr(
                "run_id", f"{stack_expr} AS (step_no, first, second, hour_start)"
            )
            .groupBy("run_id", "step_no")
            .agg(
                *(F.min(name).alias(name) for name in ("first", "second", "hour_start"))
            )
        )
        write_batch = partial(self._write, SuccessionIndex(lts))
        return start_foreach_batch(
            pairs_df, self._folder, write_batch, trigger_interval, output_mode="update"
        )

    def hourly(self) -> DataFrame:
        """Return ``hour_start, n_pairs, n_violations, n_violating_runs`` for each hour with at least one pair."""
        pair_counts_df = (
            self._pair_counts.read()
            .groupBy("hour_start")
            .agg(F.sum("n_pairs").alias("n_pairs"))
        )
        violation_counts_df = (
            self.violations.read()
            .groupBy("hour_start")
            .agg(
                count("*").alias("n_violations"),
                count_distinct("run_id").alias("n_violating_runs"),
            )
        )
        return pair_counts_df.join(violation_counts_df, "hour_start", "left").fillna(0)

    def _write(self, index: SuccessionIndex, batch_df: DataFrame, version: int) -> None:
        pairs_df = batch_df.dropna(subset=["first", "second"])
        run_concurrently(
            pairs_df.sparkSession,
            partial(self.violations.append, version, index.impossible(pairs_df)),
            partial(
                self._pair_counts.append,
                version,
                pairs_df.groupBy("hour_start").agg(count("*").alias("n_pairs")),
            ),
        )
