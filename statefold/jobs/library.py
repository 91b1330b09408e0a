"""Restartable job that computes bisimulation classes and minimised systems for a library of AUT files."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from statefold.operators.reduction import minimize
from statefold.plans.checkpoints import materialize, temporary_snapshots
from statefold.plans.concurrency import run_concurrently
from statefold.plans.joins import skew_join
from statefold.sources.aut import FILE_KEY, read_aut
from statefold.sources.tables import STATUS_OK
from statefold.sources.versioned import AppendTable

# Each batch rescans the input, so keep the number of batches small.
_LINES_PER_WAVE = 1_000_000_000
_MAX_WAVES = 16


class LibraryRun:
    """Manages the output tables of one run under ``output``.

    Files are processed in batches. Each batch writes its ``report`` rows last, which commits its files as
    completed. A restart therefore reprocesses at most the interrupted batch and overwrites its output.
    """

    def __init__(self, spark: SparkSession, output: str):
        def make_table(name: str, columns_ddl: str) -> AppendTable:
            return AppendTable(
                spark, f"{output}/{name}", f"file_id bigint, {columns_ddl}"
            )

        self._spark = spark
        self._blocks = make_table("blocks", "state bigint, block bigint")
        self._reduced_edges = make_table(
            "reduced_edges", "src bigint, label string, dst bigint"
        )
        self._quarantine = make_table(
            "quarantine", "line_no bigint, line_text string, reason string"
        )
        self._report = make_table(
            "report",
            "file_name string, status string, n_states bigint, n_edges bigint, n_blocks bigint, n_reduced_edges bigint",
        )

    def report(self) -> DataFrame:
        """Return each completed file's status and, for ``ok`` files, its sizes before and after minimisation."""
        return self._finished(self._report)

    def blocks(self) -> DataFrame:
        return self._finished(self._blocks)

    def reduced_edges(self) -> DataFrame:
        return self._finished(self._reduced_edges)

    def quarantine(self) -> DataFrame:
        return self._finished(self._quarantine)

    def run(
        self, lines_df: DataFrame, uploads_df: DataFrame, n_batches: int | None = None
    ) -> DataFrame:
        """Process every pending file in ``lines_df`` or ``uploads_df`` and return the report.

        Args:
            n_batches: Number of batches to split the pending files into; by default derived from their line count.
        """
        all_files_df = (
            lines_df.groupBy("file_id")
            .count()
            .join(uploads_df.select("file_id", "file_name"), "file_id", "full")
        )
        pending = materialize(
            all_files_df.join(self.report(), "file_id", "left_anti"),
            n_lines=F.sum("count"),
        )
        if pending.rows:
            n_batches = n_batches or min(
                _MAX_WAVES,
                math.ceil((pending.metrics["n_lines"] or 1) / _LINES_PER_WAVE),
            )
            for batch_id in range(n_batches):
                in_batch = (
                    pmod(F.hash("file_id", lit("wave")), lit(n_batches)) == batch_id
                )
                files_df = pending.frame.where(in_batch).drop("count")
                self._finish(
                    files_df,
                    skew_join(
                        lines_df.where(in_batch), files_df, FILE_KEY, "left_semi"
                    ),
                )
        return self.report()

    @temporary_snapshots()
    def _finish(self, files_df: DataFrame, lines_df: DataFrame) -> None:
        version = self._report.next_version()
        library = read_aut(lines_df, files_df)
        reduction = minimize(library.lts)
        run_concurrently(
            self._spark,
            partial(self._blocks.append, version, reduction.partition),
            partial(self._reduced_edges.append, version, reduction.edges),
            partial(self._quarantine.append, version, library.rejected_lines),
        )
        is_ok = col("status") == STATUS_OK
        report_df = (
            files_df.join(library.tallies.frame, "file_id")
            .join(reduction.sizes(), "file_id", "left")
            .join(library.lts.edges.groupBy("file_id").count(), "file_id", "left")
            .withColumn("n_states", when(is_ok, col("n_states")))
            .withColumn("n_edges", when(is_ok, coalesce("count", lit(0))))
        )
        self._report.append(version, report_df)

    def _finished(self, table: AppendTable) -> DataFrame:
        return table.read(self._report.versions()).drop("version")
