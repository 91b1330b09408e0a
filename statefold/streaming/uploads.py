"""Streaming jobs that ingest AUT lines and minimize uploaded AUT files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from statefold.functions.aut_syntax import EDGE, MALFORMED
from statefold.operators.reduction import minimize
from statefold.plans.concurrency import run_concurrently
from statefold.plans.joins import prefilter_by_keys, skew_join
from statefold.sources.aut import (
    FILE_KEY,
    FILE_STATS_SCHEMA,
    merge_file_stats,
    parse_lines,
    read_aut,
    compute_file_stats,
)
from statefold.sources.versioned import AppendTable, UpsertTable
from statefold.streaming.batches import start_foreach_batch


class AutIngest:
    """Parses lines as they arrive, in any order, and incrementally updates each file's validation status.

    Attributes:
        edges: The parsed edge lines.
        quarantine: The malformed lines.
        verdicts: Each file's current statistics and status, as computed by ``compute_file_stats``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        line_key_schema = "file_id bigint, line_no bigint"
        self._folder = folder
        self.edges = AppendTable(
            spark,
            f"{folder}/edges",
            f"{line_key_schema}, src bigint, label string, dst bigint",
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{line_key_schema}, line_text string"
        )
        self.verdicts = UpsertTable(
            AppendTable(spark, f"{folder}/verdicts", FILE_STATS_SCHEMA), FILE_KEY
        )

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            parse_lines(lines_df), self._folder, self._write, trigger_interval
        )

    def _write(self, parsed_df: DataFrame, version: int) -> None:
        batch_stats_df = compute_file_stats(parsed_df)
        previous_stats_df = self.verdicts.read(before=version).join(
            batch_stats_df, "file_id", "left_semi"
        )
        run_concurrently(
            parsed_df.sparkSession,
            partial(self.edges.append, version, parsed_df.where(col("kind") == EDGE)),
            partial(
                self.quarantine.append,
                version,
                parsed_df.where(col("kind") == MALFORMED),
            ),
            partial(
                self.verdicts.upsert,
                version,
                merge_file_stats(previous_stats_df.unionByName(batch_stats_df)),
            ),
        )


class UploadReducer:
    """Minimizes each file as soon as its upload is registered.

    Attributes:
        reduced_edges: The edges between the blocks of each valid file.
        outcomes: One row per upload. The counts are null unless the file is valid.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.reduced_edges = AppendTable(
            spark,
            f"{folder}/reduced_edges",
            "file_id bigint, src bigint, label string, dst bigint",
        )
        self.outcomes = AppendTable(
            spark,
            f"{folder}/outcomes",
            "file_id bigint, valid boolean, n_blocks bigint, n_reduced_edges bigint",
        )

    def start(
        self,
        uploads_df: DataFrame,
        lines_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming the ``uploads_df`` stream. ``lines_df`` must already contain each upload's text."""
        return start_foreach_batch(
            uploads_df.select("file_id"),
            self._folder,
            partial(self._write, lines_df),
            trigger_interval,
        )

    def _write(self, lines_df: DataFrame, files_df: DataFrame, version: int) -> None:
        reduction = minimize(
            read_aut(
                skew_join(
                    prefilter_by_keys(lines_df, files_df, *FILE_KEY),
                    files_df,
                    FILE_KEY,
                    "left_semi",
                )
            ).models
        )
        outcomes_df = files_df.join(reduction.sizes(), "file_id", "left").withColumn(
            "valid", isnotnull("n_blocks")
        )
        run_concurrently(
            files_df.sparkSession,
            partial(self.reduced_edges.append, version, reduction.edges),
            partial(self.outcomes.append, version, outcomes_df),
        )
