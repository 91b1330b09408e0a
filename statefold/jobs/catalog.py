"""Persistent catalog of the minimised form of each model's latest valid revision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from statefold.operators.reduction import minimize
from statefold.plans.checkpoints import materialize, temporary_snapshots
from statefold.plans.joins import skew_join
from statefold.sources.aut import FILE_KEY, read_aut
from statefold.sources.versioned import AppendTable, UpsertTable


class ModelCatalog:
    """Manages the ``entries``, ``edges`` and ``rejected`` tables under ``folder``.

    A merge writes edges before entries, and edges are only read up to the latest ``entries`` version, so
    partial writes from a failed merge are not visible to readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, key: str, columns_ddl: str) -> UpsertTable:
            return UpsertTable(
                AppendTable(spark, f"{folder}/{name}", f"{key} bigint, {columns_ddl}"),
                (key,),
            )

        self._entries = make_table(
            "entries",
            "model_id",
            "file_id bigint, uploaded_at timestamp_ntz, n_states bigint, n_blocks bigint, n_reduced_edges bigint",
        )
        self._edges = make_table(
            "edges", "model_id", "file_id bigint, src bigint, label string, dst bigint"
        )
        self._rejected = make_table("rejected", "file_id", "reason string")

    def entries(self) -> DataFrame:
        return self._entries.read()

    def reduced_edges(self) -> DataFrame:
        return self._edges.read(before=self._entries.log.next_version()).where(
            "src IS NOT NULL"
        )

    def rejected(self) -> DataFrame:
        return self._rejected.read()

    @temporary_snapshots()
    def merge(self, uploads_df: DataFrame, lines_df: DataFrame) -> None:
        """Upsert a batch of ``file_id, model_id, uploaded_at`` rows whose file contents are in ``lines_df``.

        The latest valid upload per model is kept, with ties broken by the largest file id, so merges are idempotent
        and order-independent. Only revisions that update the catalog are minimised.
        """
        uploads_df = materialize(
            uploads_df.select("file_id", "model_id", "uploaded_at")
        ).frame
        library = read_aut(
            skew_join(lines_df, uploads_df, FILE_KEY, "left_semi"), uploads_df
        )
        self._report(library.rejected)

        revision = struct("uploaded_at", "file_id")
        updates = materialize(
            uploads_df.where("model_id IS NOT NULL")
            .join(library.valid, "file_id", "left_semi")
            .groupBy("model_id")
            .agg(F.max(revision).alias("offered"))
            .join(
                self.entries().select("model_id", revision.alias("stored")),
                "model_id",
                "left",
            )
            .where("stored IS NULL OR offered > stored")
            .select("model_id", "offered.*")
        )
        if updates.rows:
            version = self._entries.log.next_version()
            reduction = minimize(library.models.only(updates.frame))
            # Add a null-edge tombstone per updated model so its old edges are cleared even if the new revision has none.
            edges_df = skew_join(reduction.edges, updates.frame, FILE_KEY).unionByName(
                updates.frame, allowMissingColumns=True
            )
            entries_df = updates.frame.join(library.valid, "file_id").join(
                reduction.sizes(), "file_id"
            )
            self._edges.upsert(version, edges_df)
            self._entries.upsert(version, entries_df)

    def _report(self, rejected_df: DataFrame) -> None:
        new_rejections = materialize(
            rejected_df.join(self.rejected(), ["file_id", "reason"], "left_anti")
        )
        if new_rejections.rows:
            self._rejected.upsert(
                self._rejected.log.next_version(), new_rejections.frame
            )
