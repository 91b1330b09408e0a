"""Persistent edge table that is updated by merging change records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statefold.model import Lts
from statefold.operators.changes import (
    EDGE_COLUMNS,
    validate_changes,
    get_latest_changes,
)
from statefold.plans.checkpoints import materialize, temporary_snapshots
from statefold.plans.concurrency import run_concurrently
from statefold.plans.joins import prefilter_by_keys
from statefold.sources.tables import STATUS_OK
from statefold.sources.versioned import AppendTable, UpsertTable

_CHANGE_COLUMNS = (
    "src bigint, label string, dst bigint, change_id bigint, changed_at timestamp_ntz"
)


class EdgeStore:
    """Manages the ``edges`` and ``quarantine`` tables under ``folder``.

    Each edge records the latest change applied to it, and a deleted edge is kept as a tombstone with
    ``present`` set to false. Late-arriving older changes and replayed changes therefore have no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(
            name: str, key: tuple[str, ...], columns_ddl: str
        ) -> UpsertTable:
            return UpsertTable(
                AppendTable(
                    spark, f"{folder}/{name}", f"{_CHANGE_COLUMNS}, {columns_ddl}"
                ),
                key,
            )

        self._spark = spark
        self._edges = make_table(
            "edges", tuple(EDGE_COLUMNS), "was_present boolean, present boolean"
        )
        self._quarantine = make_table(
            "quarantine", ("change_id",), "op string, status string"
        )

    def records(self) -> DataFrame:
        """Return all edge records, including tombstones, with their latest change and initial and current presence."""
        return self._edges.read()

    def edges(self) -> DataFrame:
        """Return the current edges as ``src, label, dst, last_change_id``."""
        return (
            self.records()
            .where("present")
            .select(*EDGE_COLUMNS, col("change_id").alias("last_change_id"))
        )

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def create(self, lts: Lts) -> None:
        """Write the edges of ``lts`` as version 0, unless the table already exists."""
        if not self._edges.log.versions():
            default_exprs = [
                "NULL AS change_id",
                "NULL AS changed_at",
                "true AS was_present",
                "true AS present",
            ]
            self._edges.upsert(0, lts.edges.selectExpr("*", *default_exprs))

    @temporary_snapshots()
    def merge(
        self, changes_df: DataFrame, states: DataFrame, version: int | None = None
    ) -> None:
        """Upsert valid changes and quarantine invalid ones. Only updated edges are written.

        Args:
            version: The version to write; defaults to the next one. Rewriting a version is idempotent.
        """
        version = self._edges.log.next_version() if version is None else version
        validated_df = materialize(
            validate_changes(changes_df.distinct(), states)
        ).frame
        latest_changes_df = get_latest_changes(validated_df)
        existing_df = (
            prefilter_by_keys(self._edges.read(before=version), validated_df, "src")
            .join(latest_changes_df, EDGE_COLUMNS, "left_semi")
            .selectExpr(
                *EDGE_COLUMNS, "was_present", "struct(changed_at, change_id) AS stored"
            )
        )
        updates_df = (
            latest_changes_df.join(existing_df, EDGE_COLUMNS, "left")
            .where("stored.change_id IS NULL OR struct(changed_at, change_id) > stored")
            .fillna({"was_present": False})
        )
        run_concurrently(
            self._spark,
            partial(
                self._quarantine.upsert,
                version,
                validated_df.where(col("status") != STATUS_OK),
            ),
            partial(self._edges.upsert, version, updates_df),
        )
