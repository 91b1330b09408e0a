"""Versioned Parquet tables with idempotent appends and upserts.

Each write goes to the partition ``version=n`` and is committed only once Spark has written its success
marker. A write that is retried after a failure overwrites its own partition. This gives restartable jobs
and streams exactly-once output on plain files. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from statefold.plans.folders import list_completed_partitions
from statefold.plans.joins import skew_join


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one partition per version."""

    spark: SparkSession
    path: str
    schema: str

    def versions(self) -> list[int]:
        return list_completed_partitions(self.spark, self.path, "version")

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def append(self, version: int, df: DataFrame) -> None:
        writer = df.to(self._empty().schema).write.mode("overwrite")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._folder(version))

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read ``versions`` (by default, all committed versions), including a ``version`` column."""
        versions = self.versions() if versions is None else versions
        if not versions:
            return self._empty().withColumn("version", lit(0).cast("long"))
        reader = self.spark.read.schema(f"{self.schema}, version bigint").option(
            "basePath", self.path
        )
        return reader.parquet(*map(self._folder, versions))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _empty(self) -> DataFrame:
        return (
            self.spark.range(1)
            .selectExpr(f"CAST(NULL AS struct<{self.schema}>) AS row")
            .select("row.*")
            .limit(0)
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each version replaces all rows for the ``key`` values it contains.

    Versions are consecutive and start at 0. Every ``compact_every``-th version is compacted into a full
    snapshot and the others store only deltas, so a read merges at most ``compact_every`` versions.
    Snapshots are sorted by key, so selective reads can skip most of the data.
    Versions older than the latest snapshot are no longer read, and the table's owner may expire them.
    """

    log: AppendTable
    key: tuple[str, ...]
    compact_every: int = 16

    def upsert(self, version: int, df: DataFrame) -> None:
        if version % self.compact_every == 0:
            df = self._overlay(self.read(before=version), df) if version else df
            df = df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)
        self.log.append(version, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just prior to version ``before``."""
        versions = [
            version
            for version in self.log.versions()
            if before is None or version < before
        ]
        base_versions = [
            version for version in versions if version % self.compact_every == 0
        ][-1:]
        base_df = self.log.read(base_versions).drop("version")
        delta_versions = [
            version for version in versions if version > max(base_versions, default=-1)
        ]
        if not delta_versions:
            return base_df
        updates_df = self.log.read(delta_versions)
        if len(delta_versions) > 1:
            latest_versions_df = updates_df.groupBy(*self.key).agg(
                F.max("version").alias("version")
            )
            updates_df = skew_join(
                updates_df, latest_versions_df, ["version", *self.key], "left_semi"
            )
        return self._overlay(base_df, updates_df)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = skew_join(
            base_df, updates_df.select(*self.key).distinct(), self.key, "left_anti"
        )
        return updates_df.select(*base_df.columns).unionByName(unchanged_df)
