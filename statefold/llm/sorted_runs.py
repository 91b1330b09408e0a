"""An incremental, LSM-style index stored as a logarithmic number of sorted, bucketed Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from statefold.plans.buckets import read_bucketed, write_bucketed
from statefold.plans.checkpoints import union_all
from statefold.plans.folders import (
    list_completed_partitions,
    new_checkpoint_path,
    resolve_hadoop_path,
)


class SortedRuns:
    """A set of sorted runs, each with one row per key.

    Levels hold 1, 2, 4, ... batches, and levels of equal size are compacted like carries in a binary counter.
    All runs use the same bucketing, so Spark joins and merges them bucket by bucket and only shuffles the new batch.
    The directory ``run=n`` stores the level that ends with batch ``n``. Incomplete directories are ignored, so an
    interrupted ``add`` is safe to retry.

    Args:
        agg_exprs: Aggregate expressions that merge the rows for a key into one row with the same columns.
        buckets: Number of buckets. Must not change for the lifetime of ``folder``.
        folder: Directory in which to create or resume the index. Runs superseded by compaction are left there for
            the caller to expire. By default the index is temporary and superseded runs are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
        buckets: int,
        folder: str | None,
    ):
        self._spark = spark
        self._schema = schema
        self._buckets = buckets
        self._keys = list(keys)
        self._combine = list(agg_exprs)
        self._is_temporary = folder is None
        self.folder = folder or new_checkpoint_path(spark, "runs")
        self.batches = run_id = max(
            list_completed_partitions(spark, self.folder, "run"), default=0
        )
        self._runs: dict[int, DataFrame] = {}
        while run_id:
            self._runs[run_id] = self._open(self._path(run_id))
            run_id &= run_id - 1

    @property
    def levels(self) -> list[DataFrame]:
        """The current runs, largest first."""
        return [run for _, run in sorted(self._runs.items())]

    def add(self, batch: DataFrame) -> None:
        """Write ``batch`` as a new run, merged with any levels due for compaction. It must have one row per key."""
        batch_id = self.batches + 1
        compacted_ids = [
            run_id for run_id in self._runs if run_id > batch_id & (batch_id - 1)
        ]
        df = (
            self._merged([batch, *(self._runs[run_id] for run_id in compacted_ids)])
            if compacted_ids
            else batch
        )
        self._runs[batch_id], self.batches = (
            self._write(df, self._path(batch_id)),
            batch_id,
        )
        for run_id in compacted_ids:
            del self._runs[run_id]
            if self._is_temporary:
                self._delete(self._path(run_id))

    def bucketed(self, batch: DataFrame) -> DataFrame:
        """Repartition ``batch`` to match the bucketing of the runs."""
        return batch.repartition(self._buckets, *self._keys)

    @contextmanager
    def staged(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``batch`` as a temporary sorted run outside the index, for callers that read it repeatedly."""
        path = new_checkpoint_path(self._spark, "staged-run")
        try:
            yield self._write(self.bucketed(batch), path)
        finally:
            self._delete(path)

    def combined(self) -> DataFrame:
        """Return one row per key, aggregated across all levels. At least one batch must have been added."""
        return self._merged(self.levels) if len(self._runs) > 1 else self.levels[0]

    def close(self) -> None:
        """Delete the index if it is temporary."""
        if self._is_temporary:
            self._delete(self.folder)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        # Spark 4.1 plans a union of plain scans as bucket-aligned, but only executes it that way on row-based input,
        # not on columnar batches. The dropna removes no rows; it is only there to force row-based execution.
        return (
            union_all([run.dropna(subset=self._keys) for run in runs])
            .groupBy(*self._keys)
            .agg(*self._combine)
        )

    def _path(self, run_id: int) -> str:
        return f"{self.folder}/run={run_id}"

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        return write_bucketed(df, path, self._buckets, self._keys, "overwrite")

    def _open(self, path: str) -> DataFrame:
        return read_bucketed(self._spark, path, self._schema, self._buckets, self._keys)

    def _delete(self, path: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)
