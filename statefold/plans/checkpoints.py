"""Reliable checkpoints that track their row count and support explicit cleanup."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from statefold.plans.folders import (
    new_checkpoint_path,
    resolve_hadoop_path,
    get_checkpoint_dir,
)

# Let identical stages reuse one generated class, both within a plan and across sessions.
_CODEGEN_CACHE_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}
# Without this, shuffle files stay on the executors until garbage collection happens to run.
_FINAL_WRITE_SETTINGS = _CODEGEN_CACHE_SETTINGS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ADAPTIVE_PLAN_SETTINGS = _FINAL_WRITE_SETTINGS | {
    # Otherwise the last stage of a cached plan is not coalesced, and a small snapshot produces many files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_FIXED_PLAN_SETTINGS = _FINAL_WRITE_SETTINGS | {
    "spark.sql.adaptive.enabled": "false",
    # Iterative jobs group by state, and the first-level hash map only helps with low-cardinality keys.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Preserve bucketing in a snapshot of a bucketed table, even though its own plan does not need it.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}
_NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

_temporary_snapshots: ContextVar[list[Snapshot]] = ContextVar("temporary_snapshots")
_auto_broadcast_enabled: ContextVar[bool] = ContextVar("may_broadcast", default=True)


@dataclass(frozen=True, eq=False)
class Snapshot:
    """A DataFrame saved in the checkpoint directory, with the metrics observed during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _files: str

    def discard(self) -> None:
        """Delete the files written by ``materialize`` or ``store``. ``frame`` must not be read afterwards."""
        file_system, path = resolve_hadoop_path(self.frame.sparkSession, self._files)
        file_system.delete(path, True)


def materialize(
    frame: DataFrame,
    partitions: int | None = None,
    *,
    bulk: bool = False,
    **metrics: Column,
) -> Snapshot:
    """Compute ``frame`` once and truncate its lineage with a checkpoint that survives executor loss.

    Args:
        partitions: Disable adaptive query execution (AQE) and use this many shuffle partitions.
            The snapshot then keeps its partitioning, and iterative jobs avoid re-planning between
            stages. Use only for queries that are small or that handle their own key skew.
        bulk: Skip collecting size statistics. Otherwise the rows are cached first, which gives the
            planner their actual size instead of an estimate that compounds with every join in a loop.
        metrics: Aggregates to evaluate in the same pass.
    """
    spark = frame.sparkSession
    get_checkpoint_dir(spark)
    frame = rebind_to_session(_get_tuned_session(spark, partitions), frame)
    if not bulk:
        # The no-op filter creates a separate cache entry, even if the caller has cached ``frame``.
        frame = frame.where("true").persist()
    try:
        observed_df, observation = _observed(frame, metrics)
        checkpointed_df = observed_df.checkpoint()
    finally:
        if not bulk:
            frame.unpersist()
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    return _snapshot(
        rebind_to_session(spark, checkpointed_df), observation, checkpoint_path
    )


def store(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Like ``materialize``, but write compressed Parquet. Suited to wide tables that benefit from column pruning."""
    spark = frame.sparkSession
    path = new_checkpoint_path(spark, "snapshot")
    observed_df, observation = _observed(for_final_write(frame), metrics)
    observed_df.write.parquet(path, compression="zstd")
    return _snapshot(spark.read.schema(frame.schema).parquet(path), observation, path)


def for_final_write(frame: DataFrame) -> DataFrame:
    """Rebind ``frame`` to a session that cleans up its shuffle files as soon as the write completes."""
    return rebind_to_session(
        _get_sibling_session(frame.sparkSession, _FINAL_WRITE_SETTINGS), frame
    )


def _observed(
    frame: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_columns = [column.alias(name) for name, column in metrics.items()]
    return (
        frame.observe(observation, expr("count(*) AS rows"), *metric_columns),
        observation,
    )


def _snapshot(saved: DataFrame, observation: Observation, files: str) -> Snapshot:
    metrics = observation.get
    snapshot = Snapshot(saved, metrics.pop("rows"), metrics, files)
    _temporary_snapshots.get([]).append(snapshot)
    return snapshot


@dataclass(frozen=True)
class SnapshotScope:
    """Tracks the snapshots created in one ``temporary_snapshots`` block."""

    made: list[Snapshot]
    outer: list[Snapshot]

    def keep(self, snapshot: Snapshot) -> Snapshot:
        """Move ``snapshot`` to the enclosing scope so that it is not discarded when this block exits."""
        self.made[:] = [other for other in self.made if other._files != snapshot._files]
        self.outer.append(snapshot)
        return snapshot


@contextmanager
def temporary_snapshots() -> Iterator[SnapshotScope]:
    """Discard all snapshots created in the block on exit. Write out results or ``keep`` them before then."""
    scope = SnapshotScope([], _temporary_snapshots.get([]))
    token = _temporary_snapshots.set(scope.made)
    try:
        yield scope
    finally:
        _temporary_snapshots.reset(token)
        for snapshot in scope.made:
            snapshot.discard()


@contextmanager
def without_broadcasts() -> Iterator[None]:
    """Disable automatic broadcast joins in ``materialize``. Explicit broadcast hints still apply.

    The many small tables that an iterative job broadcasts would otherwise accumulate on the driver.
    """
    token = _auto_broadcast_enabled.set(False)
    try:
        yield
    finally:
        _auto_broadcast_enabled.reset(token)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, as a balanced tree so that a long union stays cheap to analyse."""
    middle = len(dfs) // 2
    return (
        union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
        if middle
        else dfs[0]
    )


def rebind_to_session(session: SparkSession, frame: DataFrame) -> DataFrame:
    """Bind the logical plan of ``frame`` to ``session``. A shared view would also work, but needs a writable catalog."""
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, frame._jdf.logicalPlan()), session
    )


def _get_tuned_session(spark: SparkSession, partitions: int | None) -> SparkSession:
    fixed_settings = _FIXED_PLAN_SETTINGS | {
        "spark.sql.shuffle.partitions": str(partitions)
    }
    settings = _ADAPTIVE_PLAN_SETTINGS if partitions is None else fixed_settings
    return _get_sibling_session(
        spark,
        (
            settings
            if _auto_broadcast_enabled.get()
            else settings | _NO_BROADCAST_SETTINGS
        ),
    )


def _get_sibling_session(spark: SparkSession, ours: dict[str, str]) -> SparkSession:
    """Return a separate session with the config of ``spark`` overridden by ``ours``, leaving ``spark`` unmodified."""
    # Fetching the config as one string takes two JVM calls, whereas a dict takes several per entry.
    return _get_cached_sibling_session(
        spark, spark.conf._jconf.getAll().toString(), frozenset(ours.items())
    )


@lru_cache(maxsize=32)
def _get_cached_sibling_session(
    spark: SparkSession, _current: str, ours: frozenset[tuple[str, str]]
) -> SparkSession:
    sibling = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(ours)
    ).items() - sibling.conf.getAll.items():
        sibling.conf.set(key, value)
    return sibling
