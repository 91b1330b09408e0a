"""Queries that apply the ``transition_changes`` change feed to the main transition system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statefold.jobs.edge_store import EdgeStore
from statefold.operators.changes import apply_changes, compare_versions
from statefold.queries.inputs import (
    SYSTEM_CTE,
    resolve_output_path,
    read_table_stream,
    system,
    table,
)
from statefold.streaming.edits import EdgeChangeApplier

_LATEST_CHANGES_CTE = f"""{SYSTEM_CTE},
deciding AS (
    SELECT * FROM transition_changes
    WHERE op IN ('add', 'remove') AND label IS NOT NULL
        AND src IN (SELECT state FROM states) AND dst IN (SELECT state FROM states)
    QUALIFY row_number() OVER (PARTITION BY src, label, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""


def merge_transition_changes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored edge table and return each edge with its latest change ID."""
    lts = system(spark, sf_dir)
    store = EdgeStore(spark, resolve_output_path(spark, output))
    store.create(lts)
    store.merge(table(spark, sf_dir, "transition_changes"), lts.states)
    return store.edges()


MERGE_TRANSITION_CHANGES_SQL = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT src, label, dst, change_id AS last_change_id FROM edges FULL JOIN deciding USING (src, label, dst)
WHERE op IS DISTINCT FROM 'remove'"""


def stream_apply_changes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the change feed and return each affected edge's latest change and whether it exists before and after."""
    applier = EdgeChangeApplier(
        system(spark, sf_dir), resolve_output_path(spark, output)
    )
    applier.start(
        read_table_stream(spark, sf_dir, "transition_changes")
    ).awaitTermination()
    return applier.store.records().where("change_id IS NOT NULL")


STREAM_APPLY_CHANGES_SQL = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT src, label, dst, change_id, changed_at, edges.src IS NOT NULL AS was_present, op = 'add' AS present
FROM deciding LEFT JOIN edges USING (src, label, dst)"""


def reclassify_after_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's class before and after applying the change feed, and whether its behaviour changed."""
    old_lts = system(spark, sf_dir)
    return compare_versions(
        old_lts, apply_changes(old_lts, table(spark, sf_dir, "transition_changes"))
    )
