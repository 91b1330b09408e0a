"""Streaming queries that process all available input and then stop. Reuse ``output`` to resume an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statefold.queries.inputs import (
    LIBRARY_CTE,
    SYSTEM_CTE,
    resolve_output_path,
    read_table_stream,
    system,
    table,
)
from statefold.sources.tables import STATUS_OK
from statefold.streaming.exploration import DeadlockTracker, EnabledLabelTracker
from statefold.streaming.monitor import RunMonitor
from statefold.streaming.uploads import AutIngest, UploadReducer


def stream_aut_ingest(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally parse ``aut_lines`` into an edge table, and return each file's line counts and validity."""
    ingest = AutIngest(spark, resolve_output_path(spark, output))
    ingest.start(read_table_stream(spark, sf_dir, "aut_lines")).awaitTermination()
    stat_columns = ["n_lines", "n_headers", "n_edge_lines", "n_malformed", "max_state"]
    return ingest.verdicts.read().select(
        "file_id", *stat_columns, (col("status") == STATUS_OK).alias("valid")
    )


STREAM_AUT_INGEST_SQL = f"""
WITH {LIBRARY_CTE}
SELECT l.file_id, count(*) AS n_lines, count(initial) AS n_headers, count(src) AS n_edge_lines,
    count(m.line_no) AS n_malformed, max(greatest(src, dst)) AS max_state,
    l.file_id IN (SELECT file_id FROM valid_files) AS valid
FROM aut_lines l LEFT JOIN headers USING (file_id, line_no) LEFT JOIN edge_lines USING (file_id, line_no)
LEFT JOIN malformed m USING (file_id, line_no) GROUP BY l.file_id"""


def stream_reduce_uploads(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the reduced size of each file as its ``aut_files`` row arrives."""
    reducer = UploadReducer(spark, resolve_output_path(spark, output))
    reducer.start(
        read_table_stream(spark, sf_dir, "aut_files"), table(spark, sf_dir, "aut_lines")
    ).awaitTermination()
    return reducer.outcomes.read().drop("version")


def stream_deadlocks(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the states with incoming but no outgoing edges in the ``transitions`` stream."""
    tracker = DeadlockTracker(spark, resolve_output_path(spark, output))
    tracker.start(read_table_stream(spark, sf_dir, "transitions")).awaitTermination()
    return tracker.deadlocks()


STREAM_DEADLOCKS_SQL = """
WITH arrived AS (SELECT DISTINCT * FROM transitions WHERE COLUMNS(*) IS NOT NULL)
SELECT dst AS state, count(*) AS n_incoming FROM arrived WHERE dst NOT IN (SELECT src FROM arrived) GROUP BY dst"""


def stream_one_step_classes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Group states by their enabled actions, updating incrementally from the ``transitions`` stream."""
    tracker = EnabledLabelTracker(
        table(spark, sf_dir, "states"), resolve_output_path(spark, output)
    )
    tracker.start(read_table_stream(spark, sf_dir, "transitions")).awaitTermination()
    return tracker.classes()


STREAM_ONE_STEP_CLASSES_SQL = f"""
WITH {SYSTEM_CTE},
offers AS (
    SELECT state, list_sort(list(DISTINCT label)) AS offer, count(DISTINCT label) AS n_labels
    FROM states LEFT JOIN edges ON src = state GROUP BY state)
SELECT min(state) AS block, count(*) AS n_states, n_labels FROM offers GROUP BY offer, n_labels"""


def stream_run_monitor(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Count, per hour, the pairs of consecutive actions in the ``run_steps`` stream that the system does not allow."""
    monitor = RunMonitor(spark, resolve_output_path(spark, output))
    monitor.start(
        read_table_stream(spark, sf_dir, "run_steps"), system(spark, sf_dir)
    ).awaitTermination()
    return monitor.hourly()


STREAM_RUN_MONITOR_SQL = f"""
WITH {SYSTEM_CTE},
possible AS (SELECT DISTINCT a.label AS one, b.label AS two FROM edges a JOIN edges b ON a.dst = b.src),
steps AS (SELECT DISTINCT * FROM run_steps WHERE label IS NOT NULL)
SELECT date_trunc('hour', b.logged_at) AS hour_start, count(*) AS n_pairs,
    count(*) FILTER (one IS NULL) AS n_violations,
    count(DISTINCT b.run_id) FILTER (one IS NULL) AS n_violating_runs
FROM steps a JOIN steps b ON a.run_id = b.run_id AND a.step_no + 1 = b.step_no
LEFT JOIN possible ON one = a.label AND two = b.label GROUP BY hour_start"""
