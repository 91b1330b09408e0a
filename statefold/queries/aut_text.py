"""Queries that parse, validate, classify and minimize the AUT files in ``aut_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from statefold.functions.aut_syntax import HEADER, MALFORMED, format_edge_line
from statefold.jobs import aut as jobs
from statefold.jobs.library import LibraryRun
from statefold.model import get_endpoint_states
from statefold.queries.inputs import (
    LIBRARY_CTE,
    load_aut_library,
    resolve_output_path,
    table,
)
from statefold.sources import aut


def classify_aut(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each valid file's bisimulation classes, including the sink state, and write them as text."""
    return jobs.bisimulate_aut(
        spark, table(spark, sf_dir, "aut_lines"), resolve_output_path(spark, output)
    )


def reduce_aut(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the edges of each valid file's minimized system, with the text line written for each edge."""
    edges = jobs.bisimulate_aut(
        spark,
        table(spark, sf_dir, "aut_lines"),
        resolve_output_path(spark, output),
        reduce=True,
    )
    return edges.withColumn("line_text", format_edge_line(quoted=False))


def reduce_to_aut(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Minimize each valid file and write the result in an AUT format that other tools can read."""
    return jobs.reduce_to_aut(
        spark, table(spark, sf_dir, "aut_lines"), resolve_output_path(spark, output)
    )


def aut_batch_report(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch job and return each file's status and sizes. Rerun with the same ``output`` to resume."""
    batch_run = LibraryRun(spark, resolve_output_path(spark, output))
    return batch_run.run(
        table(spark, sf_dir, "aut_lines"), table(spark, sf_dir, "aut_files")
    )


def read_aut(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Write the valid files as typed tables and return their edge lines."""
    return jobs.load_aut(
        spark, table(spark, sf_dir, "aut_lines"), resolve_output_path(spark, output)
    )


READ_AUT_SQL = (
    f"WITH {LIBRARY_CTE} SELECT * FROM edge_lines SEMI JOIN valid_files USING (file_id)"
)


def validate_aut(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the violations of each validation check per file."""
    return aut.count_violations(table(spark, sf_dir, "aut_lines"))


VALIDATE_AUT_SQL = f"""
WITH {LIBRARY_CTE},
checks AS (
    SELECT f.file_id,
        abs((SELECT count(*) FROM headers WHERE file_id = f.file_id) - 1) AS header_count,
        (SELECT count(*) FROM malformed WHERE file_id = f.file_id) AS malformed_lines,
        count(src) - count(DISTINCT (src, label, dst)) FILTER (src IS NOT NULL) AS duplicate_edges,
        CASE WHEN n_states IS NOT NULL THEN count(*) FILTER (src >= n_states) END AS source_out_of_range,
        CASE WHEN n_states IS NOT NULL THEN count(*) FILTER (dst >= n_states) END AS target_out_of_range,
        (initial >= n_states)::BIGINT AS initial_out_of_range,
        abs(n_transitions - count(src)) AS edge_count_mismatch
    FROM (SELECT DISTINCT file_id FROM aut_lines) f
    LEFT JOIN sole_headers USING (file_id) LEFT JOIN edge_lines USING (file_id)
    GROUP BY f.file_id, initial, n_transitions, n_states)
FROM checks UNPIVOT INCLUDE NULLS (n_violations FOR check_name IN (COLUMNS(* EXCLUDE (file_id))))"""


def aut_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parsed fields of every header line, from both valid and invalid files."""
    parsed = aut.parse_lines(
        table(spark, sf_dir, "aut_lines").where(col("line_text").contains("des"))
    )
    return parsed.where(col("kind") == HEADER).select(
        "file_id", "line_no", "initial", "n_transitions", "n_states"
    )


AUT_HEADER_SQL = f"WITH {LIBRARY_CTE} SELECT * FROM headers"


def transition_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw lines, excluding blank lines and headers."""
    return aut.parse_transition_lines(table(spark, sf_dir, "aut_lines")).select(
        "file_id", "line_no", "line_text"
    )


TRANSITION_LINES_SQL = rf"""
WITH {LIBRARY_CTE}
SELECT * FROM aut_lines ANTI JOIN headers USING (file_id, line_no) WHERE regexp_matches(line_text, '\S')"""


def parse_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each non-blank, non-header line into an edge, or flag it as malformed."""
    parsed = aut.parse_transition_lines(table(spark, sf_dir, "aut_lines"))
    return parsed.select(
        "file_id",
        "line_no",
        "src",
        "label",
        "dst",
        (col("kind") == MALFORMED).alias("malformed"),
    )


PARSE_TRANSITIONS_SQL = f"""
WITH {LIBRARY_CTE}
SELECT *, false AS malformed FROM edge_lines UNION ALL BY NAME SELECT *, true AS malformed FROM malformed"""


def state_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid file's declared states and sink state, flagging those with no edges as isolated."""
    library = load_aut_library(spark, sf_dir)
    endpoint_states = get_endpoint_states(library.edge_lines, aut.FILE_KEY).withColumn(
        "is_isolated", lit(False)
    )
    states = library.declared_states(with_sink=True)
    return states.join(endpoint_states, ["file_id", "state"], "left").fillna(
        True, "is_isolated"
    )


STATE_RANGE_SQL = f"""
WITH {LIBRARY_CTE},
mentioned AS (SELECT DISTINCT file_id, unnest([src, dst]) AS state FROM edge_lines)
SELECT file_id, s.state, s.state = initial AS is_initial, m.state IS NULL AS is_isolated
FROM (SELECT *, unnest(range(-1, n_states)) AS state FROM valid_files) s LEFT JOIN mentioned m USING (file_id, state)"""
