"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in the data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from statefold.model import Lts
from statefold.plans.folders import new_checkpoint_path
from statefold.sources.aut import AutLibrary, read_aut
from statefold.sources.sinks import OutputFolder
from statefold.sources.tables import from_tables

SCHEMAS = {
    "aut_lines": "file_id bigint, line_no bigint, line_text string",
    "aut_files": "file_id bigint, model_id bigint, file_name string, uploaded_at timestamp_ntz",
    "file_pairs": "pair_id bigint, task string, left_file bigint, right_file bigint",
    "states": "state bigint, is_initial boolean, phase string, control_point string",
    "transitions": "src bigint, label string, dst bigint",
    "state_pairs": "pair_id bigint, a bigint, b bigint",
    "transition_changes": "change_id bigint, changed_at timestamp_ntz, op string, src bigint, label string, dst bigint",
    "run_steps": "run_id bigint, step_no int, logged_at timestamp_ntz, label string",
    "action_rules": "rule_id bigint, label string, new_label string",
    "protocol_states": "state bigint, is_initial boolean",
    "protocol_transitions": "src bigint, label string, dst bigint",
}

# Common table expressions shared by the SQL versions of the queries.
SYSTEM_CTE = """
usable AS (
    SELECT src, label, dst FROM transitions
    WHERE label IS NOT NULL AND src IN (SELECT state FROM states) AND dst IN (SELECT state FROM states)),
edges AS MATERIALIZED (SELECT DISTINCT * FROM usable),
label_ids AS (
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_id, count(*) AS n_edges
    FROM edges GROUP BY label)"""

PROTOCOL_CTE = """
states AS (SELECT * FROM protocol_states),
transitions AS (SELECT * FROM protocol_transitions)"""

LIBRARY_CTE = r"""
matched AS (
    SELECT *,
        regexp_extract(line_text, '^\s*des\s*\(\s*(\d+)\s*,\s*(\d+)\s*,\s*(\d+)\s*\)\s*$', ['i', 'm', 'n']) AS h,
        regexp_extract(
            line_text, '(?s)^\s*\(\s*(\d+)\s*,\s*(?:"(.*)"|([^",]*?))\s*,\s*(\d+)\s*\)\s*$', ['s', 'q', 'u', 'd']) AS e
    FROM aut_lines),
headers AS (
    SELECT file_id, line_no, try_cast(h.i AS BIGINT) AS initial,
        try_cast(h.m AS BIGINT) AS n_transitions, try_cast(h.n AS BIGINT) AS n_states
    FROM matched WHERE initial IS NOT NULL AND n_transitions IS NOT NULL AND n_states IS NOT NULL),
edge_lines AS (
    SELECT file_id, line_no, try_cast(e.s AS BIGINT) AS src, concat(e.q, e.u) AS label, try_cast(e.d AS BIGINT) AS dst
    FROM matched WHERE src IS NOT NULL AND dst IS NOT NULL),
malformed AS (
    SELECT file_id, line_no FROM aut_lines
    ANTI JOIN headers USING (file_id, line_no) ANTI JOIN edge_lines USING (file_id, line_no)
    WHERE regexp_matches(line_text, '\S')),
sole_headers AS (SELECT * EXCLUDE (line_no) FROM headers QUALIFY count(*) OVER (PARTITION BY file_id) = 1),
valid_files AS (
    SELECT * FROM sole_headers h ANTI JOIN malformed USING (file_id)
    WHERE initial < n_states
        AND NOT EXISTS (FROM edge_lines e WHERE e.file_id = h.file_id AND greatest(src, dst) >= n_states))"""


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``SCHEMAS``, falling back to the Parquet schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{sf_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream. The path is a glob because Spark requires a non-glob path to be a directory."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{sf_dir}/{{{name}}}.parquet"
    )


def system(spark: SparkSession, sf_dir: str) -> Lts:
    """Load the main transition system from ``states`` and the valid rows of ``transitions``."""
    return from_tables(
        table(spark, sf_dir, "transitions"), table(spark, sf_dir, "states")
    )


def load_protocol(spark: SparkSession, sf_dir: str) -> Lts:
    """Load the protocol system, in which most transitions are internal (``tau``)."""
    return from_tables(
        table(spark, sf_dir, "protocol_transitions"),
        table(spark, sf_dir, "protocol_states"),
    )


def load_aut_library(spark: SparkSession, sf_dir: str) -> AutLibrary:
    """Load the AUT files from ``aut_lines``."""
    return read_aut(table(spark, sf_dir, "aut_lines"))


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set; otherwise log and return a new path under the shared checkpoint directory."""
    if not output:
        output = new_checkpoint_path(spark, "output")
        logging.getLogger(__name__).warning(
            "No output folder was given; writing to %s", output
        )
    return output


def resolve_output_folder(
    spark: SparkSession, output: str | None, single_file: bool = False
) -> OutputFolder:
    return OutputFolder(resolve_output_path(spark, output), single_file=single_file)
