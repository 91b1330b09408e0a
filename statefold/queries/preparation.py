"""Queries that validate, encode, profile and export the large system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statefold.jobs.tables import export_aut, store_encoded, store_system
from statefold.operators import deadlocks as stuck
from statefold.operators import labels, statistics
from statefold.plans.checkpoints import materialize
from statefold.queries.inputs import SYSTEM_CTE, resolve_output_folder, system, table


def from_tables(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the validated system and return the validation status of each distinct ``transitions`` row."""
    transitions = table(spark, sf_dir, "transitions")
    states = table(spark, sf_dir, "states")
    return store_system(transitions, states, resolve_output_folder(spark, output))


FROM_TABLES_SQL = """
SELECT src, label, dst, count(*) AS n_rows,
    CASE WHEN src IS NULL OR label IS NULL OR dst IS NULL THEN 'null_field'
        WHEN src NOT IN (SELECT state FROM states) THEN 'unknown_src'
        WHEN dst NOT IN (SELECT state FROM states) THEN 'unknown_dst'
        ELSE 'ok' END AS status
FROM transitions GROUP BY src, label, dst"""


def label_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each label with its id, assigned in code point order, and its edge count."""
    return labels.label_dictionary(system(spark, sf_dir).edges)


LABEL_DICTIONARY_SQL = f"WITH {SYSTEM_CTE} SELECT * FROM label_ids"


def encode_labels(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Dictionary-encode the labels of the valid transitions, write the rows and dictionary, and return the rows."""
    return store_encoded(system(spark, sf_dir), resolve_output_folder(spark, output))


ENCODE_LABELS_SQL = f"WITH {SYSTEM_CTE} SELECT src, label_id, dst FROM usable JOIN label_ids USING (label)"


def deadlocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the states that have no outgoing edges, with their phase and in-degree."""
    lts = system(spark, sf_dir)
    return stuck.with_incoming_count(
        materialize(stuck.deadlocks(lts).select("state", "phase")).frame, lts
    )


DEADLOCKS_SQL = f"""
WITH {SYSTEM_CTE}
SELECT state, phase, count(dst) AS n_incoming FROM states LEFT JOIN edges ON dst = state
WHERE state NOT IN (SELECT src FROM edges) GROUP BY state, phase"""


def complete_deadlocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all edges with label ids and labels, plus an edge from each deadlock to the sink and a sink self-loop."""
    lts = system(spark, sf_dir).materialized()
    dictionary = labels.label_dictionary(lts.transitions)
    completed = stuck.complete_deadlocks(lts, dictionary)
    return labels.decode_labels(completed, dictionary).select(
        "src", "label_id", "label", "dst"
    )


COMPLETE_DEADLOCKS_SQL = f"""
WITH {SYSTEM_CTE}
SELECT src, label_id, label, dst FROM edges JOIN label_ids USING (label)
UNION ALL SELECT state, -1, 'dead', -1 FROM states WHERE state NOT IN (SELECT src FROM edges)
UNION ALL SELECT -1, -1, 'dead', -1"""


def degree_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the states per in-degree and out-degree, and how many of them have edges with a duplicate label."""
    return statistics.degree_profile(system(spark, sf_dir))


DEGREE_PROFILE_SQL = f"""
WITH {SYSTEM_CTE},
degrees AS (
    SELECT 'out' AS direction, count(label) AS degree, count(DISTINCT label) AS n_labels
    FROM states LEFT JOIN edges ON src = state GROUP BY state
    UNION ALL
    SELECT 'in', count(label), count(DISTINCT label) FROM states LEFT JOIN edges ON dst = state GROUP BY state)
SELECT direction, degree, count(*) AS n_states, count(*) FILTER (n_labels < degree) AS n_ambiguous
FROM degrees GROUP BY direction, degree"""


def write_aut(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Export the system as AUT, with its states renumbered from 0, and return the exported lines."""
    return export_aut(system(spark, sf_dir), resolve_output_folder(spark, output))


WRITE_AUT_SQL = rf"""
WITH {SYSTEM_CTE},
numbers AS (SELECT state, is_initial, row_number() OVER (ORDER BY state) - 1 AS number FROM states),
printable AS (SELECT * FROM edges WHERE NOT regexp_matches(label, '[\r\n]'))
SELECT concat('(', s.number, ',"', label, '",', d.number, ')') AS line_text, false AS is_header
FROM printable JOIN numbers s ON s.state = src JOIN numbers d ON d.state = dst
UNION ALL
SELECT
    printf('des (%d,%d,%d)', coalesce(min(number) FILTER (is_initial), 0), (SELECT count(*) FROM printable), count(*)),
    true
FROM numbers"""
