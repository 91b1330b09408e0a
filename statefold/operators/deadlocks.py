"""Find deadlocks (states without outgoing edges) and connect them to an artificial sink state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from statefold.model import SINK, SINK_LABEL_ID, Lts, join_state_columns
from statefold.operators.labels import encode_labels


def deadlocks(lts: Lts) -> DataFrame:
    """Return the rows of ``lts.states`` that have no outgoing edges."""
    sources = (
        lts.rows_with_known("dst").selectExpr(*lts.scope, "src AS state").distinct()
    )
    return lts.states.join(sources, lts.key("state"), "left_anti")


def with_incoming_count(states: DataFrame, lts: Lts) -> DataFrame:
    """Add ``n_incoming``, the in-degree of each state in ``states``."""
    incoming_edges = (
        lts.with_rows(
            join_state_columns(lts.rows, "dst", states, lts.scope, "left_semi")
        )
        .rows_with_known("src")
        .distinct()
    )
    in_degrees = incoming_edges.groupBy(*lts.scope, col("dst").alias("state")).agg(
        count("*").alias("n_incoming")
    )
    return states.join(in_degrees, lts.key("state"), "left").fillna({"n_incoming": 0})


def complete_deadlocks(lts: Lts, dictionary: DataFrame) -> DataFrame:
    """Return ``src, label_id, dst``: a single system's encoded edges, plus an edge from each deadlock to the sink.

    The sink also gets a self-loop. The added edges use a reserved label id that cannot collide with a real label.
    """
    terminal_states = (
        deadlocks(lts)
        .select("state")
        .union(lts.spark.range(SINK, SINK + 1, numPartitions=1))
    )
    return encode_labels(lts.edges, dictionary).union(
        terminal_states.select("state", lit(SINK_LABEL_ID), lit(SINK))
    )
