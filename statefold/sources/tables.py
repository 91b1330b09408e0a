"""Build a transition system from arbitrary state and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from statefold.model import Lts, join_state_columns, get_endpoint_states

STATUS_OK = "ok"


def from_tables(
    transitions: DataFrame,
    states: DataFrame | None = None,
    *,
    src: str = "src",
    label: str = "label",
    dst: str = "dst",
) -> Lts:
    """Build a system from the ``transitions`` rows that have no null fields and both endpoints in ``states``.

    Args:
        states: Unique, non-negative ``state`` ids, with an optional ``is_initial`` flag and additional
            attributes. Defaults to the states referenced by the transitions.
        src, label, dst: The names of the source, label and target columns in ``transitions``.
    """
    edges = _normalize_edge_columns(transitions, src, label, dst).dropna()
    if states is None:
        return Lts(normalize_states(get_endpoint_states(edges)), edges)
    return Lts(normalize_states(states), edges, may_dangle=True)


def audit_transitions(
    transitions: DataFrame,
    states: DataFrame,
    *,
    src: str = "src",
    label: str = "label",
    dst: str = "dst",
) -> DataFrame:
    """Validate the transitions and return ``src, label, dst, n_rows, status`` for each distinct row.

    The status is the first of ``null_field``, ``unknown_src``, ``unknown_dst`` that applies, else ``ok``.
    """
    edges = _normalize_edge_columns(transitions, src, label, dst)
    return with_edge_status(
        edges.groupBy(*edges.columns).agg(count("*").alias("n_rows")),
        normalize_states(states),
    )


def with_edge_status(edges: DataFrame, states: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``ok`` if ``src, label, dst`` form a valid edge, otherwise the rejection reason."""
    joined = join_state_columns(
        join_state_columns(edges, "src", states, how="left", _src="true"),
        "dst",
        states,
        how="left",
        _dst="true",
    )
    status = (
        when(isnull("src") | isnull("label") | isnull("dst"), "null_field")
        .when(isnull("_src"), "unknown_src")
        .when(isnull("_dst"), "unknown_dst")
        .otherwise(STATUS_OK)
    )
    return joined.select(*edges.columns, status.alias("status"))


def normalize_states(states: DataFrame) -> DataFrame:
    """Return ``states`` with 64-bit ids and a non-null ``is_initial`` flag."""
    is_initial = (
        col("is_initial").eqNullSafe(True)
        if "is_initial" in states.columns
        else lit(False)
    )
    return states.withColumns(
        {"state": col("state").cast("long"), "is_initial": is_initial}
    )


def _normalize_edge_columns(df: DataFrame, src: str, label: str, dst: str) -> DataFrame:
    typed = df.select(
        df[src].cast("long"), df[label].cast("string"), df[dst].cast("long")
    )
    return typed.toDF("src", "label", "dst")
