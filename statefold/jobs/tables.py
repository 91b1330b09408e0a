"""Jobs for a single transition system stored in tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from statefold.functions.aut_syntax import has_line_break
from statefold.model import Lts
from statefold.operators.bisimulation import strong_bisimulation
from statefold.operators.blocks import (
    MEMBER_COLUMNS,
    collect_member_lists,
    build_quotient_edges,
)
from statefold.operators.labels import encode_labels, label_dictionary
from statefold.operators.reduction import Reduction, renumber_states
from statefold.plans.checkpoints import materialize
from statefold.plans.concurrency import run_concurrently
from statefold.sources.sinks import OutputFolder, aut_lines
from statefold.sources.stored import store_edges, store_materialized_edges
from statefold.sources.tables import STATUS_OK, audit_transitions, normalize_states


def store_system(
    transitions: DataFrame,
    states: DataFrame,
    output: OutputFolder,
    *,
    src: str = "src",
    label: str = "label",
    dst: str = "dst",
) -> DataFrame:
    """Validate the raw tables, write ``states``, ``edges`` and ``quarantine``, and return all audited rows.

    The edges are bucketed by target state, so ``open_system`` can read them back without another shuffle.
    """
    audited_df = audit_transitions(transitions, states, src=src, label=label, dst=dst)
    audit = materialize(
        audited_df, bulk=True, n_edges=count_if(col("status") == STATUS_OK)
    )
    edges, quarantine = _split_valid_and_quarantined(audit.frame)
    edges_snapshot = replace(audit, frame=edges, rows=audit.metrics["n_edges"])
    write_other_tables = partial(
        output.write_tables, states=normalize_states(states), quarantine=quarantine
    )
    run_concurrently(
        audited_df.sparkSession,
        partial(store_materialized_edges, edges_snapshot, output),
        write_other_tables,
    )
    return audit.frame


def reduce_tables(
    transitions: DataFrame, states: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write the minimal strongly bisimilar system as ``states`` and ``edges``, and return the edges.

    ``blocks`` maps each original state to its reduced state, and ``quarantine`` contains the invalid rows.
    """
    edges, quarantine = _split_valid_and_quarantined(
        materialize(audit_transitions(transitions, states), bulk=True).frame
    )
    lts = Lts(normalize_states(states), edges)
    partition = strong_bisimulation(lts)
    reduction = Reduction(lts, partition, build_quotient_edges(edges, partition))
    tables = output.write_tables(
        states=reduction.system.states,
        edges=reduction.edges,
        blocks=partition,
        quarantine=quarantine,
    )
    return tables["edges"]


def export_aut(lts: Lts, output: OutputFolder) -> DataFrame:
    """Write the system as AUT text to ``aut`` and return its lines.

    ``state_numbers`` maps old state ids to new ones, and ``quarantine`` contains the edges whose label
    has a line break, which the format cannot represent.
    """
    renumbered = renumber_states(lts.with_rows(lts.rows.where(~has_line_break())))
    lines = aut_lines(renumbered)
    run_concurrently(
        lts.spark,
        partial(output.write_aut, lines),
        partial(
            output.write_table,
            "state_numbers",
            renumbered.states.selectExpr("old_state", "state AS new_state"),
        ),
        partial(output.write_table, "quarantine", lts.edges.where(has_line_break())),
    )
    return lines


def store_encoded(lts: Lts, output: OutputFolder) -> DataFrame:
    """Write the dictionary-encoded transitions as ``edges`` and the dictionary as ``labels``, and return the edges.

    The edges are bucketed by target state and ``states`` is written too, so ``open_system`` can read the output.
    """
    lts.require_single()
    transitions = lts.materialized().transitions
    dictionary = label_dictionary(transitions).drop("n_edges")
    write_other_tables = partial(
        output.write_tables, states=lts.states, labels=dictionary
    )
    return run_concurrently(
        lts.spark,
        partial(store_edges, encode_labels(transitions, dictionary), output),
        write_other_tables,
    )[0]


def store_block_members(
    partition: DataFrame,
    output: OutputFolder,
    scope: tuple[str, ...] = (),
    in_pieces: bool = False,
) -> DataFrame:
    """Write one line of member states per block to ``blocks``, prefixed by its ``scope``, regardless of block size.

    Returns ``scope..., block, n_states, members``. A block is only collected into one value if ``members`` is read.

    Args:
        in_pieces: Return a large block as several rows instead, each with its ``piece`` index.
    """
    members = collect_member_lists(partition, scope).materialized()
    output.write_blocks(members, scope)
    return (members.in_pieces if in_pieces else members.in_rows).withColumnsRenamed(
        MEMBER_COLUMNS
    )


def store_reduced_text(reduction: Reduction, output: OutputFolder) -> DataFrame:
    """Write the numbered reduced edges, including the sink's self-loop, as text to ``reduced``, and return them.

    Edges whose label contains a line break are excluded and written to the ``quarantine`` table instead.
    """
    edges = materialize(reduction.edges_with_sink(), bulk=True).frame
    valid_edges = edges.where(~has_line_break())
    run_concurrently(
        edges.sparkSession,
        partial(output.write_reduced, valid_edges, reduction.scope),
        partial(output.write_table, "quarantine", edges.where(has_line_break())),
    )
    return valid_edges


def _split_valid_and_quarantined(audited_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split audited rows into valid edges and rows to quarantine."""
    is_valid = col("status") == STATUS_OK
    return audited_df.where(is_valid).select("src", "label", "dst"), audited_df.where(
        ~is_valid
    )
