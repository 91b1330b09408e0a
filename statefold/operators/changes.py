"""Change records for the edges of a single system, with the schema ``change_id, changed_at, op, src, label, dst``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from statefold.model import Lts
from statefold.operators.bisimulation import strong_bisimulation
from statefold.operators.blocks import assign_blocks_by
from statefold.plans.checkpoints import materialize
from statefold.plans.joins import skew_join
from statefold.sources.tables import STATUS_OK, with_edge_status

EDGE_COLUMNS = ["src", "label", "dst"]
ADD, REMOVE = "add", "remove"


def validate_changes(changes: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``status``: ``ok`` for a valid change, otherwise ``unknown_op`` or the edge's validation error."""
    status = when(col("op").isin(ADD, REMOVE), col("status")).otherwise("unknown_op")
    return with_edge_status(changes, states).withColumn("status", status)


def get_latest_changes(validated_changes: DataFrame) -> DataFrame:
    """Return ``src, label, dst, changed_at, change_id, present`` for each edge's latest valid change. Ties go to the largest id."""
    latest = F.max(
        struct("changed_at", "change_id", (col("op") == ADD).alias("present"))
    )
    return (
        validated_changes.where(col("status") == STATUS_OK)
        .groupBy(*EDGE_COLUMNS)
        .agg(latest.alias("latest"))
        .select(*EDGE_COLUMNS, "latest.*")
    )


def apply_changes(lts: Lts, changes: DataFrame) -> Lts:
    """Apply the valid ``changes`` to the system. Out-of-order and duplicate records do not affect the result."""
    latest_changes = materialize(
        get_latest_changes(validate_changes(changes, lts.states))
    ).frame
    unchanged_rows = skew_join(lts.rows, latest_changes, EDGE_COLUMNS, "left_anti")
    return lts.with_rows(
        unchanged_rows.union(latest_changes.where("present").select(*EDGE_COLUMNS))
    )


def compare_versions(old: Lts, new: Lts) -> DataFrame:
    """Return ``state, old_block, new_block, changed`` for two versions of a system with the same states.

    Refines their disjoint union once, mapping the new version's states to negative ids by bitwise NOT.
    This gives the equivalence classes of each version and shows whether each state's behaviour changed.
    """
    # Refinement already ignores unknown endpoints, but a negative one would collide with a state of the other version.
    old_rows, new_rows = (
        version.rows.where("src >= 0 AND dst >= 0") for version in (old, new)
    )
    combined = Lts(
        old.states.selectExpr("explode(array(state, ~state)) AS state", "is_initial"),
        old_rows.union(new_rows.selectExpr("~src", "label", "~dst")),
        may_dangle=old.may_dangle or new.may_dangle,
    )
    classes = materialize(
        strong_bisimulation(combined)
        .groupBy(expr("greatest(state, ~state) AS original"))
        .agg(
            expr("min(if(state >= 0, block, NULL)) AS before"),
            expr("min(if(state < 0, block, NULL)) AS after"),
        )
        .withColumnRenamed("original", "state")
    ).frame
    with_blocks = assign_blocks_by(
        assign_blocks_by(classes, "before", name="old_block"), "after", name="new_block"
    )
    return with_blocks.selectExpr(
        "state", "old_block", "new_block", "before != after AS changed"
    )
