"""Low-cost approximate statistics. Rows are aggregated map-side, so only partial aggregates are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, theta_sketch_agg, theta_sketch_estimate

from statefold.model import Lts
from statefold.operators.bisimulation import signature_history

# A theta sketch retains the 2^14 smallest hashes: exact below that cardinality, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14


def approx_label_profile(transitions: DataFrame) -> DataFrame:
    """Return ``label, n_rows, est_sources, est_targets``: the row count and approximate distinct counts per label."""
    return transitions.groupBy("label").agg(
        count("*").alias("n_rows"),
        _estimate_distinct("src").alias("est_sources"),
        _estimate_distinct("dst").alias("est_targets"),
    )


def approx_block_counts(lts: Lts, n_rounds: int) -> DataFrame:
    """Return ``round, n_states, est_blocks`` for rounds 1 to ``n_rounds`` of one system, without assigning block IDs."""
    signatures = signature_history(lts, n_rounds).select("round", "signature.hi")
    all_rounds = lts.spark.range(1, n_rounds + 1, numPartitions=1).selectExpr(
        "id", "NULL"
    )
    return (
        signatures.union(all_rounds)
        .groupBy("round")
        .agg(
            count("hi").alias("n_states"), _estimate_distinct("hi").alias("est_blocks")
        )
    )


def frequent_targets(transitions: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``state, est_rows, total_rows`` for target states that occur in at least ``1 / one_in`` of the rows.

    The counts are exact. Map-side aggregation means that a hot key is shuffled only once per task.
    """
    total_rows = transitions.agg(count("*")).scalar()
    counts = transitions.groupBy(col("dst").alias("state")).agg(
        count("*").alias("est_rows")
    )
    return counts.withColumn("total_rows", total_rows).where(
        col("est_rows") * one_in >= col("total_rows")
    )


def _estimate_distinct(column: str) -> Column:
    return theta_sketch_estimate(theta_sketch_agg(column, _SKETCH_LG_NOM_ENTRIES))
