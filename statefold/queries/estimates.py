"""Fast approximate queries over the main transition system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statefold.operators import sketches
from statefold.queries.inputs import system, table


def approx_label_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each label's row count and approximate distinct counts of its source and target states."""
    return sketches.approx_label_profile(table(spark, sf_dir, "transitions").dropna())


def approx_block_counts(
    spark: SparkSession, sf_dir: str, n_rounds: int = 4
) -> DataFrame:
    """Estimate the block count after each of the first ``n_rounds`` rounds, to see if minimization is worthwhile."""
    return sketches.approx_block_counts(system(spark, sf_dir), n_rounds)


def frequent_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the states that are the target of at least 0.1% of all transition rows."""
    return sketches.frequent_targets(table(spark, sf_dir, "transitions").dropna())
