"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, least, sqrt, xxhash64

from statefold.plans.checkpoints import materialize
from statefold.plans.sizing import choose_partition_count, get_rows_per_task

_JOIN_KEY_COPY_COLUMN = "_key_echo"
# Using several grid cells per task evens out the random imbalance of hash partitioning.
_CELLS_PER_TASK = 4
_MAX_IN_LIST_KEYS = 500


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the columns ``on``, where ``left`` may be heavily skewed.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation on the key, before or after
    the join, therefore silently sends a hot key to a single task. Adding a redundant join key and
    dropping it afterwards gives the join its own shuffles, which satisfies both conditions.
    """
    key_type = left.schema[on[-1]].dataType.simpleString()
    redundant_key = expr(f"hash(try_cast(`{on[-1]}` AS {key_type}))")
    return (
        left.withColumn(_JOIN_KEY_COPY_COLUMN, redundant_key)
        .join(
            right.withColumn(_JOIN_KEY_COPY_COLUMN, redundant_key),
            [*on, _JOIN_KEY_COPY_COLUMN],
            how,
        )
        .drop(_JOIN_KEY_COPY_COLUMN)
    )


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to a superset of the ``key`` values in ``batch``, using a predicate that allows file skipping."""
    key_values = [
        value
        for (value,) in batch.select(key)
        .distinct()
        .limit(_MAX_IN_LIST_KEYS + 1)
        .collect()
    ]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return table.where(col(key).isin(key_values))
    return table.where(col(key).between(*batch.agg(F.min(key), F.max(key)).first()))


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, balancing tasks by output size.

    AQE only sees input sizes, so a key with few rows on each side but a large cross product stays in one
    task. This join counts the output per key first and salts large keys into a grid of cells, each
    with a subset of the key's left rows and a subset of its right rows. Both inputs are read twice.
    """
    return counted_join(left, right, on, how)[0]


def counted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> tuple[DataFrame, int]:
    """Return the result of ``many_to_many_join`` and its row count."""
    spark = left.sparkSession
    counts_df = (
        left.groupBy(*on)
        .count()
        .toDF(*on, "n_left")
        .join(right.groupBy(*on).count(), list(on), how)
    )
    output_rows_per_key = expr("double(n_left) * coalesce(count, 1)")
    n_cells = output_rows_per_key * _CELLS_PER_TASK / get_rows_per_task(spark)
    grid_width = ceil(
        least(n_cells, sqrt(n_cells * output_rows_per_key / F.pow("n_left", 2)))
    )
    grid_dimensions = {"_across": grid_width, "_down": ceil(n_cells / grid_width)}
    key_stats = materialize(
        counts_df.withColumns(grid_dimensions), output=F.sum(output_rows_per_key)
    )
    n_rows = int(key_stats.metrics["output"] or 0)
    if n_rows <= get_rows_per_task(spark):
        key_stats.discard()
        return skew_join(left, right, on, how), n_rows
    grids_df = key_stats.frame.select(*on, *grid_dimensions)
    salted_keys = [*on, "_cell"]
    partitions = choose_partition_count(spark, n_rows)

    def replicate_to_cells(df: DataFrame, cells_expr: str) -> DataFrame:
        hashed_df = skew_join(df, grids_df, on).withColumn(
            "_draw", xxhash64(*df.columns)
        )
        return hashed_df.select(
            *df.columns, expr(f"explode({cells_expr}) AS _cell")
        ).repartition(partitions, *salted_keys)

    salted_left_df = replicate_to_cells(
        left,
        "sequence(pmod(_draw, _down) * _across, pmod(_draw, _down) * _across + _across - 1)",
    )
    salted_right_df = replicate_to_cells(
        right, "sequence(pmod(_draw, _across), _down * _across - 1, _across)"
    )
    return (
        salted_left_df.join(salted_right_df.hint("merge"), salted_keys, how).drop(
            "_cell"
        ),
        n_rows,
    )
