"""Column helpers for document tables that may have arbitrary extra columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from statefold.plans.joins import skew_join

_MIN_LONG = -(2**63)
_INPUT_BYTES_PER_PARTITION = 128 << 20


def clean_text(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def address() -> dict[str, Column]:
    """Return non-null join keys that identify a document even with duplicate ids. Null ids map to the minimum long."""
    return {
        "doc_key": coalesce(col("doc_id").cast("long"), lit(_MIN_LONG)),
        "text_hash": xxhash64(col("text").cast("string")),
    }


def fingerprint(value: Column) -> dict[str, Column]:
    """Return a 128-bit hash as two columns, which aggregate and join faster than one binary column."""
    return {"hash_a": xxhash64(lit(1), value), "hash_b": xxhash64(lit(2), value)}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing those of the same name."""
    temp_col = "_result"
    while temp_col in map(str.lower, df.columns):
        temp_col += "_"
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_joined_columns(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``lookup_df`` on ``join_keys``, computed from ``df``, and add only the columns from ``build_columns``.

    ``build_columns`` references the columns of ``lookup_df`` by name and receives the ``df`` row as a struct, so
    column names from the two sides cannot collide.
    """
    row = col("_row")
    joined = skew_join(
        df.select(F.struct("*").alias("_row"), *alias_columns(join_keys)),
        lookup_df,
        list(join_keys),
        "left",
    )
    new_cols = build_columns(row)
    input_cols = {
        name.lower() if name.lower() in new_cols else name: row[name]
        for name in df.columns
    }
    return joined.select(row, *alias_columns(new_cols)).select(
        *alias_columns(input_cols | {name: col(name) for name in new_cols})
    )


def partitions_for_input(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or more if the size of the source tables of ``df`` requires it."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    # Spark reports an unknown size as Long.MaxValue.
    known_bytes = sum(size for size in sizes if size < 2**60)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(known_bytes / _INPUT_BYTES_PER_PARTITION),
    )
