"""Bucketed Parquet tables, which Spark can join and group on their bucket keys without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from statefold.plans.checkpoints import for_final_write


def get_max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def write_bucketed(
    df: DataFrame, path: str, n_buckets: int, keys: Sequence[str], mode: str
) -> DataFrame:
    """Write ``df`` bucketed and sorted by ``keys``, and return the written table.

    If the partitioning of ``df`` already matches the bucketing, each bucket is written as a single file.
    """
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = for_final_write(df).write.bucketBy(n_buckets, *keys).sortBy(*keys)
        writer.saveAsTable(
            table_name, format="parquet", mode=mode, path=path, compression="zstd"
        )
        return df.sparkSession.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, n_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Read the output of ``write_bucketed``, even from another application. ``n_buckets`` and ``keys`` must match."""
    keys_sql = ", ".join(keys)
    with _temporary_table_name(spark) as table_name:
        bucket_clause = (
            f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {n_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION {{path}}",
            path=path,
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from a catalog, but needs the entry only until the table is resolved.
    """
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
