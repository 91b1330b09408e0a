"""Run this package's Python code on the executors, over Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statefold.llm.arrays import chunk_slices, run_bounds, slices_from_bounds
from statefold.llm.documents import with_struct_fields
from statefold.plans.folders import new_checkpoint_path, resolve_hadoop_path

Columns = Mapping[str, Any]

# Bytes of text a task processes at a time. Temporary arrays take about 30 times as much memory.
CHUNK_BYTES = 2 << 20
_GROUPED_ROWS_PER_CALL = 512

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``source``. It must return one row per value."""
    spark_schema, arrow_schema = _prepare(df, schema)

    @arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in chunk_slices(values, CHUNK_BYTES):
                yield _to_record_batch(
                    compute(values[chunk]), arrow_schema
                ).to_struct_array()

    return with_struct_fields(df, compute_udf(source))


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to list, NumPy array or Arrow array."""
    spark_schema, arrow_schema = _prepare(df, schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], Columns],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Apply ``transform`` to tables of complete groups, sorted by ``keys``. The caller must limit the group size.

    Unlike ``applyInArrow``, this avoids per-group call overhead, which matters when most groups have two rows.
    """

    def transform_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in _slice_batches(batches, _GROUPED_ROWS_PER_CALL):
            if last_group_start := int(_group_bounds(batch, keys)[-2]):
                yield transform(
                    pa.Table.from_batches(
                        [*pending, batch[:last_group_start]]
                    ).combine_chunks()
                )
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield transform(pa.Table.from_batches(pending).combine_chunks())

    return map_partitions(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys),
        transform_groups,
        schema,
    )


def iter_groups(table: pa.Table, keys: Sequence[str]) -> Iterator[slice]:
    """Yield the row slice of each group in a table passed by ``map_groups``."""
    return slices_from_bounds(_group_bounds(table, keys))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows as dictionaries, converting them in small batches."""
    for batch in _slice_batches(batches, 256):
        yield from batch.to_pylist()


def batch_rows(
    rows: Iterable[dict[str, Any]], batch_size: int = 1024
) -> Iterator[Columns]:
    """Group row dictionaries into columnar batches; the inverse of ``iter_rows``."""
    pending: list[dict[str, Any]] = []
    for row in rows:
        pending.append(row)
        if len(pending) == batch_size:
            yield {name: [row[name] for row in pending] for name in pending[0]}
            pending = []
    if pending:
        yield {name: [row[name] for row in pending] for name in pending[0]}


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def _group_bounds(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]):
    return run_bounds(*(rows[key].to_numpy(zero_copy_only=False) for key in keys))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _prepare(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        # If this is not a directory, the package was loaded from an archive that Spark already distributes.
        if package_dir.is_dir():
            with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
                for source in sorted(package_dir.rglob("*.py")):
                    zip_file.write(source, source.relative_to(package_dir.parent))
            file_system, path = resolve_hadoop_path(
                spark, f"{new_checkpoint_path(spark, 'code')}/statefold-sources.zip"
            )
            stream = file_system.create(path)
            try:
                stream.write(archive.getvalue())
            finally:
                stream.close()
            sc.addPyFile(path.toString())
        _shipped_app_ids.add(sc.applicationId)
