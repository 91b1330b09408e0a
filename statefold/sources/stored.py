"""Store a system in the bucketed layout that refinement reads, so that downstream jobs avoid shuffling its edges.

``edges`` is plain Parquet, bucketed and sorted by ``dst``. Hot keys (states with too many incoming edges for one task)
are salted, which adds the salt column ``dst_lane``. ``layout`` records the bucket count and the hot keys.
If a ``labels`` table exists, the edges hold label ids instead of labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from statefold.model import Lts
from statefold.plans.buckets import get_max_buckets, read_bucketed, write_bucketed
from statefold.plans.checkpoints import Snapshot, materialize
from statefold.plans.joins import skew_join
from statefold.plans.placement import HashPartitionedRows
from statefold.sources.sinks import OutputFolder

_SALT_COLUMN = "dst_lane"


def store_edges(edges: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the ``edges`` and ``layout`` tables, and return the stored edges."""
    snapshot = materialize(edges, bulk=True)
    stored = store_materialized_edges(snapshot, output)
    snapshot.discard()
    return stored


def store_materialized_edges(edges: Snapshot, output: OutputFolder) -> DataFrame:
    """Like ``store_edges``, but for edges that are already materialized and counted."""
    spark = edges.frame.sparkSession
    partitioned = HashPartitionedRows.of(
        edges, ["dst"], most_partitions=get_max_buckets(spark)
    )
    rows = partitioned.rows.withColumnRenamed("lane", _SALT_COLUMN)
    keys = _bucket_keys(partitioned.hot is not None)
    stored = write_bucketed(
        rows, f"{output.path}/edges", partitioned.partitions, keys, output.mode
    )
    metadata = {
        "buckets": partitioned.partitions,
        "columns": stored.schema.toDDL(),
        "first_file": _get_first_file(stored),
    }
    layout = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in metadata.items())
    )
    if partitioned.hot is not None:
        layout = layout.unionByName(partitioned.hot, allowMissingColumns=True)
    output.write_table("layout", layout)
    return stored.select(*edges.frame.columns)


def open_system(spark: SparkSession, folder: str) -> Lts:
    """Load the system that ``store_system`` or ``store_encoded`` wrote to ``folder``.

    Raises ``ValueError`` if the edges were overwritten without updating the layout, e.g. by an interrupted job.
    """
    states, layout = (
        spark.read.parquet(f"{folder}/{name}") for name in ("states", "layout")
    )
    metadata = layout.where("buckets IS NOT NULL").first()
    edges = spark.read.schema(metadata.columns).parquet(f"{folder}/edges")
    if metadata.first_file != _get_first_file(edges):
        raise ValueError(
            f"The layout in {folder} belongs to other edges; store the system again"
        )
    hot_keys = (
        layout.where("buckets IS NULL").select("dst", "lanes")
        if _SALT_COLUMN in edges.columns
        else None
    )
    bucketed = read_bucketed(
        spark,
        f"{folder}/edges",
        metadata.columns,
        metadata.buckets,
        _bucket_keys(hot_keys is not None),
    )
    bucketed = bucketed.withColumnsRenamed({_SALT_COLUMN: "lane", "label_id": "label"})
    if "label_id" in edges.columns:
        edges = skew_join(edges, spark.read.parquet(f"{folder}/labels"), ["label_id"])
    return Lts(states, edges).arranged_as(
        HashPartitionedRows(bucketed, ("dst",), metadata.buckets, hot_keys)
    )


def _bucket_keys(is_salted: bool) -> list[str]:
    return ["dst", _SALT_COLUMN] if is_salted else ["dst"]


def _get_first_file(df: DataFrame) -> str:
    """Return the first input file name in sort order. It identifies the write, as Spark uses unique names for each."""
    return min((path.rpartition("/")[2] for path in df.inputFiles()), default="")
