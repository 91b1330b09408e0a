"""Test that the plan utilities return correct results and keep tasks balanced under key skew."""

from itertools import accumulate
from operator import xor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from statefold.functions.digests import digest, fraction_digits, nullable_digest
from statefold.plans.checkpoints import materialize, store, temporary_snapshots
from statefold.plans.concurrency import run_concurrently
from statefold.plans.folders import get_checkpoint_dir
from statefold.plans.frontier import breadth_first_search, with_shortcuts
from statefold.plans.joins import many_to_many_join, prefilter_by_keys, skew_join
from statefold.plans.ordering import number_rows, ordered_list, running_digest
from statefold.plans.placement import PartitionedTable
from statefold.plans.sizing import choose_partition_count
from tests.support import plain
from tests.support.samples import frame
from tests.support.sessions import (
    inspect_snapshots,
    get_query_plan,
    override_conf,
    override_rows_per_task,
)


def make_skewed_df(spark, num_rows):
    """Return a DataFrame with columns ``id`` and ``key``, where half of the rows have key 0."""
    return spark.range(num_rows).selectExpr("id", "if(id % 2 = 0, 0, id % 1000) AS key")


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialize_preserves_session_conf_and_input_cache(spark):
    cached_df = spark.range(5).persist()
    original_conf = spark.conf.getAll
    snapshot = materialize(cached_df, partitions=3, total=F.sum("id"))
    assert (snapshot.rows, snapshot.metrics) == (5, {"total": 10})
    assert (
        spark.conf.getAll == original_conf
        and cached_df.storageLevel != StorageLevel.NONE
    )
    cached_df.unpersist()


def test_snapshot_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    snapshot = materialize(spark.read.parquet(str(tmp_path / "input")))
    spark.range(0).write.mode("overwrite").parquet(str(tmp_path / "input"))
    spark.catalog.clearCache()
    assert snapshot.frame.count() == 5


def test_temporary_snapshots_created_in_threads_are_deleted(spark):
    outer_snapshot = materialize(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    initial_paths = set(checkpoint_dir.iterdir())
    with temporary_snapshots():
        snapshots = run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: materialize(spark.range(2)),
        )
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == len(snapshots)
    assert (
        set(checkpoint_dir.iterdir()) <= initial_paths
        and outer_snapshot.frame.count() == 3
    )


def test_skew_join_splits_skewed_partitions_between_aggregations_on_join_key(spark):
    aggressive_skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = make_skewed_df(spark, 100_000)
    with override_conf(spark, aggressive_skew_conf):
        result_df = (
            skew_join(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.max("count"))
        )
        assert len(result_df.collect()) == 501 and "skew=true" in get_query_plan(
            result_df
        )


def test_many_to_many_join_distributes_hot_key_across_partitions(spark):
    left_df = make_skewed_df(spark, 1000)
    right_df = make_skewed_df(spark, 1000).withColumnRenamed("id", "other")
    with override_rows_per_task(spark, 10_000):
        joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 60_000
    )
    assert joined_df.count() == joined_df.distinct().count() == 500 * 500 + 500


def test_partitioned_table_distributes_hot_key_and_joins_each_row_once(spark):
    with override_rows_per_task(spark, 5_000):
        table = PartitionedTable(materialize(make_skewed_df(spark, 40_000)), ["key"])
    assert (
        table.stored.frame.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10_000
    )
    joined_df = table.join(spark.range(1000).toDF("key"))
    assert joined_df.agg(count("*"), count_distinct("id")).first() == (40_000, 40_000)


def test_number_rows_is_consecutive_across_partitions(spark):
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(
            make_skewed_df(spark, 4000), ["id"], "rank", within=["key"]
        )
        assert all(
            row.rank == (row.id // 1000 if row.key else row.id // 2)
            for row in numbered_df.collect()
        )
    assert numbered_df.count() == 4000 and "Window" not in get_query_plan(numbered_df)


def test_running_digest_accumulates_across_chunks(spark):
    df = (
        spark.range(100)
        .selectExpr("id % 2 AS key", "id DIV 2 AS position")
        .withColumn("item", digest("position"))
    )
    with override_rows_per_task(spark, 7):
        totals_df = running_digest(df, ["key"], "position", col("item"), "total")
    rows = totals_df.where("key = 1").sort("position").collect()
    assert [row.total.lo for row in rows] == list(
        accumulate((row.item.lo for row in rows), xor)
    )


def test_ordered_list_reports_key_when_value_exceeds_size_limit(spark, monkeypatch):
    monkeypatch.setattr("statefold.plans.ordering.MAX_VALUE_BYTES", 100)
    with override_rows_per_task(spark, 7), pytest.raises(ValueError, match="'key': 0"):
        ordered_list(make_skewed_df(spark, 100), ["key"], ["id"], col("id"), " ")


def test_partition_count_scales_with_row_count(spark):
    assert [
        choose_partition_count(spark, 10**exponent) for exponent in (0, 9, 12)
    ] == [1, 10**3, 10**6]


def test_breadth_first_search_limits_write_amplification(spark):
    row_counts = []
    with inspect_snapshots(lambda _, snapshot: row_counts.append(snapshot.rows)):
        visited = breadth_first_search(
            spark.range(1).toDF("n"), lambda df: df.select("(n + 1) % 20 AS n", "depth")
        )
    assert (
        sorted(visited.frame.collect()) == [(n, n) for n in range(20)]
        and sum(row_counts) <= 40
    )


def test_retained_snapshot_is_readable_after_scope_exit(spark):
    with temporary_snapshots() as scope:
        snapshot = scope.keep(store(store(spark.range(4)).frame, total=F.sum("id")))
    assert snapshot.frame.count() == snapshot.rows == 4 and snapshot.metrics == {
        "total": 6
    }


@pytest.mark.parametrize("n_keys", [0, 3, 600])
def test_prefilter_by_keys_pushes_filter_down_to_scan(spark, n_keys):
    filtered_df = prefilter_by_keys(
        store(spark.range(1000)).frame, spark.range(n_keys), "id"
    )
    assert filtered_df.count() == n_keys and "PushedFilters: []" not in get_query_plan(
        filtered_df
    )


@pytest.mark.parametrize("n_arcs", [200, 100_000])
def test_shortcuts_preserve_reachability_and_shorten_paths(spark, n_arcs):
    arcs = (
        with_shortcuts(spark.range(n_arcs).selectExpr("id AS src", "id + 1 AS dst"))
        .toArrow()
        .to_pydict()
    )
    distances = plain.distances(
        [50], plain.group_by_key(zip(arcs["src"], arcs["dst"])).__getitem__
    )
    assert (
        set(distances) == set(range(50, n_arcs + 1))
        and max(distances.values()) <= n_arcs.bit_length()
    )


def test_shortcuts_terminate_on_cyclic_graph(spark):
    arcs = with_shortcuts(
        spark.range(64).selectExpr("id AS src", "if(id = 63, 61, id + 1) AS dst")
    ).collect()
    assert max(plain.distances([0], plain.group_by_key(arcs).__getitem__).values()) <= 6


def test_fraction_digits_compare_exactly_beyond_double_precision(spark):
    large = 2**40
    assert (large - 1) / large == large / (large + 1)
    df = frame(
        spark,
        [(1, 3), (large, 3 * large), (large - 1, large), (large, large + 1)],
        "n bigint, d bigint",
    )
    one_third, scaled_third, near_one, nearer_one = df.select(
        *fraction_digits("n", "d")
    ).collect()
    assert one_third == scaled_third and near_one != nearer_one


def test_nullable_digest_distinguishes_null_positions(spark):
    df = frame(
        spark, [("", None), (None, ""), (None, None), ("", "")], "a string, b string"
    )
    assert df.select(nullable_digest("a", "b")).distinct().count() == 4
