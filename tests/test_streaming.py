"""Tests that streaming results match batch results with out-of-order rows, micro-batches and crash recovery."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from statefold.queries.inputs import system, table
from statefold.streaming.exploration import EnabledLabelTracker
from tests.support.samples import frame
from tests.support.sessions import get_query_plan, override_conf, override_rows_per_task


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_edge_validation_distributes_hot_target_across_tasks(spark, folder):
    transitions_df = spark.range(4000).selectExpr(
        "id AS src", "'a' AS label", "id DIV 4000 AS dst"
    )
    streaming_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_rows_per_task(spark, 2000), override_conf(spark, streaming_conf):
        valid_df = EnabledLabelTracker(spark.range(4000).toDF("state"), folder).usable(
            transitions_df
        )
        partition_sizes = [
            size for _, size in valid_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == 4000
            and max(partition_sizes) < 1700
            and get_query_plan(valid_df).count("Exchange") == 2
        )
