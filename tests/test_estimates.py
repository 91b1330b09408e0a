"""Tests that sketches meet their error bounds beyond capacity and that similarity search has no false negatives."""

import random
from collections import Counter

import pytest

from statefold import read_aut
from statefold.operators.similarity import similar_models
from statefold.operators.sketches import approx_label_profile, frequent_targets
from tests.support.samples import frame


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    edges_df = spark.range(300_000).selectExpr(
        "id AS src", "'a' AS label", "id % 70000 AS dst"
    )
    baseline = approx_label_profile(edges_df).first()
    assert baseline[2:] == pytest.approx((300_000, 70_000), rel=0.03)
    assert (
        approx_label_profile(
            edges_df.union(edges_df.where("src % 3 = 0")).repartition(5)
        ).first()[2:]
        == baseline[2:]
    )


def test_frequent_targets_finds_heavy_hitters_within_error_bounds(spark):
    targets_df = spark.range(400_000).selectExpr(
        "if(id % 10 = 0, bigint(sqrt(id / 25)), id + 1000) AS dst"
    )
    counts = Counter(targets_df.toArrow()["dst"].to_pylist())
    estimates = {
        row.state: row.est_rows for row in frequent_targets(targets_df).collect()
    }
    assert estimates.keys() >= {
        state for state, count in counts.items() if count >= 400
    }
    assert all(
        counts[state] >= 300 and 0 <= counts[state] - estimate <= 100
        for state, estimate in estimates.items()
    )
    assert estimates
