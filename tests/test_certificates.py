"""Tests that exact move comparison detects and repairs false merges caused by a deliberately weakened digest."""

import pytest
from pyspark.sql.functions import lower

from statefold import strong_bisimulation
from statefold.functions.digests import digest
from statefold.operators import refinement
from statefold.operators.bisimulation import certified_bisimulation
from statefold.operators.blocks import (
    find_mismatched_states,
    distinct_moves,
    refine_step,
)
from tests.support import plain
from tests.support.samples import frame, make_lts, random_graphs
from tests.support.sessions import track_shuffle_metrics


@pytest.fixture
def graph():
    graphs = list(random_graphs(seed=9, count=12, labels=["a", "A", "b"], size=4))
    return tuple([item for subgraph in graphs for item in subgraph[i]] for i in (0, 1))


def test_hub_moves_are_not_replicated_across_its_block(spark):
    partition_df = spark.range(1000).selectExpr("id AS state", "0L AS block")
    moves_df = distinct_moves(
        make_lts(spark, [], [(0, str(n), 0) for n in range(1000)]), partition_df
    )
    with track_shuffle_metrics(spark) as get_metrics:
        assert {
            row.n_missing
            for row in find_mismatched_states(partition_df, moves_df).collect()
        } == {1000}
        assert get_metrics().rows < 10_000


def test_certified_classes_are_exact_despite_label_hash_collision(
    spark, graph, monkeypatch
):
    monkeypatch.setattr(refinement, "digest", lambda label: digest(lower(label)))
    lts = make_lts(spark, *graph)
    expected = plain.strong_classes(*graph)
    assert dict(strong_bisimulation(lts).collect()) != expected
    assert dict(certified_bisimulation(lts).collect()) == expected
