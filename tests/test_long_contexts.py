"""Tests that the learner evaluates long contexts without shuffling their symbols."""

import random

from statefold.operators.stochastic import _select_informative_contexts
from tests.support.sessions import track_shuffle_metrics


def test_rejected_contexts_are_not_shuffled(spark):
    rng = random.Random(2)
    symbols = [rng.randbytes(2000).hex() for _ in range(100)]
    counts = [
        ([], "a", 1000),
        ([], "b", 50),
        (["x"], "b", 50),
        *(([symbol], "a", 10) for symbol in symbols),
    ]
    counts = spark.createDataFrame(
        counts, "context array<string>, symbol string, n bigint"
    )
    with track_shuffle_metrics(spark) as get_shuffle_metrics:
        informative_df = _select_informative_contexts(counts, 3.0)
        assert get_shuffle_metrics().n_bytes < sum(map(len, symbols)) / 2
    assert sorted(row.context for row in informative_df.collect()) == [[], ["x"]]
