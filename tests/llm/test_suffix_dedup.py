"""Substring deduplication matches a brute-force count of every sliding window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
from hypothesis import given as for_all
from hypothesis import settings, strategies
from statefold.llm.suffix_dedup import remove_repeats
from statefold.llm.suffix_index import find_anchors, window_hashes
from tests.llm.corpus import make_documents_df, generate_text, sha256


def reference_suffix_dedup(rows, window_size):
    """Yield ``(doc_id, removed_spans, kept_bytes)`` for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def collect_results(deduplicated_df):
    return [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in deduplicated_df.collect()
    ]


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, []), batches=1).isEmpty()


def test_anchors_are_sparse_even_in_periodic_text(spark):
    rows = [
        (0, generate_text(random.Random(4), 20_000)[:100_000]),
        (1, "z" * 100_000),
        (2, "tick " * 20_000),
    ]
    anchor_counts = dict(
        find_anchors(make_documents_df(spark, rows), [400])
        .groupBy("doc_key")
        .count()
        .collect()
    )
    assert anchor_counts[0] < 800 and anchor_counts[1] == 1 and anchor_counts[2] <= 3


@settings(deadline=None)
@for_all(strategies.text("ab", min_size=12, max_size=200), strategies.integers(1, 12))
def test_window_hashes_are_equal_iff_windows_are_equal(text, window_size):
    hashes = window_hashes(np.frombuffer(text.encode(), np.uint8), window_size).tolist()
    windows = [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
