"""The sketch join finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis.strategies import integers
from statefold.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from statefold.llm.parity_sketch import BAND_MASK, Similarity, bit_sketch
from tests.llm.corpus import (
    WORD_PATTERN,
    ascii_lower,
    make_documents_df,
    generate_text,
    reference_connected_components,
)
from tests.support.sessions import track_shuffle_metrics


def reference_jaccard_dedup(rows, shingle_size, threshold_percent):
    def get_shingles(text):
        words = WORD_PATTERN.findall(ascii_lower(text or ""))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles_by_id = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingles_by_id.items(), 2)
        if 100 * len(a & b) >= threshold_percent * len(a | b) > 0
    ]
    component_ids = reference_connected_components(shingles_by_id, edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingles_by_id.items()
    ]


def test_shuffle_size_scales_linearly_for_non_duplicate_templated_pages(spark):
    rng, shuffle_bytes = random.Random(4), []
    template = generate_text(rng, 160)
    for n_pages in (500, 2000):
        docs_df = make_documents_df(
            spark, [(n, f"{template} {generate_text(rng, 40)}") for n in range(n_pages)]
        )
        with track_shuffle_metrics(spark) as get_shuffle_metrics:
            assert (
                near_duplicate_groups(docs_df, 4, 85, slice_weight=50_000)
                .where("kept")
                .count()
                == n_pages
            )
            shuffle_bytes.append(get_shuffle_metrics().n_bytes)
    assert shuffle_bytes[1] < 4.6 * shuffle_bytes[0]


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@settings(deadline=None, max_examples=300)
@for_all(integers(1, 600), integers(30, 100), integers(0, 2**32))
def test_shared_join_keys_exceed_spare_keys_at_threshold(
    n_shared, threshold_percent, seed
):
    rng = np.random.default_rng(seed)
    similarity = Similarity(5, threshold_percent)
    n_differing = n_shared * (100 - threshold_percent) // threshold_percent
    tokens = rng.integers(0, 2**64, n_shared + n_differing, np.uint64)
    offset = int(rng.choice([0, n_differing // 2]))
    a = tokens[: offset + n_shared]
    b = tokens[offset:]
    shared_keys = np.intersect1d(similarity.join_keys(a), similarity.join_keys(b))
    n_keys_in_band = np.count_nonzero(shared_keys & BAND_MASK == len(a).bit_length())
    assert n_keys_in_band > max(
        similarity.spare_keys(len(a)), similarity.spare_keys(len(b))
    )
    assert (
        np.bitwise_count(bit_sketch(a, 256) ^ bit_sketch(b, 256)).sum() <= n_differing
    )
