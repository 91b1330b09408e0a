"""The quality classifier is accurate and calibrated on held-out examples."""

import os
import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from statefold.llm.network import fit_temperature, fit_mlp
from statefold.llm.quality import train_quality_model
from statefold.llm.word_vectors import WordVectors, learn_word_vectors
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support.samples import frame

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_pooling_matches_per_word_aggregation():
    rng = random.Random(5)
    vectors = WordVectors(
        np.random.default_rng(5).normal(size=(64, 4)).astype(np.float32)
    )
    texts = [
        "",
        "one",
        "Two words!!",
        generate_text(rng, 4096),
        generate_text(rng, 9000),
    ]
    for text, pooled in zip(texts, vectors.pool(pa.array(texts))):
        if not text:
            assert not pooled.any()
            continue
        embeddings = vectors.pool(pa.array(text.split()))[:, :8].astype(float)
        assert {tuple(half) for half in embeddings.reshape(-1, 4)} <= set(
            map(tuple, vectors.table.astype(float))
        )
        adjacent_similarity = (embeddings[1:] * embeddings[:-1]).sum(axis=0).reshape(
            2, 4
        ).sum(axis=1) / len(embeddings)
        # Compare variances, because the square root amplifies float32 rounding error near zero.
        pooled[8:16] **= 2
        assert pooled == pytest.approx(
            [*embeddings.mean(axis=0), *embeddings.var(axis=0), *adjacent_similarity],
            abs=2e-3,
        )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, 80)
            if n % 2
            else generate_text(rng, 80).upper().replace(" ", "!! ")
        )
        for n in range(60)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (1, texts[1]),
        (None, texts[3]),
        (999, generate_text(rng, 30_000)),
    ]
    labels = [
        *((n, n % 2) for n in range(40)),
        (0, 1),
        (1, 1),
        (41, None),
        (42, 7),
        (None, 0),
        (5000, 0),
    ]
    docs_df = make_documents_df(spark, rows, ["score", "quality", "features", "draw"])
    scored_rows = (
        train_quality_model(
            docs_df, frame(spark, labels, LABEL_SCHEMA), max_examples=35
        )
        .score(docs_df)
        .collect()
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[n] > 0.5) == n % 2 for n in [*range(40, 60), 999])
    assert scores[None] == pytest.approx(scores[3]) and scores[60] == pytest.approx(
        scores[63]
    )


def test_empty_training_set(spark):
    model = train_quality_model(
        make_documents_df(spark, []), frame(spark, [], LABEL_SCHEMA)
    )
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert model.score(
        make_documents_df(spark, [(1, "some text")])
    ).first().score == pytest.approx(0.5)


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(spark):
    rng = random.Random(2)
    templates = {"cat": "my {} sleeps", "dog": "my {} sleeps", "red": "very {} paint"}
    rows = [
        (n, f"{generate_text(rng, 9)} {templates[word].format(word)}")
        for n in range(50)
        for word in templates
    ]
    docs_df = make_documents_df(spark, rows)
    vectors = learn_word_vectors(docs_df)
    cat, dog, red = vectors.pool(pa.array(list(templates)))[:, :32]
    assert cat @ dog > 0.95 > 0.6 > cat @ red
    assert np.array_equal(vectors.table, learn_word_vectors(docs_df.coalesce(1)).table)


def test_mlp_learns_nonlinear_function_and_is_calibrated():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(8000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    network = fit_mlp(
        features[:6000], (rng.random(6000) < true_probs[:6000]).astype(float)
    )
    assert (
        np.abs(network.probabilities(features[6000:]) - true_probs[6000:]).mean() < 0.06
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(4)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
