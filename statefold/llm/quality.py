"""Document quality classifier: a calibrated two-layer MLP over random-indexing word vectors pooled per document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from statefold.llm.documents import clean_text
from statefold.llm.network import MLPClassifier, fit_mlp
from statefold.llm.tasks import Columns, with_computed_columns
from statefold.llm.word_vectors import WordVectors, learn_word_vectors


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: MLPClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 given only ``text``. All texts without words get the same score."""
        # Safe to broadcast: model size depends on the hyperparameters, not the corpus (8 MB by default).
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            model = broadcast_model.value
            return {"score": model.network.probabilities(model.vectors.pool(texts))}

        return with_computed_columns(docs, clean_text(), score_batch, "score double")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Learn word vectors from all ``docs``, then fit the classifier on those with a ``quality`` of 0 or 1 in ``labels``.

    Other label values, and labels with a null or unknown ``doc_id``, are ignored. Each id yields one example, using
    its minimum label and its lexicographically first text. See ``fit_mlp`` for the behaviour with too few labels.

    Args:
        max_examples: Maximum number of documents, sampled by id hash, used to fit the classifier on the driver.
    """
    vectors = learn_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def compute_features(texts: pa.Array) -> Columns:
        return {
            "features": [row.tobytes() for row in broadcast_vectors.value.pool(texts)]
        }

    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", clean_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "quality")
        .agg(F.min("text").alias("text"))
    )
    rows = sorted(
        with_computed_columns(
            examples, col("text"), compute_features, "features binary"
        )
        .drop("text")
        .collect()
    )
    broadcast_vectors.destroy()
    features = np.frombuffer(
        b"".join(row.features for row in rows), np.float32
    ).reshape(-1, vectors.pooled_width)
    return QualityModel(
        vectors, fit_mlp(features, np.array([row.quality for row in rows], float))
    )
