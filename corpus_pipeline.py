"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last return the ``documents`` schema and drop any
extra columns. Null text stays null until packing, which treats it as empty; nulls in other columns pass through.
Every stage returns an empty DataFrame for empty input. Each text is loaded into memory in full, so a task needs up to
30 times the size of its longest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from statefold.llm import jaccard_join, line_dedup, packing, queries, secret_scan
from statefold.plans.checkpoints import store, temporary_snapshots
from statefold.queries.inputs import table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    The threshold is inclusive. Duplicate rows are all kept or all dropped, as are texts that contain no words.
    """
    scored_df = queries.quality_model(spark, sf_dir).score(docs.select(*COLUMNS))
    return scored_df.where(col("score") >= queries.QUALITY_THRESHOLD).select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the one with the largest id.

    No document is dropped, even if all its lines are removed. Rows with the same id count as one document.
    """
    cleaned_df = line_dedup.drop_repeated_lines(docs.select(*COLUMNS))
    return _with_updated_text(cleaned_df, when(col("n_dropped") > 0, col("kept_text")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of near-duplicates (80% Jaccard similarity on 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(
        docs.select(*COLUMNS), shingle_words=5, percent=80
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets, merging overlapping matches. Rows are processed independently and none are dropped."""
    vocabulary = secret_scan.read_vocabulary_words(
        queries.vocabulary_path(queries.BYTE_TOKENIZER)
    )
    return _with_updated_text(
        secret_scan.scan_secrets(docs.select(*COLUMNS), vocabulary), col("redacted")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk with its token ids and their CRC32 checksum.

    Longer texts are split into multiple chunks, and an empty text yields only the end-of-document token.
    Duplicate rows are packed separately.
    """
    chunks_df = packing.pack_documents(
        docs,
        queries.vocabulary_path(queries.WORD_TOKENIZER),
        queries.END_OF_DOCUMENT,
        capacity=4096,
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        with temporary_snapshots() as snapshot_scope:
            snapshot = snapshot_scope.keep(store(stage(spark, docs, sf_dir)))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.frame, snapshot
    return docs


def _with_updated_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Update ``text`` and ``n_chars`` for the rows where ``new_text`` is not null."""
    updates = {
        "text": coalesce(new_text, "text"),
        "n_chars": coalesce(length(new_text), "n_chars"),
    }
    return docs.withColumns(updates).select(*COLUMNS)
