"""Remove boilerplate by deduplicating long lines shared by many documents, using only built-in Spark functions.

Line hashes are added batch by batch to an index of levelled, sorted runs. Each batch is sort-merge anti-joined with
every run to drop the hashes that can no longer change the result, and the remainder is written as a new run. The
document texts are joined with the result only once, at the end.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from statefold.llm.documents import (
    address,
    fingerprint,
    alias_columns,
    partitions_for_input,
    clean_text,
    with_joined_columns,
)
from statefold.llm.sorted_runs import SortedRuns
from statefold.plans.checkpoints import store
from statefold.plans.joins import skew_join

_HASH_COLUMNS = ["hash_a", "hash_b"]
_ENTRY_SCHEMA = "hash_a long, hash_b long, n_docs long, keeper long"


class LineIndex:
    """Index of each line hash's document count and largest document id (``keeper``), which retains the line.

    Counts are exact up to ``min_docs``. See ``SortedRuns`` for ``buckets`` and ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        buckets: int,
        min_docs: int = 5,
        folder: str | None = None,
    ):
        merge_aggs = [F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")]
        self.runs = SortedRuns(
            spark, _ENTRY_SCHEMA, _HASH_COLUMNS, merge_aggs, buckets, folder
        )
        self._is_frequent = col("n_docs") >= min_docs

    def add(self, lines: DataFrame) -> None:
        """Add the ``hash_lines`` output for a batch of documents. Their ids must not have been added before."""
        self.runs.add(self.news(lines))

    def news(self, lines: DataFrame) -> DataFrame:
        """Return the batch's index entries, excluding those already frequent in a run and kept by a larger id."""
        aggs = count_distinct("doc_key").alias("n_docs"), F.max("doc_key").alias(
            "keeper"
        )
        entries = self.runs.bucketed(lines.groupBy(*_HASH_COLUMNS).agg(*aggs))
        for run in self.runs.levels:
            frequent = (
                run.where(self._is_frequent)
                .select(*_HASH_COLUMNS, "keeper")
                .toDF("run_a", "run_b", "run_keeper")
            )
            is_redundant = expr(
                "hash_a = run_a AND hash_b = run_b AND keeper <= run_keeper"
            )
            entries = entries.join(frequent.hint("merge"), is_redundant, "left_anti")
        return entries

    def doomed(self, lines: DataFrame) -> DataFrame:
        """Return the ``lines`` to drop: those that are frequent across the batches so far and kept by another document."""
        frequent = self.runs.combined().where(self._is_frequent)
        return (
            skew_join(lines, frequent, _HASH_COLUMNS)
            .where("doc_key != keeper")
            .select(*lines.columns)
        )


def hash_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """Return ``doc_key, text_hash, line_no, hash_a, hash_b`` for each line with at least ``min_chars`` characters.

    Texts are split on line feeds. Lines are normalised before being measured and hashed: leading and trailing ASCII
    whitespace is trimmed and A-Z is lowercased.
    """
    lines = docs.select(
        *alias_columns(address()), split(clean_text(), "\n", -1).alias("lines")
    ).select(*address(), posexplode("lines").alias("line_no", "line"))
    trimmed = btrim("line", lit(string.whitespace))
    normalised = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    long_lines = lines.where(length(trimmed) >= min_chars).select(
        *address(), "line_no", normalised.alias("key")
    )
    return long_lines.select(
        *address(), "line_no", *alias_columns(fingerprint(col("key")))
    )


def remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, which is the text with ``lines_to_drop`` removed."""
    dropped_by_doc = store(
        lines_to_drop.groupBy(*address()).agg(collect_set("line_no").alias("dropped"))
    ).frame

    def join_kept_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    def build_output_columns(row: Column) -> dict[str, Column]:
        text = clean_text(row["text"])
        # Wrap the lines in a single-element array so the split is evaluated once rather than once per line.
        kept_text = transform(array(split(text, "\n", -1)), join_kept_lines)[0]
        return {
            "n_lines": size(split(text, "\n", -1)).cast("long"),
            "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
            "kept_text": when(col("dropped").isNull(), text).otherwise(kept_text),
        }

    # Avoid a broadcast join: the lists grow with the corpus and are far larger in memory than in Parquet.
    return with_joined_columns(
        docs, address(), dropped_by_doc.hint("merge"), build_output_columns
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and ``kept_text``.

    A long line found in at least ``min_docs`` documents is kept only in the one with the largest id, which retains
    all its occurrences. A null or empty text counts as one empty line. Rows with the same id count as one document,
    and a null id sorts first. The result does not depend on the number of ``batches``.
    """
    lines = store(hash_lines(docs, min_chars))
    index = LineIndex(docs.sparkSession, partitions_for_input(lines.frame), min_docs)
    for batch_id in range(batches):
        index.add(
            lines.frame.where(pmod(xxhash64("doc_key"), lit(batches)) == batch_id)
        )
    cleaned = remove_lines(docs, index.doomed(lines.frame))
    index.runs.close()
    lines.discard()
    return cleaned
