"""Queries that run the LLM operators on the tables in a data directory, returning hashes in place of large outputs.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    sha1,
    sha2,
    size,
    transform,
)

from statefold.llm import (
    byte_pairs,
    capture_index,
    collocations,
    embedding_dedup,
    fertility,
    fill_in_middle,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    secret_scan,
    sentence_pieces,
    suffix_dedup,
    warc,
)
from statefold.plans.folders import new_checkpoint_path
from statefold.queries.inputs import table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.7


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return each document's removal counts, remaining text and its hash.

    A copied 50-word passage is often shorter than 400 bytes and is not removed. ``n_passages`` therefore counts spans
    of more than 50 words covered by duplicated 256-byte substrings, and ``has_duplicates`` flags either kind.
    In ``cleaned_text``, the remaining bytes of a partially removed character are replaced with U+FFFD.
    """

    def is_passage(span: Column) -> Column:
        text = (
            col("text")
            .cast("binary")
            .substr(span.start + 1, span.end - span.start)
            .cast("string")
        )
        return regexp_count(text, lit(r"\S+")) > 50

    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = suffix_dedup.remove_repeats(docs, min_length=400, report_length=256)
    cleaned = cleaned.withColumn(
        "n_passages", size(F.filter("repeated", is_passage)).cast("long")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passages",
        expr("size(removed) + n_passages > 0 AS has_duplicates"),
        make_valid_utf8(col("kept_bytes").cast("string")).alias("cleaned_text"),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.95), connected component and representative flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        table(spark, sf_dir, "embeddings"), min_cosine=0.95
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs at 85% Jaccard similarity of four-word shingles."""
    groups = jaccard_join.near_duplicate_groups(
        table(spark, sf_dir, "documents"), shingle_words=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``pages`` as indexed WARC files, look up every URL in the index, and summarize the records read back."""
    pages = table(spark, sf_dir, "pages")
    archive_dir = output or new_checkpoint_path(spark, "archive")
    capture_index.write_index(
        warc.write_archives(pages, archive_dir, min_revisit_bytes=1000), archive_dir
    )
    records = warc.read_records(
        capture_index.find_urls(pages.select("url"), archive_dir), archive_dir
    )
    return records.select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, returning line counts and a hash of the kept text."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs, min_chars=40, min_docs=5)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
frequent AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN frequent USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are excluded from classifier training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Train the quality classifier on ``documents`` and the ``labels`` outside the holdout split."""
    labels = table(spark, sf_dir, "labels").where(~is_held_out())
    return quality.train_quality_model(table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality and whether it meets the threshold."""
    scored = quality_model(spark, sf_dir).score(table(spark, sf_dir, "documents"))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_spans(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a hash of the base-kind spans."""
    words = secret_scan.read_vocabulary_words(
        vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_secrets(table(spark, sf_dir, "documents"), words).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        array_min("secrets.guess_bits").alias("weakest_bits"),
    )


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    tokenized = sentence_pieces.round_trip(
        table(spark, sf_dir, "documents"), vocabulary_path(PIECE_MODEL, tokenizer_dir)
    )
    return _summarize_tokens(tokenized)


def byte_pair_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded text."""
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    return _summarize_tokens(
        byte_pairs.round_trip(table(spark, sf_dir, "documents"), tokenizer_path)
    )


def _summarize_tokens(tokenized: DataFrame) -> DataFrame:
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and a checksum of its token ids."""
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = packing.pack_documents(
        table(spark, sf_dir, "documents"),
        tokenizer_path,
        END_OF_DOCUMENT,
        capacity=4096,
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_rule_verdicts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word and repetition counts, tokenizer fertility, and whether it passes the rules."""
    vocabulary_paths = (
        vocabulary_path(name, tokenizer_dir)
        for name in (PIECE_MODEL, MULTILINGUAL_RANKS)
    )
    rule_results = fertility.apply_quality_rules(
        table(spark, sf_dir, "documents"), *vocabulary_paths
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return rule_results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "reasons",
        "script",
        *fertility.RULES,
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language among phrases of two to five words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its lowest-scoring split,
    and ``n`` is the total word count for the language.
    """
    docs = table(spark, sf_dir, "documents")
    top_phrases = collocations.find_collocations(
        docs, max_words=5, min_count=100, absorb_percent=100, top=2000
    )
    count_exprs = [
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
    ]
    return top_phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n-\r]')) AS piece
    FROM documents),
split AS MATERIALIZED (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM split, range(1, 6) sizes(size)),
frequent AS MATERIALIZED (SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= 100),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM frequent),
scored AS MATERIALIZED (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, x.a AS l, y.a AS r, n,
        (1000::HUGEINT * c.a * n // (x.a::HUGEINT * y.a))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
        JOIN frequent x ON x.lang = c.lang AND x.words = c.words[:k]
        JOIN frequent y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored s
WHERE NOT EXISTS (
    FROM scored longer
    WHERE longer.lang = s.lang AND longer.a = s.a AND longer.phrase <> s.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || s.phrase || ' '))
QUALIFY rank <= 2000"""


def infilling_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle (FIM) split, with hashes of the transformed and restored text."""
    policy = fill_in_middle.SplitPolicy(seed=1, percent=90, spm_percent=20)
    return fill_in_middle.round_trip(
        table(spark, sf_dir, "documents"), policy
    ).withColumnRenamed("n_units", "n")


INFILLING_ROUND_TRIP_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n, [('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn),
sections AS (
    SELECT *, concat(array_to_string(units[:low], '')) AS p, concat(array_to_string(units[low + 1:high], '')) AS m,
        concat(array_to_string(units[high + 1:], '')) AS s
    FROM cut)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(p)) AS prefix_chars, if(form = 'plain', NULL, length(m)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m
        WHEN 'spm' THEN '<S>' || s || '<P>' || p || '<M>' || m ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM sections"""
