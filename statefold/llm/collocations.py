"""Collocation extraction: phrases whose words co-occur far more often than expected by chance.

Only sliding windows of the maximum length are counted: each word with the following words as lead columns, padded at
the end of its text segment. Every occurrence of a shorter phrase is a prefix of exactly one window, so a single ROLLUP
aggregates the counts for all n-gram lengths, including unigrams, and the word total for each language.

Most windows occur once and would be shuffled only to be filtered out. A frequent phrase cannot contain a rare bigram,
so each window is also padded from its first bigram that is known to be rare. This does not affect any reported count.
"""

from __future__ import annotations

import math
import string
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    replace,
    row_number,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from statefold.llm.documents import clean_text
from statefold.plans.checkpoints import Snapshot, store, temporary_snapshots
from statefold.plans.joins import skew_join
from statefold.plans.sizing import get_rows_per_task

UNKNOWN_LANGUAGE = "und"
# Sentence punctuation and line breaks. Phrases never span these.
SEGMENT_DELIMITER = r"[.,;:!?\x0A-\x0D]"

# Pad with the empty string: words are never empty, and ROLLUP uses null for the columns it aggregates over.
_PAD = ""
# Maximum number of 64-bit rows in the frequent-bigram filter, regardless of corpus size.
_FILTER_SLOTS = 1 << 18


def find_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorb_percent: int = 100,
    top: int | None = None,
) -> DataFrame:
    """Return ``lang, phrase, n_words, count, cut, left_count, right_count, lang_words, score`` per frequent phrase.

    A phrase has 2 to ``max_words`` words; see ``phrase_counts`` for the counting rules. A split after the first ``cut``
    words scores floor(1000 * count * lang_words / (left_count * right_count)), in exact arithmetic. The lowest score is
    used, with ties going to the earliest split. The result is empty if no phrase is frequent, as with empty input.

    Args:
        absorb_percent: Drop a phrase if one longer frequent phrase covers at least this percentage of its occurrences.
        top: Keep only this many phrases per language and add a 1-based ``rank``, ordered by score descending, count
            descending, and then the phrase's bytes.
    """
    counts = phrase_counts(docs, max_words, min_count)
    splits = store(_cuts(counts.frame)).frame
    # Checking prefixes and suffixes is enough: if any longer phrase absorbs one, so does one that starts or ends with it.
    subphrases = splits.selectExpr(
        "lang",
        "count",
        "stack(2, left, left_count, right, right_count) AS (phrase, own)",
    )
    absorbed = (
        subphrases.where(100 * col("count") >= absorb_percent * col("own"))
        .select("lang", "phrase")
        .distinct()
    )
    scored = (
        splits.groupBy("lang", "phrase", "n_words", "count", "lang_words")
        .agg(
            F.min(struct("score", "cut", "left_count", "right_count")).alias("weakest")
        )
        .join(absorbed, ["lang", "phrase"], "left_anti")
        .select("*", "weakest.*")
        .select(
            "lang",
            "phrase",
            "n_words",
            "count",
            "cut",
            "left_count",
            "right_count",
            "lang_words",
            "score",
        )
    )
    return (
        scored if top is None else _top_phrases_per_language(scored, top, counts.rows)
    )


def phrase_counts(
    docs: DataFrame, max_words: int = 5, min_count: int = 100
) -> Snapshot:
    """Return ``lang, phrase, n_words, count`` for phrases of up to ``max_words`` words seen ``min_count`` or more times.

    Reads only ``lang`` and ``text``. ASCII letters are lowercased, and words are split on spaces and tabs.
    Overlapping occurrences and duplicate rows are all counted. The empty phrase holds the language's total word count.
    A null language becomes ``und``, and null text is treated as empty.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    segments = _split_segments(docs)
    word_cols = [f"word_{i}" for i in range(max_words)]
    with temporary_snapshots() as snapshots:
        bigram_filter = store(_build_bigram_filter(segments, min_count)).frame
        windows = store(
            _pad_windows(
                _with_lead_columns(segments, word_cols), word_cols, bigram_filter
            )
            .groupBy("lang", *word_cols)
            .count()
        )
        prefixes = (
            windows.frame.rollup("lang", *word_cols)
            .agg(F.sum("count").alias("count"))
            .where(
                " AND ".join(
                    [
                        "lang IS NOT NULL",
                        *(f"NOT {word_col} <=> '{_PAD}'" for word_col in word_cols),
                    ]
                )
            )
            .where(col("count") >= min_count)
        )
        phrase = concat_ws(" ", *word_cols)
        n_words = size(array_compact(array(*word_cols)))
        return snapshots.keep(
            store(
                prefixes.select(
                    "lang", phrase.alias("phrase"), n_words.alias("n_words"), "count"
                )
            )
        )


def _split_segments(docs: DataFrame) -> DataFrame:
    """Split each text into segments and return ``lang, words`` per segment."""
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    segments = split(replace(clean_text(), lit("\t"), lit(" ")), SEGMENT_DELIMITER)
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    lowercased = when(
        length("piece") == octet_length("piece"), lower("piece")
    ).otherwise(translate("piece", string.ascii_uppercase, string.ascii_lowercase))
    words = array_remove(split(lowercased, " "), "")
    return docs.select(lang.alias("lang"), explode(segments).alias("piece")).select(
        "lang", words.alias("words")
    )


def _with_lead_columns(segments: DataFrame, word_cols: list[str]) -> DataFrame:
    """Return one row per word with the following words or nulls. Shifted arrays emulate ``lead`` without a shuffle."""
    shifted = [
        F.slice("words", shift + 1, size("words")) for shift in range(len(word_cols))
    ]
    return segments.select("lang", inline(arrays_zip(*shifted)).alias(*word_cols))


def _build_bigram_filter(segments: DataFrame, min_count: int) -> DataFrame:
    """Build a single-hash Bloom filter of frequent bigrams as ``slot, bits``. Rare bigrams may be false positives."""
    bigrams = _with_lead_columns(segments, ["first", "second"]).where(
        "second IS NOT NULL"
    )
    frequent = (
        bigrams.groupBy(F.hash("lang", "first", "second").alias("pair"))
        .count()
        .where(col("count") >= min_count)
    )
    return frequent.groupBy(_filter_slot().alias("slot")).agg(
        bit_or(_filter_bit_mask()).alias("bits")
    )


def _pad_windows(
    windows: DataFrame, word_cols: list[str], bigram_filter: DataFrame
) -> DataFrame:
    """Pad ``windows`` from the end of the segment, or from the first bigram that is not in the filter."""
    for first_col, second_col in pairwise(word_cols):
        bigram_hash = when(
            isnotnull(first_col) & isnotnull(second_col),
            F.hash("lang", first_col, second_col),
        )
        windows = (
            windows.withColumn("pair", bigram_hash)
            .withColumn("slot", _filter_slot())
            .join(broadcast(bigram_filter), "slot", "left")
            .withColumn(
                second_col,
                when(col("bits").bitwiseAND(_filter_bit_mask()) != 0, col(second_col)),
            )
            .select("lang", *word_cols)
        )
    return windows.fillna(_PAD, word_cols)


def _filter_slot() -> Column:
    return expr(f"shiftright(pair, 6) & {_FILTER_SLOTS - 1}")


def _filter_bit_mask() -> Column:
    return expr("shiftleft(1L, pair & 63)")


def _cuts(counts: DataFrame) -> DataFrame:
    """Return one scored row per two-way split of each phrase. Both parts of a frequent phrase are also frequent."""
    splits = counts.where("n_words > 1").withColumn(
        "cut", expr("explode(sequence(1, n_words - 1))")
    )
    for side, n_words in (("left", "cut"), ("right", "cut - n_words")):
        splits = splits.withColumn(
            side, expr(f"substring_index(phrase, ' ', {n_words})")
        )
        splits = skew_join(
            splits,
            counts.selectExpr("lang", f"phrase AS {side}", f"count AS {side}_count"),
            ["lang", side],
        )
    splits = skew_join(
        splits,
        counts.where("n_words = 0").selectExpr("lang", "count AS lang_words"),
        ["lang"],
    )
    to_decimal = "CAST({} AS DECIMAL(38, 0))".format
    score = f"{to_decimal(1000)} * count * lang_words DIV ({to_decimal('left_count')} * right_count)"
    return splits.withColumn("score", expr(score))


def _top_phrases_per_language(scored: DataFrame, top: int, max_rows: int) -> DataFrame:
    """Return each language's ``top`` phrases with their ``rank``. Ranks task-sized salted buckets first to limit skew."""

    def keep_top_n(df: DataFrame, *salt: Column) -> DataFrame:
        window_spec = Window.partitionBy("lang", *salt).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window_spec)).where(
            col("rank") <= top
        )

    n_buckets = max(1, math.ceil(max_rows / get_rows_per_task(scored.sparkSession)))
    return keep_top_n(keep_top_n(scored, pmod(xxhash64("phrase"), lit(n_buckets))))
