"""Text quality filters based on fertility metrics from public tokenisers.

Normal prose in a given language has a stable number of characters per token, rarely needs byte fallback and uses
varied tokens. All-caps text, symbol noise, encoded data and repetition each push one of these metrics out of its
normal range. That range, the band, is fitted to the corpus per language and script. To keep junk from skewing the
bands, duplicates and near-duplicates count as one text, and every band is capped by fixed limits for its script.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from statefold.llm.arrays import is_duplicated, hash_strings, mix64, to_list
from statefold.llm.documents import clean_text, with_joined_columns
from statefold.llm.sentence_pieces import get_codec, read_model
from statefold.llm.tasks import Columns, with_computed_columns
from statefold.llm.tokenizer import get_rank_tokenizer
from statefold.llm.words import RaggedArray, Words
from statefold.plans.checkpoints import store
from statefold.plans.joins import skew_join

# Unicode scripts that get their own bands. Texts mostly in any other script, or without letters, are "Other".
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Hangul Hiragana Katakana Han".split()


class OutlierRule(NamedTuple):
    """Whether to reject low and high outliers of a metric, and the minimum margin beyond the quartiles."""

    rejects_low: bool
    rejects_high: bool
    least_margin: float


RULES = {
    "chars_per_piece": OutlierRule(True, True, 0.2),
    "chars_per_byte_token": OutlierRule(True, True, 0.2),
    "pieces_per_word": OutlierRule(False, True, 0.5),
    "fallback_share": OutlierRule(False, True, 0.1),
    "token_entropy": OutlierRule(True, False, 0.15),
}

# Maps each script to the (min, max) allowed for each metric, in the order of ``RULES``.
Limits = Mapping[str, tuple[tuple[float, float], ...]]

# Defaults for a 32k SentencePiece model and a 50k multilingual byte-level vocabulary. Scripts written without
# spaces have no limit on pieces per word.
LIMITS: Limits = {
    "Latin": ((1.4, 6.5), (2.0, 6.5), (0, 5.5), (0, 0.2), (0.65, 1)),
    "Cyrillic": ((1.1, 4.5), (1.0, 4.5), (0, 7), (0, 0.2), (0.65, 1)),
    "Greek": ((0.7, 2.2), (0.9, 3.2), (0, 10), (0, 0.3), (0.45, 1)),
    "Arabic": ((0.65, 2.2), (0.75, 3.2), (0, 13), (0, 0.4), (0.45, 1)),
    "Hebrew": ((0.65, 2.2), (0.75, 3.2), (0, 13), (0, 0.4), (0.45, 1)),
    "Devanagari": ((0.65, 2.2), (0.6, 2.2), (0, 13), (0, 0.35), (0.5, 1)),
    "Bengali": ((0.55, 2.0), (0.35, 2.0), (0, 13), (0, 0.55), (0.5, 1)),
    "Tamil": ((0.65, 2.2), (0.85, 3.0), (0, 16), (0, 0.4), (0.5, 1)),
    "Thai": ((0.7, 2.2), (0.8, 3.0), (0, np.inf), (0, 0.25), (0.55, 1)),
    "Hangul": ((0.5, 2.2), (1.0, 3.0), (0, 8), (0, 0.65), (0.7, 1)),
    "Hiragana": ((0.45, 2.5), (0.5, 2.8), (0, np.inf), (0, 0.75), (0.65, 1)),
    "Katakana": ((0.45, 2.5), (0.5, 2.8), (0, np.inf), (0, 0.75), (0.65, 1)),
    "Han": ((0.45, 2.5), (0.5, 2.8), (0, np.inf), (0, 0.75), (0.65, 1)),
    "Other": ((0.25, 2.2), (0.25, 2.2), (0, np.inf), (0, 1), (0.35, 1)),
}

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    + ", ".join(f"{name} double" for name in RULES)
    + ", sketch array<long>"
)
# Entropy is normalised by the maximum entropy of this many tokens, or of the text's token count if that is smaller.
_ENTROPY_TOKENS = 128
# Metrics are noisier for texts below this word count, so their margins are scaled by the square root of the ratio.
_STABLE_WORD_COUNT = 400
_CHECK_EVERY = 256
# A sketch has four LSH keys of two MinHashes each. Near-duplicates almost always share a key; one common line rarely does.
_MINHASH_MULTIPLIERS = mix64(np.arange(1, 9, dtype=np.uint64)).reshape(
    2, 4, 1
) | np.uint64(1)
# Weight of a text with no near-duplicates. Spark's percentile only accepts integer weights.
_FULL_WEIGHT = 1 << 24


def apply_quality_rules(
    docs: DataFrame,
    piece_model_path: str,
    rank_file_path: str,
    spread: float = 3.0,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Fit bands to ``docs`` and return ``doc_id, lang``, the ``compute_metrics`` metrics, ``reasons`` and ``kept``.

    The texts are read once and never shuffled; other columns are dropped. A null ``lang`` forms its own group.
    """
    metrics = compute_metrics(
        docs.select("doc_id", "lang", "text"), piece_model_path, rank_file_path
    )
    checkpointed = store(metrics.drop("text")).frame
    return apply_bands(
        checkpointed.drop("sketch"), fit_bands(checkpointed, spread, limits), limits
    )


def compute_metrics(
    docs: DataFrame,
    piece_model_path: str,
    rank_file_path: str,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add word and repetition counts, the dominant ``script``, the metrics in ``RULES`` and ``base_failed``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words in
    trigrams that occur more than once. A text fails the base rules if it has too few words (including null and empty
    texts) or too many repeated words. All metrics are 0 for a text with no tokens. The added MinHash ``sketch``
    lets ``fit_bands`` detect duplicates and near-duplicates without the text.
    """
    model = read_model(piece_model_path)
    ranks = Path(rank_file_path).read_bytes()

    def compute_batch_metrics(texts: pa.Array) -> Columns:
        codec = get_codec(model)
        words = Words.between_white_space(texts)
        pieces = codec.encode(texts, _CHECK_EVERY)
        byte_tokens = get_rank_tokenizer(ranks).encode(texts)
        n_chars = pc.utf8_length(texts).to_numpy()
        # Newlines and tabs also use byte fallback, but exclude them because they say nothing about vocabulary coverage.
        is_fallback = codec.is_byte.copy()
        is_fallback[codec.encode(pa.array(["\n\t"]), 1).values] = False
        n_pieces = np.maximum(pieces.lengths, 1)
        return {
            "n_words": words.codes.lengths,
            "word_chars": words.codes.totals(
                pc.utf8_length(words.vocabulary).to_numpy()
            ),
            "n_symbols": words.codes.totals(
                pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]").to_numpy()
            ),
            "n_dup_lines": [
                _count_duplicate_lines(text)
                for text in to_list(texts.cast(pa.large_binary()))
            ],
            "n_repeat_words": [_count_repeated_words(codes) for codes in words.codes],
            "script": [_dominant_script(text) for text in to_list(texts)],
            "chars_per_piece": n_chars / n_pieces,
            "chars_per_byte_token": n_chars / np.maximum(byte_tokens.lengths, 1),
            "pieces_per_word": pieces.lengths / np.maximum(words.codes.lengths, 1),
            "fallback_share": pieces.totals(is_fallback) / n_pieces,
            "token_entropy": _token_entropies(pieces),
            "sketch": _minhash_keys(words),
        }

    base_failed = expr(
        f"n_words < {min_words:d} OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words"
    )
    return with_computed_columns(
        docs, clean_text(), compute_batch_metrics, _METRICS_SCHEMA
    ).withColumn("base_failed", base_failed)


def fit_bands(
    metrics: DataFrame, spread: float = 3.0, limits: Limits = LIMITS
) -> DataFrame:
    """Fit a ``low, high, margin`` struct per metric and ``lang, script`` to texts passing base rules and ``limits``.

    A band extends ``spread`` interquartile ranges beyond the quartiles. The quartiles are weighted: each distinct text
    counts once, and near-duplicates share the weight of one text. They are exact for values rounded to two decimals,
    so each task shuffles only a few hundred counts per language regardless of how many texts it reads.
    """

    def aggregate_band(name: str, rule: OutlierRule):
        quartiles = percentile(name, [0.25, 0.75], col("weight"))
        margin = greatest(
            spread * (quartiles[1] - quartiles[0]), lit(rule.least_margin)
        )
        low = quartiles[0] if rule.rejects_low else lit(-np.inf)
        high = quartiles[1] if rule.rejects_high else lit(np.inf)
        return struct(
            low.alias("low"), high.alias("high"), margin.alias("margin")
        ).alias(name)

    eligible = metrics.where("NOT base_failed")
    for name in RULES:
        eligible = eligible.where(~_exceeds_limits(metrics, name, limits))
    return store(
        _weight_distinct_texts(eligible)
        .groupBy("lang", "script")
        .agg(*map(aggregate_band, RULES, RULES.values()))
    ).frame


def apply_bands(
    metrics: DataFrame, bands: DataFrame, limits: Limits = LIMITS
) -> DataFrame:
    """Add ``reasons`` (the metrics outside their band or ``limits``) and ``kept``. Texts without a band are allowed."""

    def evaluate_rules(row):
        def is_outlier(name: str) -> Column:
            excess = greatest(col(name).low - row[name], row[name] - col(name).high)
            return (
                excess > _short_text_tolerance(row) * col(name).margin
            ) | _exceeds_limits(row, name, limits)

        reasons = array_compact(
            array(*(when(is_outlier(name), name) for name in RULES))
        )
        return {"reasons": reasons, "kept": ~row["base_failed"] & (size(reasons) == 0)}

    return with_joined_columns(
        metrics,
        {"group": _group_key()},
        bands.select(_group_key().alias("group"), *RULES),
        evaluate_rules,
    )


def _group_key() -> Column:
    return xxhash64(struct(col("lang").cast("string"), "script"))


def _short_text_tolerance(row: Column | DataFrame) -> Column:
    return sqrt(
        _STABLE_WORD_COUNT
        / least(greatest(row["n_words"], lit(1)), lit(_STABLE_WORD_COUNT))
    )


def _exceeds_limits(row: Column | DataFrame, name: str, limits: Limits) -> Column:
    """Check whether a metric is outside its script's limits, if any, with the narrowest band's short-text allowance."""
    metric_index = list(RULES).index(name)
    ranges = array(
        *(
            lit([float(bound) for bound in script_limits[metric_index]])
            for script_limits in limits.values()
        )
    )
    bounds = try_element_at(
        map_from_arrays(lit(list(limits)), ranges.cast("array<array<double>>")),
        row["script"],
    )
    excess = greatest(bounds[0] - row[name], row[name] - bounds[1], lit(0.0))
    return excess > (_short_text_tolerance(row) - 1) * RULES[name].least_margin


def _weight_distinct_texts(metrics: DataFrame) -> DataFrame:
    """Return each distinct text's rounded metrics and a ``weight`` inversely proportional to its largest LSH bucket."""
    distinct_texts = metrics.select("lang", "script", "sketch", *RULES).distinct()
    bucketed = distinct_texts.select(
        "lang",
        "script",
        xxhash64("sketch", *RULES).alias("text_key"),
        *(F.round(name, 2).alias(name) for name in RULES),
        explode(transform("sketch", lambda key: xxhash64(_group_key(), key))).alias(
            "bucket"
        ),
    )
    return (
        skew_join(bucketed, bucketed.groupBy("bucket").count(), ["bucket"])
        .groupBy("lang", "script", "text_key", *RULES)
        .agg(ceil(_FULL_WEIGHT / F.max("count")).alias("weight"))
    )


def _minhash_keys(words: Words) -> list[list[int]]:
    """Return the MinHash LSH keys of each text, computed over three-word shingles."""

    def compute_sketch(hashes: np.ndarray) -> list[int]:
        shingles = mix64(
            hashes[:-2] + np.uint64(3) * hashes[1:-1] + np.uint64(9) * hashes[2:]
        )
        first, second = (_MINHASH_MULTIPLIERS * shingles).min(
            axis=2, initial=np.iinfo(np.uint64).max
        )
        return (first ^ second.byteswap()).view(np.int64).tolist()

    word_hashes = hash_strings(words.vocabulary)
    return [compute_sketch(word_hashes[codes]) for codes in words.codes]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(codes: np.ndarray) -> int:
    if len(codes) < 4:
        return 0
    base = int(codes.max()) + 1
    bigrams = codes[:-2].astype(np.int64) * base + codes[1:-1]
    if base**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    return np.count_nonzero(
        np.convolve(is_duplicated(bigrams * base + codes[2:]), np.ones(3))
    )


def _token_entropies(tokens: RaggedArray) -> list[float]:
    def normalised_entropy(ids: np.ndarray) -> float:
        probs = np.unique(ids, return_counts=True)[1] / len(ids)
        return min(
            1.0,
            abs(float(probs @ np.log2(probs)))
            / np.log2(min(len(ids), _ENTROPY_TOKENS)),
        )

    return [normalised_entropy(ids) if len(ids) > 1 else 0.0 for ids in tokens]


def _dominant_script(text: str) -> str:
    counts = np.bincount(
        _script_lookup_table().take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    )[1:]
    return [*SCRIPTS, "Other"][counts.argmax()] if counts.any() else "Other"


@lru_cache(maxsize=1)
def _script_lookup_table() -> np.ndarray:
    """Map each code point to its 1-based index in ``SCRIPTS``, ``len(SCRIPTS) + 1`` for other letters, or else 0."""
    script_ids = np.zeros(0x110000, np.uint8)
    all_chars = (
        np.arange(len(script_ids), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(
        r"[\p{L}\p{M}--\p{Script=Common}--\p{Script=Inherited}]+", all_chars, regex.V1
    ):
        script_ids[match.start() : match.end()] = len(SCRIPTS) + 1
    for script_id, script in enumerate(SCRIPTS, start=1):
        for match in regex.finditer(rf"\p{{Script={script}}}+", all_chars):
            script_ids[match.start() : match.end()] = script_id
    return script_ids
