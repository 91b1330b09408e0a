"""Metrics match a Python reference, and outlier bounds reject synthetic noise but keep prose."""

import base64
import math
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql.functions import lit

from statefold.llm import queries
from statefold.llm.fertility import RULES, apply_quality_rules
from statefold.llm.tokenizer import SPLIT_PATTERN, get_rank_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    apply_random_edits,
    generate_text,
)

VOCABULARY_PATHS = [
    queries.vocabulary_path(name)
    for name in (queries.PIECE_MODEL, queries.MULTILINGUAL_RANKS)
]
RANK_FILE = Path(VOCABULARY_PATHS[1])
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
GREEK_TRANSLATION_TABLE = str.maketrans(
    "abcdefghijklmnopqrstuvw", "αβψδεφγηιξκλμνοπθρστυωχ"
)


def reference_base_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    noise = [
        " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(400)),
        " ".join(
            word + chr(rng.randrange(0x1F900, 0x1F9FF))
            for word in generate_text(rng, 400).split()
        ),
        " ".join(
            "".join(rng.choices(["the", "ing"], k=4)) + "tion" * rng.randrange(4)
            for _ in range(400)
        ),
    ]
    clean = [generate_text(rng, rng.randint(60, 900)) for _ in range(80)] + [
        generate_text(rng, 300).translate(GREEK_TRANSLATION_TABLE) for _ in range(9)
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a <b>\n \na <b>\n \na <b> \n\xa0\n\xa0",
        "x x x x",
        "go on and on " * 50_000,
    ]
    return [
        *enumerate(noise),
        *enumerate(clean, 100),
        *enumerate(edge_cases, 200),
        (None, "no id"),
        (None, "no id"),
    ]


@pytest.fixture(scope="module")
def verdicts(spark, corpus):
    docs_df = make_documents_df(spark, corpus, ["kept", "script", "group"]).withColumn(
        "lang", lit(None).cast("string")
    )
    return apply_quality_rules(docs_df, *VOCABULARY_PATHS).collect()


def test_rejects_noise_and_keeps_prose_in_each_script(verdicts):
    rows_by_id = {row.doc_id: row for row in verdicts}
    for doc_id, reason in enumerate(
        ["chars_per_byte_token", "fallback_share", "token_entropy"]
    ):
        assert (
            reason in rows_by_id[doc_id].reasons
            and not rows_by_id[doc_id].kept
            and not rows_by_id[doc_id].base_failed
        )
    assert Counter(
        rows_by_id[doc_id].script
        for doc_id in range(100, 189)
        if rows_by_id[doc_id].kept
    ) == {"Latin": 80, "Greek": 9}


def test_fertility_matches_sentencepiece(corpus, verdicts):
    processor, (row,) = sentencepiece.SentencePieceProcessor(VOCABULARY_PATHS[0]), [
        r for r in verdicts if r.doc_id == 1
    ]
    ids = processor.encode(corpus[1][1])
    assert row.chars_per_piece == len(corpus[1][1]) / len(ids)
    assert row.fallback_share == sum(processor.is_byte(ids)) / len(ids)


@pytest.fixture(scope="module")
def byte_library():
    lines = RANK_FILE.read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("unit", ["information", " ", "7", "日本語 ", "ab'll1+/"])
def test_byte_tokens_match_tiktoken_on_long_runs(byte_library, unit):
    text = unit * (50_001 // len(unit) + 1) + "end"
    (ids,) = get_rank_tokenizer(RANK_FILE.read_bytes()).encode(pa.array([text]))
    assert ids.tolist() == byte_library.encode_ordinary(text)


def test_metrics_and_outlier_filtering_match_reference(spark, byte_library):
    rng = random.Random(6)
    processor = sentencepiece.SentencePieceProcessor(VOCABULARY_PATHS[0])
    # With 4n + 1 equally weighted texts, each quartile is an observed value and needs no interpolation.
    distinct_texts = [generate_text(rng, rng.randint(60, 600)) for _ in range(37)]
    distinct_texts += [
        generate_text(rng, 400 - n) + " " + generate_text(rng, n).upper()
        for n in range(10, 390, 50)
    ]
    texts = distinct_texts + distinct_texts[-1:] * 30

    def compute_metrics(text):
        ids = processor.encode(text)
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        chars_per_token = len(text) / len(ids), len(text) / len(
            byte_library.encode_ordinary(text)
        )
        ratios = sum(processor.is_byte(ids)) / len(ids), min(
            1, entropy / math.log2(min(len(ids), 128))
        )
        return dict(
            zip(RULES, (*chars_per_token, len(ids) / len(text.split()), *ratios))
        )

    def is_outlier(name, text):
        sorted_values = sorted(
            round(metrics_by_text[other][name], 2) for other in distinct_texts
        )
        q1 = sorted_values[len(sorted_values) // 4]
        q3 = sorted_values[3 * len(sorted_values) // 4]
        rule = RULES[name]
        margin = max(3 * (q3 - q1), rule.least_margin) * math.sqrt(
            400 / min(len(text.split()), 400)
        )
        value = metrics_by_text[text][name]
        return (
            rule.rejects_low
            and value < q1 - margin
            or rule.rejects_high
            and value > q3 + margin
        )

    metrics_by_text = {text: compute_metrics(text) for text in distinct_texts}
    rows = apply_quality_rules(
        make_documents_df(spark, list(enumerate(texts)), ["lang"]),
        *VOCABULARY_PATHS,
        limits={},
    ).collect()
    for row in rows:
        assert {name: row[name] for name in RULES} == pytest.approx(
            metrics_by_text[texts[row.doc_id]]
        )
        assert row.reasons == [
            name for name in RULES if is_outlier(name, texts[row.doc_id])
        ]
        assert row.kept == (not row.reasons)
    assert 37 < sum(row.kept for row in rows) < len(distinct_texts)


def generate_noisy_text(rng):
    return " ".join(
        word + 3 * rng.choice("#$%&*") for word in generate_text(rng, 400).split()
    )


def get_kept_doc_ids(spark, texts, **options):
    docs_df = make_documents_df(spark, list(enumerate(texts))).withColumn(
        "lang", lit("xx")
    )
    return {
        row.doc_id
        for row in apply_quality_rules(docs_df, *VOCABULARY_PATHS, **options).collect()
        if row.kept
    }


@pytest.mark.parametrize("n_edits", [0, 3])
@pytest.mark.parametrize("n_copies", [30, 600])
def test_exact_and_near_duplicate_noise_does_not_shift_outlier_bounds(
    spark, n_copies, n_edits
):
    rng = random.Random(2)
    clean = [generate_text(rng, 400) for _ in range(60)]
    original = generate_text(rng, 400)
    # Uppercase text stays within the per-script limits, so only the outlier bounds can reject it.
    uppercase_copies = [
        apply_random_edits(rng, original, n_edits).upper() for _ in range(n_copies)
    ]
    assert get_kept_doc_ids(spark, clean + uppercase_copies) == set(range(60))


@pytest.mark.parametrize("n_clean", [0, 60])
def test_rejects_distinct_noise_making_up_a_third_or_all_of_a_group(spark, n_clean):
    rng = random.Random(3)
    texts = [generate_text(rng, 400) for _ in range(n_clean)] + [
        generate_noisy_text(rng) for _ in range(30)
    ]
    assert get_kept_doc_ids(spark, texts) == set(range(n_clean))


def test_script_without_limits_uses_only_outlier_bounds(spark):
    rng = random.Random(4)
    assert get_kept_doc_ids(
        spark, [generate_noisy_text(rng) for _ in range(9)], limits={}
    ) == set(range(9))


def test_single_latin_word_does_not_apply_latin_limits_to_unlisted_script(spark):
    rng = random.Random(5)
    georgian_table = {ord("a") + n: 0x10D0 + n for n in range(26)}
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_text(rng, 400).translate(georgian_table) + " web")
            for n in range(9)
        ],
        ["lang"],
    )
    assert {
        (row.script, row.kept)
        for row in apply_quality_rules(docs_df, *VOCABULARY_PATHS).collect()
    } == {("Other", True)}


def test_empty_input(spark):
    assert apply_quality_rules(
        make_documents_df(spark, [], ["lang"]), *VOCABULARY_PATHS
    ).isEmpty()
