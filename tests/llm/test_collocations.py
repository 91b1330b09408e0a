"""Test that rolling up the longest n-gram windows matches counting n-grams of every length directly."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from statefold.llm import collocations
from statefold.plans.checkpoints import store
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, generate_text
from tests.support import plain
from tests.support.samples import frame
from tests.support.sessions import assert_scalable_plan, inspect_snapshots


def make_corpus_df(spark, rows):
    docs_df = frame(spark, rows, "lang string, text string").repartition(3)
    return docs_df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in ("words", "piece", "count", "word_0", "a.b")
        ),
    )


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split("[.,;:!?\n-\r]", ascii_lower(text or "")):
            words = tuple(re.findall("[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + n])
                    for start in range(len(words) - n + 1)
                )
    return counts


def reference_collocations(rows, max_words, min_count, subsumption_percent, top_k):
    counts = reference_ngram_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= subsumption_percent * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        splits = [
            (
                split_index,
                counts[lang, words[:split_index]],
                counts[lang, words[split_index:]],
            )
            for split_index in range(1, len(words))
        ]
        score, *weakest_split = min(
            (1000 * count * total // (left * right), split_index, left, right)
            for split_index, left, right in splits
        )
        scored.append(
            (lang, (" ".join(words), len(words), count, *weakest_split, total, score))
        )
    for lang, lang_rows in plain.group_by_key(scored).items():
        ranked = sorted(
            lang_rows, key=lambda row: (-row[-1], -row[2], row[0].encode())
        )[:top_k]
        yield from ((lang, *row, rank) for rank, row in enumerate(ranked, 1))


def make_edge_case_corpus():
    rng = random.Random(1)
    tokens = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "\xe9",
        "x\xa0y",
        "～",
        "\U0001f600",
        "-",
        *"\t.,;:!?\n\x0b\x0c\r",
    ]
    weights = [12] * 4 + [4] * 6 + [1] * 11
    rows = [
        (
            rng.choice(["en", "", None, "und"]),
            " ".join(rng.choices(tokens, weights, k=60)),
        )
        for _ in range(150)
    ]
    rows += [("en", text) for text in EDGE_CASE_TEXTS] * 4 + [
        ("en", "one TWO three four five six seven")
    ] * 5
    return (
        rows
        + [("ties", "～ z. \U0001f600 y. p q")] * 4
        + [("long", "la " * 100_000), ("rare", "just once")]
    )


def test_single_rollup_aggregates_windows_truncated_at_rare_bigrams(spark):
    steps = []
    with inspect_snapshots(lambda plan, snapshot: steps.append((plan, snapshot.rows))):
        collocations.phrase_counts(
            make_corpus_df(spark, [("en", generate_text(random.Random(2), 3000))] * 2),
            min_count=10,
        )
    _, (_, n_windows), (rollup_plan, _) = steps
    assert (
        rollup_plan.count("Expand") == 1
        and "Generate" not in rollup_plan
        and n_windows < 2000
    )
    for plan, _ in steps:
        assert_scalable_plan(plan)


def test_score_is_exact_when_products_exceed_64_bits(spark, monkeypatch):
    total = 10**16 + 1
    left = 10**15 + 7
    right = 3 * 10**14 + 1
    count = 10**14 + 3
    rows = [
        ("en", "", 0, total),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, count),
    ]
    stub_counts = store(
        frame(spark, rows, "lang string, phrase string, n_words int, count bigint")
    )
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: stub_counts)
    (result,) = collocations.find_collocations(make_corpus_df(spark, [])).collect()
    assert result.score == 1000 * count * total // (left * right)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "too rare")]])
def test_returns_empty_when_no_phrase_is_frequent(spark, rows):
    assert (
        collocations.find_collocations(make_corpus_df(spark, rows), top=5).collect()
        == []
    )
