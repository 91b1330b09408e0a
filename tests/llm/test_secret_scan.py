"""Tests for secret detection and masking. All credentials in this file are fake."""

import math
import random
import re
import string
from itertools import pairwise

import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from statefold.llm import guess_cost, queries
from statefold.llm.guess_cost import GuessModel
from statefold.llm.secret_scan import find_secrets, scan_secrets, read_vocabulary_words
from tests.llm.corpus import make_documents_df, sha256

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX = "0123456789abcdef01234567"
KEY = "AKIA" + "MADEUP00" * 2
TEXTS = [
    f"\U0001f600 ApiKey\" : '{HEX}' and {KEY}",
    f"token=short {HEX[1:]} {KEY[:-1]} toKen=abcdefgh",
    "token=token: abcdefgh secret=secret=x",
    "filler " * 100_000 + "postgres://app:k9$Lw!2qZp@db",
]


def reference_base_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model():
    return GuessModel(
        read_vocabulary_words(queries.vocabulary_path(queries.BYTE_TOKENIZER))
    )


def test_empty_input(spark):
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("text", "values"),
    [
        ("pwd = 'v8#Qm!x2&L'", ["v8#Qm!x2&L"]),
        ("Authorization: Bearer Zk3xQ9vLm2Pw7Rt", ["Zk3xQ9vLm2Pw7Rt"]),
        ("run --passphrase j4!Wq9zT#e now", ["j4!Wq9zT#e"]),
        (
            "pwd: changeme pwd=xxxxxxxxxxxxxxxx pwd=qwertyuiop credential: certificate pwd=${DB_PASS_2}",
            [],
        ),
    ],
)
def test_flags_only_high_guess_cost_values_in_credential_context(model, text, values):
    assert [
        text[span.start : span.end] for span in find_secrets(text, model, 22.0)
    ] == values


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("summer1987-06-25", ["word", "date"]),
        ("zxcvbnhouse", ["walk", "word"]),
        ("k7Qk7Qk7Qk7Q", ["brute", "repeat"]),
        ("horse#9Zq%battery", ["word", "brute", "word"]),
    ],
)
def test_segments_value_by_pattern_kind(model, value, kinds):
    assert [segment.kind for segment in model.guess(value).segments] == kinds


@settings(deadline=None)
@for_all(strategies.text("adminqwert", min_size=1, max_size=30))
def test_segments_cover_value_and_never_cost_more_than_brute_force(model, value):
    guess = model.guess(value)
    assert "".join(value[start:end] for _, start, end in guess.segments) == value
    assert 0 < guess.bits <= math.log2(5) + len(value) * math.log2(26) + 1e-9


def test_long_value_is_not_truncated(model):
    assert (
        model.guess("ab" * 5000).bits < 40 < model.guess("ab" * 5000 + "qzjxkvwp").bits
    )


def reference_pattern_costs(value, start, end, ranks):
    """Yield the guess cost in bits of ``value[start:end]`` for each pattern it matches."""
    segment, length = value[start:end], end - start
    yield length * math.log2(
        sum(
            n
            for pattern, n in guess_cost._ALPHABET_SIZES.items()
            if re.search(pattern, value)
        )
    )
    if (
        length > 1
        and (word := segment.translate(guess_cost._LEET_TRANSLATION)) in ranks
    ):
        yield math.log2(ranks[word]) + (
            1 if segment == word.upper() else sum(a != b for a, b in zip(segment, word))
        )
    yield from (
        math.log2(count)
        for pattern, count in guess_cost._DATE_PATTERNS
        if pattern.fullmatch(segment)
    )
    if length > 1 and any(
        segment == value[start - period : end - period]
        for period in range(1, min(start, length) + 1)
    ):
        yield math.log2(length)
    if length > 2 and all(
        key_positions := [guess_cost._KEY_POSITIONS.get(key) for key in segment]
    ):
        steps = [(b[0] - a[0], b[1] - a[1]) for a, b in pairwise(key_positions)]
        if set(steps) <= guess_cost._ADJACENT_KEY_OFFSETS:
            n_turns = sum(a != b for a, b in pairwise([None, *steps]))
            n_shift_changes = sum(a[2] != b[2] for a, b in pairwise(key_positions))
            yield math.log2(
                len(guess_cost._KEY_POSITIONS) * length
            ) + n_turns * math.log2(6) + n_shift_changes


FRAGMENTS = [
    *"aab1W",
    "ab",
    "aba",
    "admin",
    "P@ssw0rd",
    "19",
    "0112",
    "12-03-",
    "qwertrewqwertyuytrewqasdfdsa",
    "zaQ",
]


@settings(deadline=None, max_examples=150)
@for_all(
    strategies.lists(
        strategies.tuples(
            strategies.sampled_from(FRAGMENTS), strategies.integers(1, 3)
        ),
        max_size=5,
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(fragments):
    value = "".join(text * n_repeats for text, n_repeats in fragments)
    words = ["abab", "admin" * 3 + "password" * 2]
    ranks = {
        word: rank for rank, word in enumerate([*guess_cost.COMMON_WORDS, *words], 1)
    }
    min_costs = [0.0]
    for end in range(1, len(value) + 1):
        min_costs.append(
            math.log2(5)
            + min(
                min_costs[start]
                + min(reference_pattern_costs(value, start, end, ranks))
                for start in range(end)
            )
        )
    assert GuessModel(words).guess(value).bits == pytest.approx(min_costs[-1])


@pytest.mark.parametrize("size", [25, 40, 5000])
def test_detects_repeats_of_any_length(model, size):
    unit = "".join(
        random.Random(size).choices(string.ascii_letters + string.digits, k=size)
    )
    guess = model.guess(4 * unit)
    assert guess.segments[-1] == ("repeat", size, 4 * size)
    assert guess.bits == pytest.approx(model.guess(unit).bits + math.log2(5 * 3 * size))


def test_secret_spans_query_includes_guess_cost_matches(spark, tmp_path):
    rows = [
        (1, f"pwd = 'v8#Qm!x2&L' {HEX}"),
        (2, "pwd = 'qwertyuiop'"),
        (3, "pwd=" + "asdfghjkl" * 4),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    span_rows = (
        queries.secret_spans(spark, str(tmp_path)).select("doc_id", "spans").collect()
    )
    assert dict(span_rows) == {1: "credential:7:17,hex:19:43", 2: "", 3: ""}
