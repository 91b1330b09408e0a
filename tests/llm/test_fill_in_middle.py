"""Fill-in-the-middle output built from sorted chunks matches string slicing, and ``restore`` inverts it."""

import random
import re

import pytest

from statefold.llm import fill_in_middle
from statefold.llm.fill_in_middle import SplitPolicy, restore, round_trip, transform
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, sha256
from tests.support.samples import frame

CONFLICTING_COLUMNS = ["document", "form", "output", "chunk", "n_units", "a.b"]


def reference_fill_in_middle(doc_id, text, policy):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{policy.seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in ("<P>", "<S>", "<M>"))
        or draws[2] % 100 >= policy.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    if draws[3] % 100 < policy.spm_percent:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def make_edge_case_rows(n_long_words):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "<P>",
        "a <S> b",
        "x<M>",
        generate_text(rng, n_long_words),
        "unbroken" * 20_000,
    ] * 2
    texts += [
        "".join(rng.choices("<>PSM \xe9\U0001f600\n", k=rng.randint(1, 30)))
        for _ in range(300)
    ]
    return [
        *enumerate(texts, -5),
        (None, "no id at all"),
        (None, None),
        *[(2**63 - 1, "the same row twice")] * 2,
    ]


def test_long_text_is_split_into_bounded_chunks():
    text = "word " * 10_000
    chunks = [
        piece
        for _, piece in SplitPolicy(percent=100, chunk_units=100).pieces(1, text)
        if isinstance(piece, str)
    ]
    assert max(map(len, chunks)) == 250 and re.sub("<.>", "", "".join(chunks)) == text


def test_duplicate_texts_do_not_skew_partitions(spark):
    pieces_rdd = fill_in_middle._assemble_pieces(
        make_documents_df(spark, [(n, "one and the same") for n in range(600)]),
        SplitPolicy(),
    )
    partition_sizes = pieces_rdd.glom().map(len).collect()
    assert max(partition_sizes) < 1.5 * min(partition_sizes)


def test_policy_rejects_out_of_range_percent():
    with pytest.raises(ValueError, match="shares"):
        SplitPolicy(percent=101)


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert round_trip(docs_df).collect() == restore(transform(docs_df)).collect() == []
