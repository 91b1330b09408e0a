"""Sequence packing places every token exactly once and fills sequences to near capacity."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis.strategies import (
    booleans,
    characters,
    integers,
    lists,
    sampled_from,
    text,
)
from tokenizers import Tokenizer

from statefold.llm import queries
from statefold.llm.packing import BestFitPacker, Piece, pack_documents, build_sequences
from statefold.llm.tokenizer import BatchTokenizer
from statefold.llm.words import pack_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TOKENIZER_PATH = queries.vocabulary_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def reference_token_ids(doc_text):
    return [
        *REFERENCE_TOKENIZER.encode(doc_text or "", add_special_tokens=False).ids,
        2,
    ]


def get_sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within ``capacity``."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == lengths[piece.sequence_id]
            < piece.offset + piece.length
            <= capacity
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


def assert_valid_packing(pieces, texts_by_id):
    """Assert that the pieces cover ``texts_by_id`` exactly, have correct checksums and use the fewest sequences."""
    ids_by_doc = {
        doc_id: reference_token_ids(doc_text)
        for doc_id, doc_text in texts_by_id.items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(get_sequence_lengths(pieces, 4096)) == -(-packed_counts.total() // 4096)


@pytest.mark.parametrize("top_up", [True, False])
def test_packs_edge_case_rows_over_multiple_merge_passes(spark, top_up):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5000),
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    docs_df = make_documents_df(spark, rows, ["ids", "lane", "offset"]).repartition(5)
    packed_df = pack_documents(
        docs_df,
        TOKENIZER_PATH,
        2,
        capacity=100,
        open_windows=8,
        top_up=top_up,
        fan_in=2,
    )
    pieces = packed_df.collect()

    packed_tokens = [
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    ]
    assert Counter(packed_tokens) == Counter(
        (doc_id, pos, token_id)
        for doc_id, doc_text in rows
        for pos, token_id in enumerate(reference_token_ids(doc_text))
    )
    lengths = get_sequence_lengths(pieces, 100)
    if top_up:
        assert sum(length < 100 for length in lengths.values()) <= 1
    else:
        assert all(
            p.length == p.doc_tokens for p in pieces if p.doc_tokens <= 100
        ) and len(packed_tokens) > 95 * len(lengths)
    for row in build_sequences(packed_df, pad_id=9, capacity=100).collect():
        sequence_pieces = sorted(
            (p.offset, p.ids) for p in pieces if p.sequence_id == row.sequence_id
        )
        unpadded_ids = b"".join(ids for _, ids in sequence_pieces)
        assert row.ids == unpadded_ids + pack_ids(
            [9] * (100 - row.n_tokens if row.n_tokens.bit_count() > 1 else 0)
        )


def test_empty_input(spark):
    assert pack_documents(make_documents_df(spark, []), TOKENIZER_PATH, 2).isEmpty()


def test_packer_selects_best_fit_and_emits_fullest_window():
    packer = BestFitPacker(capacity=10, max_open=2, top_up=False)
    emitted = list(
        packer.place_all(
            Piece(size, 0, pack_ids([0] * size), size) for size in (5, 7, 2, 6)
        )
    )
    assert [
        [piece.length for piece in window.pieces] for window in (*emitted, *packer.open)
    ] == [[7, 2], [6], [5]]


@for_all(lists(integers(1, 25)), integers(1, 4), booleans())
def test_packer_limits_open_windows_and_preserves_token_count(sizes, max_open, top_up):
    packer, emitted = BestFitPacker(10, max_open, top_up), []
    for size in sizes:
        emitted += packer.place_all([Piece(0, 0, pack_ids([0] * size), size)])
        assert len(packer.open) <= max_open
    assert sum(
        10 - window.room for window in (*emitted, *packer.open) if window.room >= 0
    ) == sum(sizes)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizers(request):
    reference_tokenizer = Tokenizer.from_file(queries.vocabulary_path(request.param))
    return reference_tokenizer, BatchTokenizer(reference_tokenizer.to_str())


@settings(deadline=None, max_examples=300)
@for_all(text(sampled_from("  \n\tst'.,!AΣ́\xa0\x1c") | characters(codec="utf-8")))
def test_per_word_encoding_matches_full_text_encoding(tokenizers, doc_text):
    reference_tokenizer, batch_tokenizer = tokenizers
    assert (
        batch_tokenizer.encode(pa.array([doc_text])).values.tolist()
        == reference_tokenizer.encode(doc_text, add_special_tokens=False).ids
    )
