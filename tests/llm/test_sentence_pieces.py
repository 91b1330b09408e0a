"""Encoding and decoding match the sentencepiece library."""

import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis.strategies import characters, integers, lists, sampled_from, text

from statefold.llm import queries, sentence_pieces
from statefold.llm.words import RaggedArray, WordCache, Words, pack_ids
from tests.llm.corpus import make_documents_df, generate_text, sha256

MODEL_PATH = queries.vocabulary_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
UNREACHABLE_THRESHOLD = 10**9


@pytest.fixture(scope="module")
def codec():
    return sentence_pieces.get_codec(sentence_pieces.read_model(MODEL_PATH))


@settings(deadline=None, max_examples=300)
@for_all(
    lists(
        text(sampled_from("   ethn-=.\n▁\xe9") | characters(codec="utf-8")), min_size=1
    )
)
def test_encode_matches_sentencepiece(codec, texts):
    assert [
        ids.tolist() for ids in codec.encode(pa.array(texts), UNREACHABLE_THRESHOLD)
    ] == REFERENCE_TOKENIZER.encode(texts)


@settings(deadline=None, max_examples=300)
@for_all(
    lists(
        integers(0, 300) | sampled_from([0, 1, 2, 3 + 0xC3, 3 + 0xA9, 28705]),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(codec, ids):
    assert codec.decode(
        RaggedArray.from_arrow(pa.array([[], ids])), UNREACHABLE_THRESHOLD
    ) == ["", REFERENCE_TOKENIZER.decode(ids)]


def test_null_ids_and_empty_input(spark):
    ids_df = spark.sql("SELECT explode(array(NULL, array(NULL, 272))) AS ids")
    assert [
        row.decoded for row in sentence_pieces.decode(ids_df, MODEL_PATH).collect()
    ] == ["", "the"]
    assert (
        sentence_pieces.round_trip(make_documents_df(spark, []), MODEL_PATH).collect()
        == []
    )


def test_encode_raises_on_library_mismatch(monkeypatch):
    codec = sentence_pieces.PieceCodec(sentence_pieces.read_model(MODEL_PATH))
    monkeypatch.setattr(codec, "merge", list)
    with pytest.raises(sentence_pieces.LibraryMismatchError):
        codec.encode(pa.array(["", "the"]), UNREACHABLE_THRESHOLD)


def test_small_cache_does_not_affect_results():
    rng = random.Random(2)
    cache = WordCache(
        lambda words: [pack_ids(list(word.encode())) for word in words], 2000
    )
    for doc_text in (generate_text(rng, 40) for _ in range(30)):
        tokens = cache.tokens(Words.between_white_space(pa.array([doc_text])))
        assert bytes(tokens.values.tolist()).decode() == doc_text.replace(" ", "")
