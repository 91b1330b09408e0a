"""Test that the streaming BPE encoder and decoder match the tokenizers library regardless of chunk boundaries."""

import json
import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies
from tokenizers import Tokenizer

from statefold.llm import byte_pairs, queries
from statefold.llm.byte_pairs import (
    BytePairCodec,
    Decoder,
    Encoder,
    get_codec,
    read_tokenizer,
)
from statefold.llm.merge_list import MergeList, sufficient_lookahead
from statefold.llm.words import RaggedArray
from tests.llm.corpus import make_documents_df, sha256

FRAGMENTS = [
    *"' 'asStdml1!.\n\t\xa0\x1c\x85　\xe9²日\U0001f600",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|end",
]
FRAGMENT_STRATEGY = strategies.sampled_from(FRAGMENTS) | strategies.characters(
    codec="utf-8"
)
TEXT_STRATEGY = strategies.lists(FRAGMENT_STRATEGY, max_size=60).map("".join)


@pytest.fixture(scope="module")
def path():
    return queries.vocabulary_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return get_codec(read_tokenizer(path))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_merge_list(merges):
    tokens = dict.fromkeys(
        [
            *(bytes([byte]) for byte in range(256)),
            *(left + right for left, right in merges),
        ]
    )
    return MergeList(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    ), list(tokens)


@settings(deadline=None, max_examples=300)
@for_all(
    texts=strategies.lists(TEXT_STRATEGY, max_size=4),
    chunk_size=strategies.sampled_from([1, 2, 5, 37, 1000]),
)
def test_matches_reference_and_round_trips_for_any_chunk_size(
    library, codec, texts, chunk_size
):
    encoded = codec.encode(pa.array(texts, pa.string()), chunk_size)
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(library, text) for text in texts
    ]
    assert codec.decode(encoded, chunk_size) == texts


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "=-", "0123456789", " ", "\n ", "日本語", "ÃÂ"]
)
def test_encodes_long_word_with_bounded_buffer(library, codec, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=60_000))
    encoder = Encoder(codec)
    data = text.encode()
    ids = []
    for offset in range(0, len(data), 1001):
        ids += encoder.feed(data[offset : offset + 1001])[0].tolist()
        assert (
            encoder.n_held < codec.merges.window + 2 * codec.splitter.context < 10_000
        )
    assert (
        ids + encoder.finish().tolist() == reference_token_ids(library, text)
        and encoder.n_held == 0
    )


def test_lookahead_accounts_for_chained_merges():
    letters = [bytes([letter]) for letter in b"abcdefg"]
    merges, _ = make_merge_list(list(zip(letters, letters[1:]))[::-1])
    assert (
        merges.lookahead == 6
        and merges.merge(b"abcdef")[0] != merges.merge(b"abcdefg")[0]
    )
    assert sufficient_lookahead(list(zip(letters, letters[1:]))) == 1


@pytest.mark.parametrize("seed", range(25))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b"]
    pairs = []
    while len(pairs) < 5:
        left, right = rng.choices(vocab, k=2)
        if left + right not in vocab:
            pairs.append((left, right))
            vocab.append(left + right)
    merges, tokens = make_merge_list(pairs)
    words = [
        bytes(word) for length in range(13) for word in product(b"ab", repeat=length)
    ]
    end_offsets = {
        word: list(accumulate(len(tokens[token_id]) for token_id in merges.merge(word)))
        for word in words
    }
    for word in words:
        for prefix_length in range(merges.lookahead, len(word)):
            stable_offsets = [
                end
                for end in end_offsets[word[:prefix_length]]
                if end <= prefix_length - merges.lookahead
            ]
            assert end_offsets[word][: len(stable_offsets)] == stable_offsets


@settings(deadline=None, max_examples=500)
@for_all(
    ids=strategies.lists(
        strategies.integers(94, 255) | strategies.integers(0, 50_300), max_size=12
    )
)
def test_incremental_decoding_matches_reference(library, codec, ids):
    decoded = codec.decode(
        RaggedArray(np.array(ids, np.int32), np.array([0, len(ids)])), portion=1
    )
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


def test_decoder_buffers_multibyte_character_until_complete(library, codec):
    decoder = Decoder(codec)
    ids = reference_token_ids(library, "\U0001f9ea")
    assert [decoder.feed(np.array([token_id])) for token_id in ids] == [
        *[""] * (len(ids) - 1),
        "\U0001f9ea",
    ] and len(ids) > 1
    assert (decoder.feed(np.array(ids[:-1])), decoder.finish(), decoder.finish()) == (
        "",
        "�",
        "",
    )


def test_rejects_unsupported_tokenizers(path):
    with pytest.raises(ValueError, match="plain BPE"):
        read_tokenizer(queries.vocabulary_path(queries.WORD_TOKENIZER))
    with pytest.raises(ValueError, match="before it is made"):
        sufficient_lookahead([(b"ab", b"a"), (b"a", b"b")])
    tokenizer_config = json.loads(read_tokenizer(path))
    tokenizer_config["added_tokens"][0]["content"] = "##"
    with pytest.raises(ValueError, match="overlap"):
        BytePairCodec(tokenizer_config)


def test_decode_skips_null_and_unknown_ids(spark, path):
    ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(64L, NULL, -1, 50257, 9000000000, 65)) AS lists(ids)"
    )
    assert [row.decoded for row in byte_pairs.decode(ids_df, path).collect()] == [
        "",
        "",
        "ab",
    ]


def test_round_trip_handles_empty_input(spark, path):
    assert byte_pairs.round_trip(make_documents_df(spark, []), path).collect() == []
