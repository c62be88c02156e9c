"""Tests that the SentencePiece model matches tiktoken encoding and round-trips bytes exactly."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from sirenlake.llm import subwords
from sirenlake.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, serialise_model
from sirenlake.llm.subwords import SPLIT_PATTERN, read_ranks, tokenizer_file_path
from sirenlake.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

RANKS = tokenizer_file_path("byte_bpe_50k.tiktoken")


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(subwords, "_MEMO_BYTES", 3000)
    ranks = read_ranks(tokenizer_file_path(name))
    rng = Random(1)
    codec = ByteBpe(serialise_model(ranks))
    reference = make_tiktoken_encoding(ranks)
    pieces = [token.decode(errors="ignore") for token in ranks]
    for _ in range(5):
        texts = ["".join(rng.choices(pieces, k=60)) for _ in range(30)]
        texts += [
            "".join(rng.choices("ab=0 ", k=200)),
            *(char * 77 for char in "a=0 \n"),
        ]
        ids, offsets = codec.encode(Texts.of(pa.array(texts)))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [reference.encode_ordinary(text) for text in texts]
        assert codec.decode(pa.array(actual)).to_pylist() == [
            text.encode() for text in texts
        ]


def test_unicode_character_classes_match_tiktoken():
    # These merges apply only when a character is in the same pre-token as the previous one.
    merges = [
        prefix + bytes([byte]) for prefix in (b"a", b"1", b"!") for byte in range(256)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    text = "".join(f" a{char} 1{char} !{char}" for char in characters)
    ids, _ = ByteBpe(serialise_model(ranks)).encode(Texts.of(pa.array([text])))
    assert np.array_equal(ids, make_tiktoken_encoding(ranks).encode_ordinary(text))


def test_edge_case_and_duplicate_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *[random_text(Random(1), 50)] * 3]
    documents = with_conflicting_columns(
        make_documents(spark, texts, ids=[None] * len(texts))
    )
    decoded_df = decode_ids(
        encode_texts(documents.withColumnRenamed("ids", "token_ids"), RANKS), RANKS
    )
    rows = decoded_df.collect()
    reference = make_tiktoken_encoding(read_ranks(RANKS))
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert (row.decoded, row["a.b"]) == ((row.text or "").encode(), "x")
    assert decoded_df.where("text = 'absent'").collect() == []
    assert encode_texts(make_documents(spark, []), RANKS).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [], [64], [64, None], [-1], [64, 50_256], [65]]
    df = spark.createDataFrame(
        pa.table({"token_ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    decoded = [row.decoded for row in decode_ids(df.coalesce(1), RANKS).collect()]
    assert decoded == [b"", b"", b"a", None, None, None, b"b"]


def test_rejects_vocabulary_with_missing_bytes_or_rank_gaps():
    with pytest.raises(ValueError, match="single byte"):
        serialise_model({b"a": 0})
    with pytest.raises(ValueError, match="gaps"):
        serialise_model({bytes([byte]): byte + 1 for byte in range(256)})
