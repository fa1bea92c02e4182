import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from kpiloom.llm import bpe


@pytest.fixture(scope="module")
def encoder(tokenizers_dir):
    return bpe.Encoder(bpe.Vocabulary(bpe.read_ranks(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))))


@pytest.fixture(scope="module")
def expected(encoder):
    library = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={}
    )
    return library.encode_ordinary


def test_random_texts_encode_as_by_merging(encoder, expected):
    random.seed(5)
    parts = [" ", "  ", "\n", "'s", "a", "the", "ing", "é", "漢", "12", "!", "aaaa", "😀", "\x1c", "\x85", "ab"]
    for length in range(400):
        text = "".join(random.choices(parts, k=length % 40))
        letters = "".join(random.choices("abcdehinorst", k=length % 60))
        for made_up in (text, letters):
            assert np.frombuffer(encoder.encode(made_up), "<u4").tolist() == expected(made_up)


def test_forgetting_states_inside_a_long_piece_changes_nothing(encoder, expected, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_TRANSITIONS", 50)
    text = "thererandomnessofletterswithoutspaces" * 40
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(text)


def test_columns_round_trip(spark, odd_documents, tokenizers_dir, expected):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    ids = odd_documents.withColumn("ids", bpe.encode_column(spark, F.col("text"), path))
    for row in ids.withColumn("back", bpe.decode_column(spark, F.col("ids"), path)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == expected(row.text or "")
        assert row.back == (row.text or "")


def test_characters_appear_with_their_last_byte(encoder):
    vocabulary = encoder.vocabulary
    euro = [np.array([vocabulary.ranks[bytes([byte])]]) for byte in "€".encode()]
    assert list(bpe.decode_stream(vocabulary.tokens, iter(euro))) == ["", "", "€", ""]
    assert "".join(bpe.decode_stream(vocabulary.tokens, iter(euro[:2]))) == "�"


def test_empty_table(spark, odd_documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    assert odd_documents.limit(0).select(bpe.encode_column(spark, F.col("text"), path)).collect() == []
