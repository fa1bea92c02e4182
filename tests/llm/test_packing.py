import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kpiloom.llm import packing


@pytest.fixture
def pack(spark, tokenizers_dir):
    def run(docs):
        ranks = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
        return packing.place(packing.pieces(docs, ranks)).collect()

    return run


def check(rows, texts, tokenizers_dir):
    """Every id lies in one piece, and pieces fill their sequences without gap or overlap."""
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    expected = {i: library.encode(text or "", add_special_tokens=False).ids + [1] for i, text in enumerate(texts)}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
        assert row.doc_tokens == len(expected[row.doc_id])
    for i, ids in expected.items():
        packed = b"".join(bytes(row.ids) for row in sorted(by_document[i], key=lambda row: row.start))
        assert np.frombuffer(packed, "<u4").tolist() == ids
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    return sum(map(len, expected.values())), len(by_sequence)


def test_odd_documents(pack, odd_documents, tokenizers_dir):
    texts = [row.text for row in odd_documents.orderBy("doc_id").collect()]
    check(pack(odd_documents), texts, tokenizers_dir)


def test_little_padding(pack, documents, tokenizers_dir):
    texts = ["some words here " * (i * 7 % 900) for i in range(300)]
    tokens, sequences = check(pack(documents(texts)), texts, tokenizers_dir)
    assert sequences * packing.CAPACITY < 1.02 * tokens + packing.CAPACITY


def test_cuts():
    for length in range(1, 5000):
        pieces = packing.cuts(length)
        assert sum(pieces) == length and max(pieces) <= packing.CAPACITY and len(pieces) <= length // 2048 + 4


def test_empty_table(pack, odd_documents):
    assert pack(odd_documents.limit(0)) == []
