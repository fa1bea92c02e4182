import hashlib
import re
from collections import defaultdict

from kpiloom.llm import exact_dedup


def expected(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {
        (i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


def test_groups_match_a_plain_grouping(documents):
    texts = ["a b", "a  b", "a\t\nb", "a b ", None, "", " ", "\n", "ab", "a b", *["copy of a line\n"] * 500]
    assert {tuple(row) for row in exact_dedup.duplicates(documents(texts)).collect()} == expected(texts)


def test_odd_documents(odd_documents):
    texts = [row.text for row in odd_documents.orderBy("doc_id").collect()]
    assert {tuple(row) for row in exact_dedup.duplicates(odd_documents).collect()} == expected(texts)


def test_small_buckets_give_the_same_groups(documents, tmp_path):
    texts = [f"text {i % 70}" for i in range(200)]
    docs = documents(texts)
    exact_dedup.build_index(docs, str(tmp_path / "index"), bucket_keys=8)
    assert len(list((tmp_path / "index").glob("bucket=*"))) >= 9
    assert {tuple(row) for row in exact_dedup.look_up(docs, str(tmp_path / "index")).collect()} == expected(texts)


def test_texts_with_one_key_are_chained(documents, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    texts = ["one", "two", "one", "three"]
    assert {tuple(row) for row in exact_dedup.duplicates(documents(texts)).collect()} == expected(texts)


def test_directory_splits_only_overfull_buckets():
    assert exact_dedup.directory({0: 1}, 4, 2) == [0, 0, 0, 0]
    assert exact_dedup.directory({0: 3, 1: 3, 2: 1, 3: 1}, 4, 2) == [0, 1, 2, 2]
    assert exact_dedup.directory({3: 50}, 4, 2) == [0, 0, 2, 3]


def test_empty_table(odd_documents):
    assert exact_dedup.duplicates(odd_documents.limit(0)).collect() == []
