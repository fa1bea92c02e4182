import hashlib
import random
import re

from kpiloom.llm import fingerprints
from kpiloom.llm.stored import stored


def edited(texts, i):
    text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
    return text[: len(text) - len(text) // 4] + following[: len(text) // 4]


def check(rows, texts):
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    seen = {}
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited(texts, row.doc_id).encode()).hexdigest()
        assert seen.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    return {row.doc_id: row for row in rows}


def test_edits_stay_nearer_than_other_texts(documents):
    random.seed(6)
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(random.choices(words, k=random.randint(20, 900))) for _ in range(60)]
    texts += [texts[-1], texts[-1]]
    rows = check(fingerprints.compare_edits(documents(texts)).collect(), texts)
    apart = [rows[i].near_edited > rows[i].near_next for i in range(58)]
    assert sum(apart) >= 55
    assert rows[59].near_next == rows[60].near_next == 1


def test_odd_documents(odd_documents):
    texts = [row.text for row in odd_documents.orderBy("doc_id").collect()]
    check(fingerprints.compare_edits(odd_documents).collect(), texts)


def test_one_document_and_none(documents):
    check(fingerprints.compare_edits(documents(["one two three four"])).collect(), ["one two three four"])
    assert fingerprints.compare_edits(documents(["a"]).limit(0)).collect() == []


def test_lexicon_is_a_frequency_band(documents):
    texts = [f"all half{i % 2} tenth{i % 10} only{i}" for i in range(100)]
    band = fingerprints.lexicon(documents(texts), 0.05, 0.2)
    assert band == [f"tenth{i}" for i in range(10)]


def test_texts_are_exchanged_once(spark, documents):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = fingerprints.compare_edits(stored(documents(["one two", "three four", "five"]), "documents"))
        rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text#\d+\]", plan)) == 1
