import re

from kpiloom.llm import licenses

TEXTS = [
    None,
    "",
    "Released under the MIT License. Also: Apache-License, Version 2.0 and UNDER THE\nMIT-LICENSE",
    "under the mit licenses; xunder the mit license; under theémit license",
    "CC BY-NC 4.0, cc by nc cc by nc",
    "Gehen wir mit der License under the version 2",
    "This work is licensed under the GNU General Public License, version 3.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "a1 é漢 _x_ " * 3000 + "under the mit license",
]


def plain_scan(text):
    """Words and phrase places by comparing at every word."""
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [
        (i, label)
        for label, phrase in licenses.PHRASES
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def test_phrases_match_a_plain_scan(documents):
    rows = licenses.scan(documents(TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain_scan(TEXTS[row.doc_id])
        assert 0 <= row.score <= 1 and {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}


def test_notices(documents):
    rows = {row.doc_id: row for row in licenses.scan(documents(TEXTS)).collect()}
    assert rows[2].labels == "apache-2,mit"
    assert (rows[5].labels, rows[5].score) == ("", 0)
    assert (rows[6].labels, rows[6].score) == ("gpl-3", 1)
    assert rows[7].labels == "mit" and 0.3 < rows[7].score < 0.7


def test_odd_documents(odd_documents):
    for row in licenses.scan(odd_documents).collect():
        assert row.n_words == plain_scan(odd_documents.where(f"doc_id = {row.doc_id}").first().text)[0]
    assert licenses.scan(odd_documents.limit(0)).collect() == []


def test_templates_fit_into_bits():
    assert all(len(row["words"]) <= 60 for row in licenses.templates())
