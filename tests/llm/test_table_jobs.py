"""The jobs over pages, vectors and words, run on tables that the tests write."""

from kpiloom.llm import queries

PAGES = [  # made-up addresses: host, path and the expected rule, verdict and junk pattern
    ("https://A.example.com/en/1?x=1", "a.example.com", "/en/1", "example.com/en/", "block", None),
    ("http://www.example.com/en/1#top", "www.example.com", "/en/1", "www.example.com/en/", "allow", None),
    ("http://adult-x.other.com/", "adult-x.other.com", "/", "com/", "allow", None),
    ("http://x.net/fr/2", "x.net", "/fr/2", "net/fr/", "block", None),
    ("http://x.net/de/fr/", "x.net", "/de/fr/", None, "allow", None),
    ("http://m.casino-win.example.org/a", "m.casino-win.example.org", "/a", None, "block", "casino-*/"),
    ("example.com/en/", "", "", None, "allow", None),
    (None, "", "", None, "allow", None),
]


def test_url_verdicts(spark, tmp_path):
    pages = [(i // 2, url, "<p>") for i, (url, *_) in enumerate(PAGES)]  # ids repeat
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {tuple(row) for row in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert found == {(i // 2, *expected) for i, (_, *expected) in enumerate(PAGES)}


def test_whitened_embeddings(spark, tmp_path):
    vectors = [(None if i < 2 else i, [float(i % 7), float(i % 5), 1.0], 0) for i in range(35)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 35 * 2 and sum(row.vec_id is None for row in rows) == 2 * 2
    assert {(row.component, round(row.explained, 9)) for row in rows} == {(1, round(4 / 6, 9)), (2, round(2 / 6, 9))}


def test_spelling_variants(spark, tmp_path):
    texts = [(i, "Contract contract and more", "en", "s", 26) for i in range(100)] + [(100, "contrakt contrakt", "en", "s", 17)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(texts, columns).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row.word: row for row in queries.spelling_variants(spark, str(tmp_path)).collect()}
    assert (rows["contrakt"].form, rows["contrakt"].root, rows["contrakt"].n) == ("contract", "contract", 2)
    assert rows["contract"].form is None and rows["contract"].n_near == len(rows) - 1
