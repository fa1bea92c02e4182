import os

import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, documents, tmp_path):
    """Made-up documents: toxic ones, copies, near copies and one secret."""
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words[i : i + 60]) for i in range(0, 300, 60)]
    texts += [texts[0], texts[1].replace("word70", "other"), texts[2] + " token = abcdefgh12345678", None, ""]
    texts += [f"you utter nitwit number{i} {words[i]}" for i in range(20)]
    texts += [f"{words[i]} {words[-i]} item{i} item{i * i}" for i in range(200)]
    docs = documents(texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(10 <= i < 30)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept[name] = [row.doc_id for row in docs.collect() if row.doc_id < 30]
    assert {*kept["toxicity"]} == {*range(10)}
    assert {*kept["exact_duplicates"]} == {0, 1, 2, 3, 4, 6, 7, 8}
    assert {*kept["near_duplicates"]} == {0, 1, 2, 3, 4, 8}
    assert {*kept["secrets"]} == {*kept["near_duplicates"]}


def test_secrets_are_redacted_only(spark, documents):
    texts = ["a token = abcdefgh12345678 b", "nothing here", None]
    rows = {row.doc_id: row for row in corpus_pipeline.redact_secrets(spark, documents(texts), "").collect()}
    assert (rows[0].text, rows[0].n_chars) == ("a [secret] b", 12)
    assert (rows[1].text, rows[2].text) == ("nothing here", None)


def test_whole_run(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in pieces if row.doc_id < 30} == {0, 1, 2, 3, 4, 8}


def test_rows_without_an_id_of_their_own_are_judged_by_text(spark, documents):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, "clean and unique"), (None, text), (7, text), (7, text), (7, "another text"), (None, None), (8, "")]
    docs = documents([text for _, text in rows]).drop("doc_id")
    docs = spark.createDataFrame([(i, *row) for (i, _), row in zip(rows, docs.collect())], documents([]).schema)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "").collect()
        assert sorted(row.text or "" for row in kept) == ["", "another text", "clean and unique", text]
        assert {(row.doc_id, row.text) for row in kept} <= {*rows}
