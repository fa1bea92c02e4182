import random

import pytest

from kpiloom.llm import toxicity

INSULTS = ["lowlife", "lowlifes", "nitwit", "buffoon"]  # stand for toxic words


def made_up_texts(count, seed, toxic_share=0.2):
    random.seed(seed)
    words = [f"{a}{b}" for a in ("re", "ta", "mo", "shi") for b in ("ner", "lat", "sun", "dor", "kim", "pel")]
    texts, labels = [], []
    for _ in range(count):
        text = random.choices(words, k=random.randint(5, 60))
        labels.append(int(random.random() < toxic_share))
        if labels[-1]:
            text += random.choices(INSULTS, k=3)
        random.shuffle(text)
        texts.append(" ".join(text))
    return texts, labels


@pytest.fixture(scope="module")
def trained(spark):
    texts, labels = made_up_texts(400, 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Half of the toxic texts are confirmed, the others are among the unlabelled.
    confirmed = [(i,) for i, toxic in enumerate(labels) if toxic and i % 2]
    return toxicity.train(docs, spark.createDataFrame(confirmed, "doc_id long"), 0.2)


def test_new_texts_are_told_apart(documents, trained):
    texts, labels = made_up_texts(200, 2)
    docs = documents(texts)
    scores = dict(docs.select("doc_id", toxicity.score(docs, trained)).collect())
    right = sum((scores[i] >= 0.3) == bool(toxic) for i, toxic in enumerate(labels))
    assert right >= 195


def test_odd_documents(odd_documents, trained):
    scores = [row[0] for row in odd_documents.select(toxicity.score(odd_documents, trained)).collect()]
    assert len(scores) == odd_documents.count() and all(0 <= score < 0.3 for score in scores)
    assert scores[0] == scores[1] == scores[2]


def test_without_examples_all_scores_are_zero(odd_documents):
    for docs in (odd_documents, odd_documents.limit(0)):
        model = toxicity.train(docs, odd_documents.select("doc_id").limit(0), 0.0)
        assert all(row[0] < 1e-9 for row in odd_documents.select(toxicity.score(odd_documents, model)).collect())
