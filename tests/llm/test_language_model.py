import math
import random
from collections import Counter

import numpy as np
import pytest

from kpiloom.llm import language_model


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def check(rows, learnt, texts):
    """Counts and base scores against plain counting."""
    counts = Counter(token for text in learnt for token in tokens(text))
    total = sum(counts.values()) + len(counts) + 1
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens(texts[row.doc_id])
        assert row.n_tokens == len(own)
        assert row.n_known == sum(counts[token] > 0 for token in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[token] + 1) / total) for token in own))
        assert math.isfinite(row.score) and row.score <= 0


def test_base_scores_with_frequent_and_rare_words(documents, monkeypatch):
    random.seed(2)
    monkeypatch.setattr(language_model, "FREQUENT", 0.01)
    texts = [" ".join(f"w{int(random.expovariate(0.02))}" for _ in range(i % 50)) for i in range(200)]
    model = language_model.train(documents(texts[:120]))
    assert 0 < len(model.frequent) <= 100
    check(language_model.score(documents(texts), model).collect(), texts[:120], texts)


def test_odd_documents(odd_documents):
    texts = [row.text for row in odd_documents.orderBy("doc_id").collect()]
    model = language_model.train(odd_documents)
    check(language_model.score(odd_documents, model).collect(), texts, texts)


def test_nothing_learnt_and_nothing_to_score(odd_documents):
    texts = [row.text for row in odd_documents.orderBy("doc_id").collect()]
    model = language_model.train(odd_documents.limit(0))
    check(language_model.score(odd_documents, model).collect(), [], texts)
    assert language_model.score(odd_documents.limit(0), model).collect() == []


def test_word_order_counts(documents):
    random.seed(4)
    follows = {i: random.sample(range(60), 3) for i in range(60)}

    def made_up_text():
        words = [random.randrange(60)]
        while len(words) < 80:
            words.append(random.choice(follows[words[-1]]))
        return words

    model = language_model.train(documents([" ".join(map(str, made_up_text())) for _ in range(300)]))
    ordered = made_up_text()
    shuffled = random.sample(ordered, len(ordered))
    texts = [" ".join(map(str, words)) for words in (ordered, shuffled)]
    scores = {row.doc_id: row for row in language_model.score(documents(texts), model).collect()}
    assert scores[0].score > scores[0].base_score + 10
    assert scores[0].score > scores[1].score + 10


def test_filter_gives_back_levels(spark):
    keys = np.arange(1, 4001) * 7919
    rows = [(int(key), int(count)) for key, count in zip(keys, np.tile([1, 2, 5, 100], 1000))]
    bloom = language_model._fill(spark.createDataFrame(rows, "key long, count long"), 8, 4096)
    found = bloom.counts(keys.astype(np.uint64))
    wrong = [not 0.5 <= found[i] / count <= 2 for i, (_, count) in enumerate(rows)]
    assert np.mean(wrong) < 0.05
    assert (bloom.counts((keys + 1).astype(np.uint64)) > 0).mean() < 0.05


def test_a_small_filter_keeps_the_most_frequent(spark):
    rows = [(2 * i, 1000 if i < 50 else 2) for i in range(5000)]
    bloom = language_model._fill(spark.createDataFrame(rows, "key long, count long"), 2, 512)
    assert bloom.lowest > 1 and (bloom.counts(np.arange(0, 100, 2).astype(np.uint64)) > 500).all()


def test_bigrams_that_do_not_fit_the_filter_count_too(documents):
    random.seed(5)
    follows = {i: random.sample(range(400), 3) for i in range(400)}

    def made_up_text():
        words = [random.randrange(400)]
        while len(words) < 60:
            words.append(random.choice(follows[words[-1]]))
        return " ".join(map(str, words))

    learnt, texts = ([made_up_text() for _ in range(n)] for n in (150, 20))
    large = language_model.train(documents(learnt))
    small = language_model.train(documents(learnt), segments=1, segment_bytes=64)
    assert small.lacks_bigrams and not large.lacks_bigrams
    whole, joined = (language_model.score(documents(texts), model).collect() for model in (large, small))
    expected = {row.doc_id: row for row in whole}
    for row in joined:
        assert row.n_known == expected[row.doc_id].n_known
        assert row.base_score == pytest.approx(expected[row.doc_id].base_score)
        assert row.score > row.base_score + 10
        assert row.score == pytest.approx(expected[row.doc_id].score, abs=0.1 * row.n_tokens)
