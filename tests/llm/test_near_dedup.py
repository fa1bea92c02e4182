import random

import numpy as np
import pytest
from pyspark.sql.types import LongType, StructField, StructType

from kpiloom.llm import near_dedup
from kpiloom.llm.components import components
from kpiloom.llm.words import shingles


def brute_force(texts, threshold=near_dedup.SIMILARITY):
    """Smallest id of each text's component over all pairs of at least the threshold."""
    multisets, root = [shingles(text) for text in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.similarity(multisets[i], multisets[j]) >= threshold:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, find(i)) for i in range(len(texts))}


def result(docs):
    rows = near_dedup.classes(docs).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {(row.doc_id, row.class_id) for row in rows}


def made_up_texts(seed):
    """Texts with copies edited lightly or heavily, and copies of copies."""
    random.seed(seed)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(random.choices(words, k=random.randint(5, 150))) for _ in range(25)]
    for _ in range(60):
        copy = random.choice(texts).split()
        for _ in range(random.randint(0, 4)):
            copy[random.randrange(len(copy))] = random.choice(words)
        texts.append(" ".join(copy))
    return texts


def test_classes_match_all_pairs(documents):
    texts = made_up_texts(3)
    assert result(documents(texts)) == brute_force(texts)


def template_texts():
    """Made-up texts from one template, too different to be copies, and a close copy of two of them."""
    generator = random.Random(50)
    words = lambda n: [f"w{generator.randrange(10**6)}" for _ in range(n)]
    common = [words(16) for _ in range(5)]
    choices = [[words(10), words(10)] for _ in range(4)]
    texts = [sum((common[k] + choices[k][i >> k & 1] for k in range(4)), []) + common[4] for i in range(16)]
    texts += [[*text[:2], "changed", *text[3:]] for text in texts[14:]]
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("few_pairs", [near_dedup.FEW_PAIRS, 0])
def test_close_pairs_within_a_template_are_found(documents, monkeypatch, few_pairs):
    monkeypatch.setattr(near_dedup, "FEW_PAIRS", few_pairs)
    texts = template_texts()
    assert brute_force(texts) == {*((i, i) for i in range(16)), (16, 14), (17, 15)}
    assert result(documents(texts)) == brute_force(texts)


def test_many_edits_of_one_text_do_not_cost_all_pairs(documents, monkeypatch):
    generator = random.Random(7)
    origin = [f"w{i}" for i in range(150)]  # made up, as are its edits
    texts = [" ".join(origin)]
    for i in range(200):
        copy = list(origin)
        for at in generator.sample(range(150), 2 + i % 7):
            copy[at] = generator.choice(["", f"x{generator.randrange(10**6)}"])
        texts.append(" ".join(copy))
    links, compared = near_dedup._links, []
    monkeypatch.setattr(near_dedup, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    assert result(documents(texts)) == brute_force(texts)
    assert sum(compared) < 10 * len(texts)


def test_texts_that_lack_the_same_words_are_not_all_paired(documents, monkeypatch):
    generator = random.Random(8)
    origin = [f"w{i}" for i in range(150)]  # made up, as are its edits
    texts = [" ".join(origin)]
    for i in range(300):
        copy = list(origin)
        for at in generator.sample(range(150), 3 + i % 3):
            copy[at] = f"x{generator.randrange(10**6)}"
        texts.append(" ".join(copy))
    look_up, pairs = near_dedup._differing_alike, []
    monkeypatch.setattr(near_dedup, "_differing_alike", lambda *args: pairs.append(look_up(*args)) or pairs[-1])
    assert result(documents(texts)) == brute_force(texts)
    assert pairs[0].count() < len(texts)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_near_texts_meet_in_their_differences_from_any_pivot(spark, monkeypatch, threshold):
    monkeypatch.setattr(near_dedup, "SAMPLE", 20)
    keys = [StructField(name, LongType()) for name in ("pivot", "node", "root")]
    schema = StructType(keys + near_dedup.DIFFERENCES.fields)
    generator = np.random.default_rng(9)
    for _ in range(6):
        pivot, others = np.arange(40, dtype=np.uint64), np.arange(100, 112, dtype=np.uint64)
        keep, add = generator.uniform(0.5, 1, (40, 1)), generator.uniform(0, 0.6, (40, 1))
        sets = [
            np.concatenate([pivot[np.sort(generator.random(40)) < k], others[generator.random(12) < a]])
            for k, a in zip(keep, add)
        ]
        rows = [near_dedup.differences(x, pivot, threshold) for x in sets]
        rows = [
            row | {"pivot": -1, "node": i, "root": i, "own": row["own"].tolist(), "lost": row["lost"].tolist()}
            for i, row in enumerate(rows)
        ]
        table = spark.createDataFrame(rows, schema)
        found = {tuple(row) for row in near_dedup._differing_alike(table).collect()}
        near = {(i, j) for i in range(40) for j in range(i) if near_dedup.similarity(sets[i], sets[j]) >= threshold}
        assert {(i, j) for i, j in near if not (rows[i]["alike"] and rows[j]["alike"])} <= found


def test_odd_documents(odd_documents):
    texts = [row.text for row in odd_documents.orderBy("doc_id").collect()]
    assert result(odd_documents) == brute_force(texts)


def test_no_pairs_and_empty_table(documents):
    assert result(documents(["one two three", "four five six"])) == {(0, 0), (1, 1)}
    assert result(documents(["a"]).limit(0)) == set()


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(200):
        values = rng.integers(0, 2**63, 60, dtype=np.uint64)
        one = np.repeat(values[:50], rng.integers(1, 9, 50))
        other = np.repeat(values[8:], rng.integers(1, 7, 52))
        agree = (near_dedup.signature(one) == near_dedup.signature(other)).mean()
        errors.append(agree - near_dedup.similarity(one, other))
    assert abs(np.mean(errors)) < 0.012


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {tuple(row) for row in components(links).collect()}
    assert found == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
