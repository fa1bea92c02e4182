import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kpiloom.llm import spelling


def plain_words(texts):
    """The vocabulary by the letter of its rules."""
    found = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if doc_id is not None else []:
            run = re.sub("[A-Z]", lambda x: x[0].lower(), run)
            check = zlib.crc32(f"{doc_id}:{run}".encode())
            if check % 31 == 0:
                place = check % len(run)
                run = run[:place] + run[place + 1 :]
            found[run] += 1
    return {word: n for word, n in found.items() if len(word) >= 7 and n >= 2}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(texts):
    words = plain_words(texts)
    forms, result = {}, set()
    beside = {word: [other for other in words if near(word, other)] for word in words}
    for word, others in beside.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 10 * words[word] else None
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        result.add((word, forms[word], root, n, len(beside[word]), words.get(forms[word])))
    return result


def made_up_texts():
    random = np.random.default_rng(3)
    common = ["government", "governmant", "straße", "Élégance", "élégance", "parlament", "bookkeeper", "committee", "aaaaaaaa"]
    texts = []
    for i in range(400):
        words = []
        for word in random.choice(common, 40, p=[0.6, 0.002, 0.048, 0.1, 0.1, 0.05, 0.05, 0.04, 0.01]):
            if random.random() < 0.05:
                place = random.integers(len(word))
                word = word[:place] + random.choice(["", "e", "ü", word[place] * 2]) + word[place + 1 :]
            words.append(word)
        texts.append((i, " ".join(words)))
    long = "x" * 3000
    chain = "settings " * 300 + "settingz " * 25 + "settingzy " * 2
    odd = [chain, None, "", "×÷" * 5, "İstanbulİstanbul", f"{long} {long} {long}y {long}y", "漢字government漢字"]
    return texts + [(400 + i, text) for i, text in enumerate(odd)] + [(None, "nothing nothing"), (7, texts[7][1])]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def table(spark, texts):
    return spark.createDataFrame([(i, text, "w", 1) for i, text in texts], "doc_id long, text string, word string, n int")


def test_variants_match_comparing_all_words(spark, texts):
    rows = spelling.variants(table(spark, texts)).collect()
    assert len(rows) > 100 and any(row.root != row.form for row in rows if row.form)
    assert len(rows) == len({row.word for row in rows})
    assert {tuple(row) for row in rows} == expected(texts)


def test_parts_of_the_filters_find_the_same_pairs(spark, texts):
    words = spelling.vocabulary(table(spark, texts)).cache()
    assert len([*spelling.filter_parts(words, 1000)]) > 3
    pairs = [{tuple(row) for row in spelling.near_words(words, most).collect()} for most in (1000, spelling.FILTER_BLOCKS)]
    assert pairs[0] == pairs[1] and pairs[0]


def test_chains_are_followed_to_the_end(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}" if i < 9 else None) for i in range(10)], "word string, form string")
    assert {tuple(row) for row in spelling.last_forms(forms).collect()} == {(f"w{i}", "w9") for i in range(9)}


def test_no_words(spark):
    assert spelling.variants(table(spark, [(1, "short words"), (2, None)])).collect() == []
    assert spelling.variants(table(spark, [])).collect() == []
