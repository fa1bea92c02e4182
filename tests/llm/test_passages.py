import random
import time
from difflib import SequenceMatcher

import numpy as np
import pytest

from kpiloom.llm import passages


def made_up_text(length, generator):
    return [f"w{generator.randrange(5000)}" for _ in range(length)]


def test_planted_passages_are_found_in_place(documents):
    generator = random.Random(8)
    passage = made_up_text(60, generator)
    texts, places = [], {}
    for i in range(40):
        text = made_up_text(generator.randint(100, 300), generator)
        if i % 2:
            copy = list(passage)
            if i % 4 == 1 and i > 1:  # edited: a word changed, one left out
                copy[25] = "changed"
                del copy[40]
            places[i] = generator.randint(0, len(text))
            text[places[i] : places[i]] = copy
        texts.append(", ".join(text).title())
    rows = passages.repeated(documents(texts)).collect()
    assert {row.doc_id for row in rows} | {row.other_id for row in rows} == set(places)
    for row in rows:
        assert abs(row.start - places[row.doc_id]) <= 2 and abs(row.other_start - places[row.other_id]) <= 2
        assert 57 <= row.end - row.start <= 63


def test_copies_and_a_shared_line(documents):
    generator = random.Random(9)
    line = made_up_text(20, generator)  # too short to count
    texts = [" ".join(made_up_text(80, generator) + line) for _ in range(20)]
    texts += [texts[3]] * 5
    rows = passages.repeated(documents(texts)).collect()
    assert {(row.doc_id, row.other_id, row.start, row.end, row.similarity) for row in rows} == {
        (i, 3, 0, 100, 1.0) for i in range(20, 25)
    }


def test_odd_documents(odd_documents):
    assert passages.repeated(odd_documents).collect() == []
    assert passages.repeated(odd_documents.limit(0)).collect() == []


def test_chains_go_forward_in_both_texts():
    forward = [(i * 5, 100 + i * 5) for i in range(10)]
    assert passages.chains(forward + [(12, 400), (13, 3)]) == [(0, 45, 100, 145)]
    apart = [(1000 + i * 5, i * 5) for i in range(10)]
    assert sorted(passages.chains(forward + apart)) == [(0, 45, 100, 145), (1000, 1045, 0, 45)]


def found_in(one, other):
    """Passages of two texts, without tables."""
    (x, x_at), (y, y_at) = passages.seeds(" ".join(one)), passages.seeds(" ".join(other))
    first = {seed: int(at) for seed, at in reversed([*zip(y.tolist(), y_at)])}
    matches = [(int(at), first[seed]) for seed, at in zip(x.tolist(), x_at) if seed in first]
    hashes = [passages.word_hashes().of([word.encode() for word in text]) for text in (one, other)]
    rows = set()
    for chain in passages.chains(matches):
        span = dict(zip(passages.SPAN.names, chain))
        rows |= {*passages.align(*hashes, span, passages.MIN_WORDS, passages.SIMILARITY)}
    return sorted(rows)


def test_passages_with_other_words_between_stay_apart():
    generator = random.Random(10)
    for gap in (40, 60, 100, 150, 250):
        shared = [made_up_text(60, generator) for _ in range(2)]
        one, other = (
            made_up_text(30, generator) + shared[0] + made_up_text(gap, generator) + shared[1] for _ in range(2)
        )
        found = found_in(one, other)
        assert [row[:2] for row in found] == [(30, 90), (90 + gap, 150 + gap)]


def test_short_passages_with_edits_anywhere_are_found():
    generator = random.Random(11)
    found = {0: 0, 2: 0}
    for edits in found:
        for _ in range(200):
            passage = made_up_text(54, generator)
            copy = list(passage)
            for place in generator.sample(range(3, 51), edits):
                copy[place] = "changed"
            one, other = (made_up_text(80, generator) + x + made_up_text(80, generator) for x in (passage, copy))
            found[edits] += len(found_in(one, other)) == 1
    assert found[0] == 200 and found[2] >= 190


def test_documents_meet_where_earlier_ones_have_parts_of_their_passage(documents):
    generator = random.Random(12)
    passage = made_up_text(60, generator)
    parts = [passage[:30], passage[30:], passage, passage]
    texts = [" ".join(made_up_text(80, generator) + part + made_up_text(80, generator)) for part in parts]
    rows = passages.repeated(documents(texts)).collect()
    assert [(row.doc_id, row.other_id, row.start, row.end) for row in rows] == [(3, 2, 80, 140)]


@pytest.mark.parametrize("max_matches", [passages.MAX_MATCHES, 1, 0])
def test_equal_runs_are_those_of_a_plain_search(monkeypatch, max_matches):
    monkeypatch.setattr(passages, "MAX_MATCHES", max_matches)
    generator = random.Random(13)
    for words in (1, 2, 3, 10, 100, 1000) * 20:
        one = [generator.randrange(words) for _ in range(generator.randrange(150))]
        other = list(one)
        for _ in range(generator.randrange(10)):
            place = generator.randrange(len(other) + 1)
            other[place : place + generator.randrange(5)] = [generator.randrange(words)] * generator.randrange(5)
        plain = SequenceMatcher(None, one, other, autojunk=False).get_matching_blocks()
        found = passages.equal_runs(np.array(one, np.uint64), np.array(other, np.uint64))
        assert sorted(found) == [tuple(run) for run in plain if run.size >= passages.MIN_RUN]


def test_long_texts_with_many_edits_are_aligned_in_short_time(documents):
    generator = random.Random(14)
    one = [f"w{generator.randrange(100)}" for _ in range(20_000)]
    other = ["changed" if i % 37 == 36 else word for i, word in enumerate(one)]
    began = time.monotonic()
    (row,) = passages.repeated(documents([" ".join(one), " ".join(other)])).collect()
    assert (row.start, row.end, row.other_start) == (0, 20_000, 0) and row.similarity > 0.97
    assert time.monotonic() - began < 30


def test_chains_of_one_passage_give_one_row():
    generator = random.Random(15)
    one = np.array([generator.randrange(5000) for _ in range(600)], np.uint64)
    other = one.copy()
    other[[150, 300, 450]] = 9999
    spans = [dict(zip(passages.SPAN.names, (i, i + 90, i, i + 90))) for i in (10, 160, 310, 460)]
    assert [row[:4] for row in passages.align_all(one, other, spans, 50, 0.8)] == [(0, 600, 0, 600)]
