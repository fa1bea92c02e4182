"""Passages that recur across documents, also when edited, by chaining shared seeds.

Seeds are runs of SEED_WORDS words; of every WINDOW neighbouring ones that with the smallest hash is taken, so equal
passages have equal seeds.  Each occurrence of a seed is matched with the first document that has it, and each run of
a few seeds with the first that has all the run.  So documents that share a passage meet also where others have its parts,
and matches stay as few as the occurrences, however many documents share a passage.  The matches of two documents are
chained in order of both texts: a Fenwick tree gives the best chain that a match can extend, less a cost for
the words skipped, and chains are cut where no seed matches for long.  Each chain is widened as far as the texts match and
aligned word by word.  Its longest stretches that are similar enough are passages, each by itself.

Words are compared without case and punctuation.  Null, empty and short texts have no passages; repeats within a text
don't count.  Rows that share a doc_id count as one text's rows each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from kpiloom.llm.stored import stored
from kpiloom.llm.words import plain_words, windows, word_hashes

MIN_WORDS = 50
SIMILARITY = 0.8  # share of a passage's words that stand in the other text in the same order
SEED_WORDS = 6
WINDOW = 12
RUNS = (1, 2, 4)  # neighbouring seeds that are looked up together
MATCH_SCORE = 10.0
SKIP_COST = 0.1  # for each word skipped in either text
MAX_GAP = 50  # words from one seed of a chain to the next
MIN_RUN = 3  # words in a row that count as equal
MAX_MATCHES = 20  # of word runs, for each word of two texts: above that, equal runs are searched one by one


def seeds(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen word runs and where they start."""
    runs = windows(word_hashes().of(plain_words(text)), SEED_WORDS)
    if len(runs) < WINDOW:
        at = np.arange(len(runs))[runs == runs.min()] if len(runs) else np.zeros(0, np.int64)
    else:
        at = np.lib.stride_tricks.sliding_window_view(runs, WINDOW).argmin(axis=1)
        at = np.unique(at + np.arange(len(at)))
    return runs[at], at


@F.arrow_udf(ArrayType(StructType().add("seed", LongType()).add("at", IntegerType()).add("last", IntegerType())))
def seeds_column(texts: pa.Array) -> pa.Array:
    """Hashes of all runs of seeds, with the places of their first and last seed."""
    found = [seed_runs(*seeds(text.as_py())) for text in texts]
    offsets = np.cumsum([0, *(len(at) for _, at, _ in found)])
    kinds = (np.uint64, np.int64, np.int64)
    values, at, last = (np.concatenate([np.zeros(0, kind), *(row[i] for row in found)]) for i, kind in enumerate(kinds))
    flat = pa.StructArray.from_arrays(
        [pa.array(values.view(np.int64)), pa.array(at.astype(np.int32)), pa.array(last.astype(np.int32))],
        ["seed", "at", "last"],
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def seed_runs(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    runs = [length for length in RUNS if length <= len(at)]
    none = np.zeros(0, np.int64)
    return (
        np.concatenate([none.view(np.uint64), *(windows(values, length) for length in runs)]),
        np.concatenate([none, *(at[: len(at) - length + 1] for length in runs)]),
        np.concatenate([none, *(at[length - 1 :] for length in runs)]),
    )


def chains(matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Chains of matches that run forward in both texts: first and last place in one, then in the other."""
    found = []
    while len(matches) > 1:
        matches = sorted(matches)
        ranks = {b: i + 1 for i, b in enumerate(sorted({b for _, b in matches}))}
        best = [(0.0, -1)] * (len(ranks) + 1)  # Fenwick tree of the best chain end up to a rank
        score, before, waiting = [], [], []
        for i, (a, b) in enumerate(matches):
            while waiting and matches[waiting[0]][0] < a:  # only matches that start earlier in the first text
                j = waiting.pop(0)
                rank, entry = ranks[matches[j][1]], (score[j] + SKIP_COST * sum(matches[j]), j)
                while rank < len(best):
                    best[rank] = max(best[rank], entry)
                    rank += rank & -rank
            rank, top = ranks[b] - 1, (0.0, -1)
            while rank:
                top = max(top, best[rank])
                rank -= rank & -rank
            gain = top[0] - SKIP_COST * (a + b)
            extends = top[1] >= 0 and gain > 0
            score.append(MATCH_SCORE + (gain if extends else 0))
            before.append(top[1] if extends else -1)
            waiting.append(i)
        chain = [int(np.argmax(score))]
        while before[chain[-1]] >= 0:
            chain.append(before[chain[-1]])
        if len(chain) == 1:
            break
        places = [matches[i] for i in reversed(chain)]
        cuts = [i for i in range(1, len(places)) if max(np.subtract(places[i], places[i - 1])) > MAX_GAP]
        for start, end in zip([0, *cuts], [*cuts, len(places)]):
            (a, b), (a_last, b_last) = places[start], places[end - 1]
            if end - start > 1:
                found.append((a, a_last, b, b_last))
            # Other chains lie outside this one.
            matches = [(x, y) for x, y in matches if not (a <= x <= a_last or b <= y <= b_last)]
    return found


SPAN = StructType()
for name in ("a", "a_last", "b", "b_last"):
    SPAN = SPAN.add(name, IntegerType())


@F.arrow_udf(ArrayType(SPAN))
def chains_column(matches: pa.Array) -> pa.Array:
    """Chains of the matched runs' first and last seeds."""
    at, last, other_at, other_last = (x.to_numpy().astype(np.int64) for x in matches.flatten().flatten())
    starts, ends = at << 32 | other_at, last << 32 | other_last
    spans, start = [], 0
    for size in matches.value_lengths().to_pylist():
        places = np.unique(np.concatenate([x[start : start + size] for x in (starts, ends)]))
        spans.append(chains([*zip((places >> 32).tolist(), (places & 0xFFFFFFFF).tolist())]))
        start += size
    return pa.array(spans, pa.list_(pa.struct([(name, pa.int32()) for name in SPAN.names])))


def align(one: np.ndarray, other: np.ndarray, span: dict, min_words: int, similarity: float) -> list[tuple]:
    """The passages around a chain: start and end in both texts, and their similarity."""
    before = after = min_words
    while True:
        a, b = max(span["a"] - before, 0), max(span["b"] - before, 0)
        x = one[a : span["a_last"] + SEED_WORDS + after]
        y = other[b : span["b_last"] + SEED_WORDS + after]
        parts = equal_parts(x, y, span["a"] - a, span["b"] - b)
        # Widen a side while its outer half still matches and both texts go on.
        (first, _, _), (last, _, size) = parts[0], parts[-1]
        wider = min(a, b) > 0 and first < before // 2
        longer = a + len(x) < len(one) and b + len(y) < len(other) and last + size > len(x) - after // 2
        if not wider and not longer:
            break
        before, after = before * (1 + wider), after * (1 + longer)
    found = [(a + i, a + j, b + k, b + m, share) for i, j, k, m, share in similar_parts(parts, min_words, similarity)]
    return [row for row in found if row[0] < span["a_last"] + SEED_WORDS and row[1] > span["a"]]


def align_all(one: np.ndarray, other: np.ndarray, spans: list[dict], min_words: int, similarity: float) -> list[tuple]:
    """The passages around all chains of two texts.  Chains within a passage that is found already add nothing."""
    found = []
    for span in sorted(spans, key=lambda x: x["a"] - x["a_last"]):
        a_end, b_end = span["a_last"] + SEED_WORDS, span["b_last"] + SEED_WORDS
        if not any(a <= span["a"] and a_end <= b and c <= span["b"] and b_end <= d for a, b, c, d, _ in found):
            found += align(one, other, span, min_words, similarity)
    return found


def equal_parts(x: np.ndarray, y: np.ndarray, head: int, tail: int) -> list[tuple[int, int, int]]:
    """Runs of equal words in order: where they start in both texts, and their length.

    One run covers ``head`` and ``tail``.  Long equal parts need no search.
    """
    back = min(head, tail)
    differ = np.flatnonzero(x[head - back : head] != y[tail - back : tail])
    back -= int(differ[-1]) + 1 if len(differ) else 0
    head, tail = head - back, tail - back
    size = min(len(x) - head, len(y) - tail)
    differ = np.flatnonzero(x[head : head + size] != y[tail : tail + size])
    same = int(differ[0]) if len(differ) else size
    parts = [(head, tail, same)]
    for x_from, x_to, y_from, y_to in ((0, head, 0, tail), (head + same, len(x), tail + same, len(y))):
        parts += [(x_from + i, y_from + j, n) for i, j, n in equal_runs(x[x_from:x_to], y[y_from:y_to])]
    return sorted(parts)


def equal_runs(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """The longest run of equal words, then the longest on either side of it, and so on.

    Of equally long runs the first counts.  Runs are found many at once, so long texts with many edits stay cheap.
    """
    found, open_parts = [], [(0, len(x), 0, len(y), None, 0)]
    while open_parts:
        x_from, x_to, y_from, y_to, runs, least = open_parts.pop()
        if min(x_to - x_from, y_to - y_from) < MIN_RUN:
            continue
        if runs is not None:
            i, j, size = runs
            cut = np.maximum(np.maximum(x_from - i, y_from - j), 0)
            size = np.minimum(np.minimum(x_to - i, y_to - j), size) - cut
            runs = np.stack([i + cut, j + cut, size])[:, size >= least]
        if runs is None or not runs.size and least > MIN_RUN:
            runs, least = common_runs(x[x_from:x_to], y[y_from:y_to])
            runs = runs + np.array([[x_from], [y_from], [0]])
        if not runs.size:
            continue
        i, j, size = min(runs[:, runs[2] == runs[2].max()].T.tolist())
        found.append((i, j, size))
        open_parts += [(x_from, i, y_from, j, runs, least), (i + size, x_to, j + size, y_to, runs, least)]
    return found


def common_runs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, int]:
    """Equal runs that can't be longer, as starts in both texts and lengths; and the length from which all are there.

    That length is more than ``MIN_RUN`` where texts repeat a few words so often that there are too many shorter runs.
    """

    def matched(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The second text's places in order of their runs; where each run of the first lies there; how often."""
        ones, others = windows(x, length), windows(y, length)
        order = np.argsort(others, kind="stable")
        low, high = (np.searchsorted(others[order], ones, side) for side in ("left", "right"))
        return order, low, high - low

    few = MAX_MATCHES * (len(x) + len(y))
    least = MIN_RUN
    order, low, count = matched(least)
    if count.sum() > few:
        many, least = least, min(len(x), len(y)) + 1
        while least - many > 1:
            middle = (many + least) // 2
            many, least = (middle, least) if matched(middle)[2].sum() > few else (many, middle)
        order, low, count = matched(least)
        if not count.any():
            return first_runs(*matched(many), many), many
    total = int(count.sum())
    i = np.repeat(np.arange(len(count)), count)
    j = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(total)]
    by_diagonal = np.lexsort((i, i - j))
    i, j = i[by_diagonal], j[by_diagonal]
    first = np.flatnonzero((np.diff(i - j, prepend=len(x) + 1) != 0) | (np.diff(i, prepend=-2) != 1))
    return np.stack([i[first], j[first], np.diff(first, append=total) + least - 1]), least


def first_runs(order: np.ndarray, low: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Of very many runs of one length, the first, then the first after it in both texts, and so on."""
    found, x_from, y_from = [], 0, 0
    for i in np.flatnonzero(count).tolist():
        if i >= x_from:
            places = order[low[i] : low[i] + count[i]]
            at = int(np.searchsorted(places, y_from))
            if at < len(places):
                found.append((i, int(places[at]), length))
                x_from, y_from = i + length, int(places[at]) + length
    return np.array(found).T


def similar_parts(parts: list[tuple[int, int, int]], min_words: int, similarity: float) -> list[tuple]:
    """The longest stretches of equal runs that are long and similar enough, none within another."""
    if not parts:
        return []
    at, to, size = np.array([p[0] for p in parts]), np.array([p[1] for p in parts]), np.array([p[2] for p in parts])
    equal = np.concatenate([[0], np.cumsum(size)])

    def measured(i: int, j: int | np.ndarray) -> tuple:
        """Words in the first text, and the share of equal ones, from run i to run j."""
        words = at[j] + size[j] - at[i]
        return words, (equal[j + 1] - equal[i]) / np.maximum(words, to[j] + size[j] - to[i])

    best = (0, 0, 0)
    for i in range(len(parts)):
        if at[-1] + size[-1] - at[i] <= best[0]:
            break
        words, share = measured(i, np.arange(i, len(parts)))
        fits = np.flatnonzero((words >= min_words) & (share >= similarity))
        if len(fits):
            best = max(best, (int(words[fits[-1]]), i, i + int(fits[-1])))
    words, i, j = best
    if not words:
        return []
    # An outer run belongs to the passage only if it is similar together with the gap before it.
    while i < j and measured(i, j - 1)[0] >= min_words and size[j] < similarity * (
        max(at[j] - at[j - 1] - size[j - 1], to[j] - to[j - 1] - size[j - 1]) + size[j]
    ):
        j -= 1
    while i < j and measured(i + 1, j)[0] >= min_words and size[i] < similarity * (
        max(at[i + 1] - at[i], to[i + 1] - to[i])
    ):
        i += 1
    row = (int(at[i]), int(at[j] + size[j]), int(to[i]), int(to[j] + size[j]), float(measured(i, j)[1]))
    rest = [similar_parts(x, min_words, similarity) for x in (parts[:i], parts[j + 1 :])]
    return [*rest[0], row, *rest[1]]


ALIGNED = StructType()
for name in ("start", "end", "other_start", "other_end"):
    ALIGNED = ALIGNED.add(name, IntegerType())
ALIGNED = ALIGNED.add("similarity", DoubleType())


def align_column(min_words: int, similarity: float) -> Callable[..., Column]:
    @F.arrow_udf(ArrayType(ALIGNED))
    def aligned(ones: pa.Array, others: pa.Array, spans: pa.Array) -> pa.Array:
        of = lambda text: word_hashes().of(plain_words(text.as_py()))
        rows = [
            align_all(of(one), of(other), chains.as_py(), min_words, similarity)
            for one, other, chains in zip(ones, others, spans)
        ]
        kinds = [(name, pa.int32()) for name in ALIGNED.names[:-1]]
        return pa.array(rows, pa.list_(pa.struct([*kinds, ("similarity", pa.float64())])))

    return aligned


def repeated(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    doc_id; start and end, the passage's words counted from 0, the end exclusive; other_id, other_start and
    other_end, the same for the first document found with it; similarity.
    """
    occurrences = docs.select("doc_id", F.explode_outer(seeds_column("text")).alias("s")).select("doc_id", "s.*")
    # Dealt once, for both the search for the first documents and the join with them.
    occurrences = occurrences.where("seed is not null and doc_id is not null").repartition("seed")
    first = (
        occurrences.groupBy("seed")
        .agg(F.min(F.struct("doc_id", "at", "last")).alias("first"), F.max("doc_id").alias("last"))
        .where("first.doc_id < last")
        .selectExpr("seed", "first.doc_id AS other_id", "first.at AS other_at", "first.last AS other_last")
    )
    matches = occurrences.join(first, "seed").where("doc_id <> other_id")
    pairs = (
        matches.groupBy("doc_id", "other_id")
        .agg(F.collect_list(F.struct("at", "last", "other_at", "other_last")).alias("matches"))
        .where("size(matches) > 1 OR matches[0].last > matches[0].at")
    )
    spans = pairs.select("doc_id", "other_id", chains_column("matches").alias("spans"))
    spans = stored(spans.where(F.size("spans") > 0), "chains")
    texts = docs.select("doc_id", "text")
    others = texts.withColumnsRenamed({"doc_id": "other_id", "text": "other"})
    both = spans.join(texts, "doc_id").join(others, "other_id")
    aligned = both.select("doc_id", "other_id", align_column(min_words, similarity)("text", "other", "spans").alias("found"))
    found = stored(aligned.where(F.size("found") > 0), "passages")
    return found.select("doc_id", "other_id", F.inline("found")).distinct()
