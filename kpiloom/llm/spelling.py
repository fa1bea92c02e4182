"""Spelling variants: words that differ by one letter, and the common form that a rare variant belongs to.

Two words are near if one letter inserted, deleted or replaced turns one into the other.  All single deletions and
replacements of each word are looked up in Bloom filters of the vocabulary; insertions are the other word's deletions.
Only edits that a filter knows become rows, and a join with the vocabulary removes the false ones.

The filters are sharded by word length and blocked: a word's bits lie in one 64-bit block, so a lookup reads one
number.  Workers hold at most FILTER_BLOCKS of them (32 MB).  A larger vocabulary is searched in several passes, each
with the filters' next part, so no word is left out.

Null texts and rows without an id count as empty.  Rows that repeat an id count like any others.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.stored import stored
from kpiloom.llm.words import mix

MIN_LETTERS = 7
MIN_COUNT = 2
COMMON = 10  # a form occurs so many times as often as its variant
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)  # as Latin-1

LONG = 64  # words of so many letters or more share a shard
WORD_BITS = 20
LEAST_BLOCKS = 512  # of a shard
FILTER_BLOCKS = 1 << 22
COUNTED_WORDS = 200_000  # distinct words that a task counts before it passes them on
CHUNK_WORDS = 4096


# -- Words


def runs(text: str) -> Counter[bytes]:
    """Runs of Latin letters as Latin-1 bytes, with A-Z in lower case; shorter ones than MIN_LETTERS are left out."""
    return Counter(re.findall(rb"[a-z\xC0-\xFF]{%d,}" % MIN_LETTERS, text.encode("latin-1", "replace").lower()))


def with_slips(doc_id: int, found: Counter[bytes]) -> Iterator[tuple[bytes, int]]:
    """The runs of a document, of which one in 31 loses a letter, chosen by a checksum of id and run."""
    start = zlib.crc32(b"%d:" % doc_id)
    for run, count in found.items():
        check = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if check % 31 == 0:
            place = check % len(run)
            run = run[:place] + run[place + 1 :]
            if len(run) < MIN_LETTERS:
                continue
        yield run, count


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words of MIN_LETTERS letters or more that occur at least MIN_COUNT times: word, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for word, count in with_slips(doc_id.as_py(), runs(text.as_py())):
                    held[word] = held.get(word, 0) + count
                if len(held) >= COUNTED_WORDS:
                    yield table(held)
                    held = {}
        yield table(held)

    def table(held: dict[bytes, int]) -> pa.RecordBatch:
        return pa.record_batch({"word": [word.decode("latin-1") for word in held], "n": pa.array(held.values(), pa.int64())})

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    words = texts.mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


# -- Filters


def letter_codes(place: int | np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A random 64-bit number for each letter at a place; a word's hash is the exclusive or of its letters' codes."""
    return mix((np.uint64(place) << np.uint64(8)) + letters.astype(np.uint64) + np.uint64(1))


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of words of one length, given as rows of letters."""
    total = np.zeros(len(letters), np.uint64)
    for place in range(letters.shape[1]):
        total ^= letter_codes(place, letters[:, place])
    return total


def bits(hashes: np.ndarray) -> np.ndarray:
    """The five bits of a block that a hash sets."""
    mask = np.zeros_like(hashes)
    for part in range(0, 30, 6):
        mask |= np.uint64(1) << (hashes >> np.uint64(part) & np.uint64(63))
    return mask


@dataclass(frozen=True)
class Shards:
    """Where the blocks of each word length lie."""

    first: dict[int, int]
    blocks: dict[int, int]

    @classmethod
    def sized(cls, words: dict[int, int]) -> Shards:
        """Room for so many words of each length."""
        blocks = {length: max(LEAST_BLOCKS, count * WORD_BITS // 64) for length, count in sorted(words.items())}
        ends = np.cumsum([0, *blocks.values()]).tolist()
        return cls(dict(zip(blocks, ends)), blocks)

    def total(self) -> int:
        return sum(self.blocks.values())

    def places(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """The block of each hash of a word of ``length`` letters."""
        shard = min(length, LONG)
        return (hashes >> np.uint64(32)) % np.uint64(self.blocks[shard]) + np.uint64(self.first[shard])


@dataclass(frozen=True)
class Part:
    """The blocks of the filters from ``first`` on."""

    shards: Shards
    first: int
    blocks: np.ndarray

    def has(self, length: int, hashes: np.ndarray) -> np.ndarray:
        if min(length, LONG) not in self.shards.blocks:
            return np.zeros(hashes.shape, bool)
        place = self.shards.places(length, hashes) - np.uint64(self.first)  # earlier blocks wrap to large numbers
        mask = bits(hashes)
        held = self.blocks[np.minimum(place, np.uint64(len(self.blocks) - 1))]
        return (place < np.uint64(len(self.blocks))) & (held & mask == mask)


def by_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words of one length at a time, with their letters as rows."""
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, group in groups.items():
        for start in range(0, len(group), CHUNK_WORDS):
            chunk = group[start : start + CHUNK_WORDS]
            yield chunk, np.frombuffer("".join(chunk).encode("latin-1"), np.uint8).reshape(-1, length)


def filter_parts(words: DataFrame, most: int) -> Iterator[Part]:
    """Bloom filters of the vocabulary in parts of at most ``most`` blocks."""
    length = F.least(F.length("word"), F.lit(LONG))
    shards = Shards.sized({row.length: row["count"] for row in words.groupBy(length.alias("length")).count().collect()})

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch["word"].to_pylist()):
                hashes = word_hashes(letters)
                places = shards.places(letters.shape[1], hashes).astype(np.int64)
                yield pa.record_batch({"place": places, "mask": bits(hashes).view(np.int64)})

    keys = words.select("word").mapInArrow(keyed, "place long, mask long")
    for first in range(0, shards.total(), most):
        held = keys.where(F.col("place").between(first, first + most - 1)).groupBy("place").agg(F.bit_or("mask").alias("mask"))
        found = held.toArrow()
        blocks = np.zeros(min(most, shards.total() - first), np.uint64)
        blocks[found["place"].to_numpy() - first] = found["mask"].to_numpy().view(np.uint64)
        yield Part(shards, first, blocks)


# -- Neighbours


def known_edits(letters: np.ndarray, part: Part) -> Iterator[tuple[int, bytes]]:
    """Deletions and replacements of words of one length that the filters have: row, edited word.

    Letters are only replaced by later ones, and of a repeated letter only the first is deleted, so every pair of near
    words comes up once.
    """
    length = letters.shape[1]
    own = word_hashes(letters)
    before, after = np.zeros_like(own), np.zeros_like(own)  # letters before the place; those after it, moved forward
    for place in range(1, length):
        after ^= letter_codes(place - 1, letters[:, place])
    for place in range(length):
        column = letters[:, place]
        code = letter_codes(place, column)
        replaced = (own ^ code)[:, None] ^ letter_codes(place, LETTERS)
        for row, letter in zip(*np.nonzero(part.has(length, replaced) & (LETTERS > column[:, None]))):
            word = letters[row].tobytes()
            yield row, word[:place] + LETTERS[letter].tobytes() + word[place + 1 :]
        first = column != letters[:, place - 1] if place else np.ones(len(letters), bool)
        for row in np.flatnonzero(part.has(length - 1, before ^ after) & first):
            word = letters[row].tobytes()
            yield row, word[:place] + word[place + 1 :]
        before ^= code
        if place + 1 < length:
            after ^= letter_codes(place, letters[:, place + 1])


def near_words(words: DataFrame, most: int = FILTER_BLOCKS) -> DataFrame:
    """Pairs of near words, each pair once: word, n, other, other_n."""
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = words.sparkSession.createDataFrame([], "word string, n long, other string, other_n long")
    for part in filter_parts(words, most):
        shared = words.sparkSession.sparkContext.broadcast(part)  # ``most`` numbers at most

        def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                count = dict(zip(batch["word"].to_pylist(), batch["n"].to_pylist()))
                for chunk, letters in by_length([*count]):
                    found = [(chunk[row], edit.decode("latin-1")) for row, edit in known_edits(letters, shared.value)]
                    columns = {"word": [word for word, _ in found], "other": [edit for _, edit in found]}
                    if found:
                        yield pa.record_batch(columns | {"n": [count[word] for word, _ in found]})

        edits = words.mapInArrow(probed, "word string, other string, n long")
        pairs = pairs.union(edits.join(others, "other").select("word", "n", "other", "other_n"))
    return pairs


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: word, root.

    Each step doubles how far a word has followed.  Forms are COMMON times as frequent, so chains are short.
    """
    ahead = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        moved = ahead.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        ahead = stored(moved, "word-forms")


def variants(docs: DataFrame) -> DataFrame:
    """Each word of the vocabulary with the common form it is a variant of.

    word; form, its most frequent near word if that is COMMON times as frequent (of equally frequent ones the first
    in code-point order), else null; root, the last form reached from the word, or the word itself; n occurrences;
    n_near, how many words are near; form_n, occurrences of the form.
    """
    words = stored(vocabulary(docs), "vocabulary")
    turned = "struct(other AS word, other_n AS n, word AS other, n AS other_n)"
    both = near_words(words).selectExpr(f"inline(array(struct(word, n, other, other_n), {turned}))")
    alone = words.select("word", "n", F.lit(None).cast("string").alias("other"), F.lit(None).cast("long").alias("other_n"))
    most = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("other_n")).alias("less"), "other")))
    grouped = both.union(alone).groupBy("word", "n").agg(F.count("other").alias("n_near"), most.alias("most"))
    common = -F.col("most.less") >= COMMON * F.col("n")
    forms = stored(
        grouped.select(
            "word",
            "n",
            "n_near",
            F.when(common, F.col("most.other")).alias("form"),
            F.when(common, -F.col("most.less")).alias("form_n"),
        ),
        "word-neighbours",
    )
    return forms.join(last_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
