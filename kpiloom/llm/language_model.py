"""Text scores by a smoothed bigram model whose counts lie in a log-frequency Bloom filter.

Tokens are what stands between ASCII white space, with A-Z in lower case, and one end token per text.  Unigram
counts are exact.  Bigram counts are kept on a logarithmic scale: a bigram seen n times is put into the
filter once for each level up to log2(n), and its count is read back by probing level after level until one
is missing.  The filter has a fixed size, so that every worker can hold it.  Where a corpus has more than fits, the
bigrams seen least often are joined with their exact counts, and words have a filter of their own, which grows
with the vocabulary.

The probability of a token mixes the share of its bigram among those of the token before it with its unigram
probability (add-one), so unseen words and bigrams have one too.

Unigram counts are as many as the corpus has words.  The frequent ones, of which there are at most 1 / FREQUENT,
are sent to all workers.  The others are joined: each text lists its rare words and the bigrams that the filter
may lack, and their part of the score is added up per text.

Null texts count as empty: their end token is scored.  A model learnt from no text gives every token the same
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from kpiloom.llm.words import mix, word_hashes
from kpiloom.session import run_dir

END = b"\n"  # no token holds white space
FREQUENT = 5e-6  # share of all tokens from which a word's count is sent to every worker
MIN_BIGRAM = 2  # bigrams seen less often aren't kept
BIGRAM_WEIGHT = 0.2  # part of a probability that comes from the bigram
PROBES = 4

# Keys are even for words and odd for bigrams, whose hash is short to make them cheap to exchange.
WORD_KEY = np.uint64(2**64 - 2)
BIGRAM_KEY = np.uint64(2**41 - 2)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a batch of texts, end tokens included, and where each text starts."""
    hashes = [word_hashes().of([*(text.as_py() or "").encode().lower().split(), END]) for text in texts]
    starts = np.cumsum([0, *map(len, hashes)])
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), starts


def word_keys(hashes: np.ndarray) -> np.ndarray:
    return hashes & WORD_KEY


def bigram_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; the first of a text follows an end token."""
    return mix(before(hashes, starts) * np.uint64(31) + hashes) & BIGRAM_KEY | np.uint64(1)


def before(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The token before each one.  Texts end with the end token, so each text's last one starts the text."""
    previous = np.roll(tokens, 1)
    if len(tokens):
        previous[starts[:-1]] = tokens[starts[1:] - 1]
    return previous


@F.arrow_udf(ArrayType(LongType()))
def ngrams(texts: pa.Array) -> pa.Array:
    """Keys of all words and bigrams of a text, as often as they occur."""
    hashes, starts = token_hashes(texts)
    both = np.stack([word_keys(hashes), bigram_keys(hashes, starts)], axis=1).reshape(-1).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(2 * starts, pa.int32()), pa.array(both))


@dataclass(frozen=True)
class BloomCounts:
    """Quantised counts: each key is present at all levels from ``lowest`` to log2 of its count."""

    bits: np.ndarray  # one row of bytes per segment
    lowest: int

    @staticmethod
    def places(keys: np.ndarray, level: int, probe: int, segment_bytes: int) -> np.ndarray:
        """The bit of a key's segment that stands for it at a level."""
        spread = mix(mix(keys) + np.uint64(level * PROBES + probe))
        return (spread % np.uint64(8 * segment_bytes)).astype(np.int64)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts read back, as the middle of their level; 0 for absent keys."""
        segments, segment_bytes = self.bits.shape
        start = (keys >> np.uint64(1)) % np.uint64(segments) * np.uint64(segment_bytes)
        flat, found, level = self.bits.reshape(-1), np.zeros(len(keys)), self.lowest
        left, start = np.arange(len(keys)), start.astype(np.int64)
        while len(left):
            for probe in range(PROBES):
                bit = self.places(keys[left], level, probe, segment_bytes)
                left = left[flat[start[left] + (bit >> 3)] >> (bit & 7) & 1 == 1]
            found[left] = max(1.0, 1.4 * 2**level)
            level += 1
        return found


@dataclass(frozen=True)
class Model:
    """What workers hold, and where all counts lie."""

    path: str  # table of key, count
    tokens: int
    types: int
    frequent: np.ndarray  # keys of frequent words, ascending
    frequent_counts: np.ndarray
    words: BloomCounts
    bigrams: BloomCounts
    bigram_weight: float

    @property
    def lacks_bigrams(self) -> bool:
        """Whether some bigrams were seen too seldom for the filter."""
        return 2**self.bigrams.lowest > MIN_BIGRAM


def train(
    docs: DataFrame, segments: int = 64, segment_bytes: int = 1 << 19, bigram_weight: float = BIGRAM_WEIGHT
) -> Model:
    """Count the words and bigrams of ``docs`` and put the counts into a filter of the given size."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "ngram-counts")
    is_word = F.expr("key & 1") == 0
    (
        docs.select(F.explode_outer(ngrams("text")).alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("count"))
        .where(is_word | (F.col("count") >= MIN_BIGRAM))
        .write.parquet(path)
    )
    counts = spark.read.schema("key long, count long").parquet(path)
    tokens, types = counts.where(is_word).agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(is_word & (F.col("count") >= FREQUENT * tokens)).toPandas()
    keys = frequent["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    levels = F.floor(F.log2("count")) + 1
    entries, of_words = (n or 0 for n in counts.agg(F.sum(levels), F.sum(F.when(is_word, levels))).first())
    if entries <= segments * segment_bytes:
        words = bigrams = _fill(counts, segments, segment_bytes)
    else:
        words = _fill(counts.where(is_word), of_words // segment_bytes + 1, segment_bytes)
        bigrams = _fill(counts.where(~is_word), segments, segment_bytes)
    frequent_counts = frequent["count"].to_numpy(float)[order]
    return Model(path, tokens, types, keys[order], frequent_counts, words, bigrams, bigram_weight)


def _fill(counts: DataFrame, segments: int, segment_bytes: int) -> BloomCounts:
    """Build each segment of the filter in a task of its own."""
    leveled = counts.select("key", F.floor(F.log2("count")).cast("int").alias("level"))
    held = np.zeros(64)
    for row in leveled.groupBy("level").count().collect():
        held[: row.level + 1] += row["count"]
    # Eight bits for each entry; the entries from a level on are the keys that reach it or a higher one.
    entries = np.cumsum(held[::-1])[::-1]
    lowest = int(np.argmax(entries <= segments * segment_bytes))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(segment_bytes, np.uint8)
        keys, levels = rows["key"].to_numpy(np.int64).view(np.uint64), rows["level"].to_numpy()
        for level in range(lowest, levels.max() + 1):
            for probe in range(PROBES):
                bit = BloomCounts.places(keys[levels >= level], level, probe, segment_bytes)
                np.bitwise_or.at(bits, bit >> 3, (1 << (bit & 7)).astype(np.uint8))
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "bits": [bits.tobytes()]})

    segment = F.expr(f"shiftrightunsigned(key, 1) % {segments}").alias("segment")
    built = leveled.where(F.col("level") >= lowest).select("key", "level", segment).groupBy("segment")
    bits = np.zeros((segments, segment_bytes), np.uint8)
    for row in built.applyInPandas(fill, "segment long, bits binary").toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return BloomCounts(bits, lowest)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Scores of each text.

    doc_id; n_tokens; n_known, tokens that occur in the learnt texts; base_score by unigram counts alone;
    score by the model.  Both are sums of log10 probabilities.  Rows that share a doc_id count as one text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    rare = "array<struct<key: long, odds: double, context: double>>"

    @F.arrow_udf(f"struct<n_tokens: long, known: long, base: double, score: double, rare: {rare}>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _score_batch(shared.value, texts)

    texts = docs.select("doc_id", scored("text").alias("s"))
    own = ("n_tokens", "known", "base", "score")
    # One row per rare word or bigram; the first also carries what is known of the text already.  Odd keys are no words'.
    rows = texts.select("doc_id", "s", F.posexplode_outer("s.rare").alias("place", "rare")).select(
        "doc_id",
        F.coalesce("rare.key", F.expr("xxhash64(doc_id) | 1")).alias("key"),
        "rare.odds",
        "rare.context",
        *(F.when(F.coalesce("place", F.lit(0)) == 0, F.col(f"s.{x}")).alias(x) for x in own),
    )
    counts = docs.sparkSession.read.schema("key long, count long").parquet(model.path)
    is_word = F.expr("key & 1") == 0
    needed = is_word | (F.col("count") < 2**model.bigrams.lowest) if model.lacks_bigrams else is_word
    found = rows.join(counts.where(needed), "key", "left")
    of_word = F.when(is_word, F.col("count"))
    share = F.least(F.col("count") / F.col("context"), F.lit(1.0))
    gain = F.when(~is_word & F.col("count").isNotNull(), F.log10(1 + F.col("odds") * share))
    return found.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("known") + F.count(of_word)).alias("n_known"),
        (F.sum("base") + F.sum(F.coalesce(F.log10(of_word + 1), F.lit(0.0)))).alias("base_score"),
        (F.sum("score") + F.sum(F.coalesce(gain, F.lit(0.0)))).alias("score"),
    )


def _score_batch(model: Model, texts: pa.Array) -> pa.Array:
    hashes, starts = token_hashes(texts)
    keys, total = word_keys(hashes), model.tokens + model.types + 1
    place = np.searchsorted(model.frequent, keys)
    place[place == len(model.frequent)] = 0
    frequent = model.frequent[place] == keys if len(model.frequent) else np.zeros(len(keys), bool)
    counts = np.zeros(len(keys))
    counts[frequent] = model.frequent_counts[place[frequent]]
    base = np.log10(counts + 1) - np.log10(total)  # rare words: without their count yet

    counts[~frequent] = model.words.counts(keys[~frequent])
    context, bigrams = before(counts, starts), bigram_keys(hashes, starts)
    found = model.bigrams.counts(bigrams)
    weight = np.where(context > 0, model.bigram_weight, 0)
    by_word = (1 - weight) * (counts + 1) / total
    score = np.log10(weight * np.minimum(found / np.maximum(context, 1), 1) + by_word)
    # A bigram is seen no more often than its words.
    left_out = (found == 0) & (np.minimum(counts, context) >= MIN_BIGRAM) & model.lacks_bigrams

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts[:-1]) if len(values) else values

    listed = np.stack([~frequent, left_out], axis=1)
    ends = np.concatenate([[0], np.cumsum(listed.sum(axis=1))])[starts]
    of_bigrams = lambda values: pa.array(np.stack([np.zeros(len(keys)), values], axis=1)[listed])
    rare = pa.StructArray.from_arrays(
        [
            pa.array(np.stack([keys, bigrams], axis=1)[listed].view(np.int64)),
            of_bigrams(weight / by_word),
            of_bigrams(context),
        ],
        ["key", "odds", "context"],
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(starts), pa.int64()),
            pa.array(by_text(frequent.astype(np.int64)), pa.int64()),
            pa.array(by_text(base), pa.float64()),
            pa.array(by_text(score), pa.float64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
        ],
        ["n_tokens", "known", "base", "score", "rare"],
    )
