"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A text is a multiset of five-word shingles.  Each shingle runs Poisson processes over its weight axis, cut into
dyadic intervals: points have a time, a weight and a signature slot, and count where the weight lies below the
shingle's number of occurrences.  A slot keeps its earliest time.  Two texts agree in a slot with a probability
equal to their weighted Jaccard similarity.  Points come from hashes of the shingle, so only the few earliest
have to be made.

Signatures are cut into bands, and texts with an equal band form a bucket.  All pairs of a small bucket are compared:
the exact overlap of the multisets decides, or their signatures where these differ too much.  The texts of a large
bucket are compared with one of them, its pivot.  Two texts that aren't both near the pivot can only be near each other
if they differ from it in the same way, so they are looked up by their differences.  No link is lost by that, and
many texts that were edited from one origin, each in its own way, don't cost all their pairs.

Texts that differ only in case, punctuation or white space are copies: one of them stands for all.  Null and
empty texts are copies of each other.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructType

from kpiloom.llm.components import components
from kpiloom.llm.stored import stored
from kpiloom.llm.words import mix, plain_words, shingles

SIMILARITY = 0.8
BANDS = 25
BAND_SLOTS = 5
SLOTS = BANDS * BAND_SLOTS
FEW_PAIRS = 4  # for each text of a bucket: so many are compared without a pivot
MARGIN = 0.17  # between signature estimate and similarity: almost five standard deviations
SAMPLE = 64  # texts of a pivot that show which differences are common; they only decide the order of search
ROUNDING = 1e-6  # more than the error of bounds on numbers of elements


def signature(elements: np.ndarray) -> np.ndarray:
    """Earliest time per slot for a multiset of hashes."""
    values, counts = np.unique(elements, return_counts=True)
    # One process per dyadic interval (0, 1], (1, 2], (2, 4] ... of the weight axis that an element reaches.
    seeds, low, span, weight = [], [], [], []
    floor, width = 0, 1
    while len(values):
        seeds.append(mix(values + np.uint64(floor)))
        low.append(np.full(len(values), floor))
        span.append(np.full(len(values), width))
        weight.append(counts)
        floor, width = floor + width, max(1, floor + width)
        values, counts = values[counts > floor], counts[counts > floor]
    seeds, low, span, weight = map(np.concatenate, (seeds, low, span, weight))
    earliest = np.full(SLOTS, np.inf)
    until = SLOTS * (np.log(SLOTS) + 5) / weight[low == 0].sum()  # by then no slot is empty, nearly always
    at, made = np.zeros(len(seeds)), 0
    while True:
        rows = int(until * span.max() * 1.2) + 4
        step = np.arange(made + 1, made + rows + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
        drawn = mix(seeds + step)
        uniform = ((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
        times = at + np.cumsum(-np.log(uniform) / span, axis=0)
        more = mix(drawn)
        position = low + span * ((more >> np.uint64(32)) * 2.0**-32)
        slot = (more & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
        counts_here = position < weight
        np.minimum.at(earliest, slot[counts_here].astype(np.int64), times[counts_here])
        at, made = times[-1], made + rows
        # Every process has to be past the latest time that still counts.
        if at.min() >= earliest.max():
            return earliest


def bands(times: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band."""
    slots = times.view(np.uint64).reshape(BANDS, BAND_SLOTS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in slots.T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of hashes."""
    (a, n), (b, m) = np.unique(one, return_counts=True), np.unique(other, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.minimum(n[i], m[j]).sum()
    return float(common / (len(one) + len(other) - common))


@F.arrow_udf(StructType().add("content", BinaryType()).add("slots", BinaryType()).add("bands", ArrayType(LongType())))
def sketch(texts: pa.Array) -> pa.Array:
    """A digest of a text's words, its signature at a byte per slot, and its bands."""
    contents, slots, keys = [], [], []
    for text in texts:
        text = text.as_py()
        contents.append(xxhash.xxh3_128_digest(b" ".join(plain_words(text))))
        times = signature(shingles(text))
        slots.append(mix(times.view(np.uint64)).astype(np.uint8).tobytes())
        keys.append(bands(times))
    flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
    offsets = pa.array(np.arange(0, BANDS * len(keys) + 1, BANDS, dtype=np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(contents, pa.binary()), pa.array(slots, pa.binary()), pa.ListArray.from_arrays(offsets, flat)],
        ["content", "slots", "bands"],
    )


@F.arrow_udf(DoubleType())
def estimate(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Share of equal slots."""
    one, other = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, SLOTS) for x in (ones, others))
    return pa.array((one == other).mean(axis=1), pa.float64())


@F.arrow_udf(DoubleType())
def overlap(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(ones, others)
    return pa.array([similarity(shingles(a.as_py()), shingles(b.as_py())) for a, b in pairs], pa.float64())


def occurrences(elements: np.ndarray) -> np.ndarray:
    """Different hashes for a multiset's elements, so that it becomes a set: the n-th of equal ones depends on n."""
    values, counts = np.unique(elements, return_counts=True)
    nth = np.arange(len(elements)) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(values, counts) + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def differences(one: np.ndarray, pivot: np.ndarray, threshold: float) -> dict:
    """How a text differs from a pivot, both as sets, and what others have to share of that to be near it.

    alike, whether the text is near the pivot; need, the text's part of the number of differences that it and another
    text have to share; n_own and n_lost, the numbers of elements that only the text or only the pivot has; own and lost,
    these elements; own_met and lost_met, how many of them have to be looked up, in any order, to find all texts near this
    one; own_few and lost_few, how many to find those that aren't near the pivot.
    """
    own, lost = (np.sort(np.setdiff1d(a, b, assume_unique=True)) for a, b in ((one, pivot), (pivot, one)))
    common = len(one) - len(own)
    # Two texts are near each other if they have at least this share of their sizes' sum in common.
    share = threshold / (1 + threshold)
    missing = share * (len(one) + len(pivot)) - common  # what the text lacks to be near the pivot
    # A near text makes up for that by common own elements, or by being shorter than the pivot, yet not too short.
    shorter = share * (len(pivot) - len(one))
    gain = share * (len(pivot) - threshold * len(one))
    first = lambda elements, least: max(0, len(elements) - max(1, int(np.ceil(least - ROUNDING))) + 1)
    lost_few = first(lost, len(lost) - shorter) if shorter > 0 else 0
    lost_met = first(lost, missing / share) if missing <= gain + ROUNDING else 0
    own_met = first(own, missing - gain)
    return {
        "alike": missing <= 0,
        "need": share * len(one) + len(lost) - len(pivot) / 2,
        "n_own": len(own),
        "n_lost": len(lost),
        "own": own[: len(own) if own_met else 0].view(np.int64),
        "lost": lost[: max(lost_few, lost_met if missing > 0 else 0)].view(np.int64),
        "own_met": own_met,
        "lost_met": lost_met,
        "own_few": first(own, max(missing - gain, -shorter)),
        "lost_few": lost_few,
    }


DIFFERENCES = StructType().add("alike", BooleanType()).add("need", DoubleType())
for name in ("n_own", "n_lost"):
    DIFFERENCES = DIFFERENCES.add(name, LongType())
for name in ("own", "lost"):
    DIFFERENCES = DIFFERENCES.add(name, ArrayType(LongType()))
for name in ("own_met", "lost_met", "own_few", "lost_few"):
    DIFFERENCES = DIFFERENCES.add(name, IntegerType())


def differences_column(threshold: float) -> Callable[..., Column]:
    @F.arrow_udf(DIFFERENCES)
    def compared(ones: pa.Array, pivots: pa.Array) -> pa.Array:
        of = lambda text: occurrences(shingles(text.as_py()))
        rows = [differences(of(one), of(pivot), threshold) for one, pivot in zip(ones, pivots)]
        kinds = to_arrow_schema(DIFFERENCES)
        return pa.StructArray.from_arrays([pa.array([row[x.name] for row in rows], x.type) for x in kinds], kinds.names)

    return compared


def classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The class of each document: doc_id; class_id, its smallest doc_id; kept, whether this is that row.

    Classes are the connected components of all links of at least ``threshold``.
    """
    sketches = stored(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    first = F.min(F.struct("doc_id", "slots", "bands")).alias("first")
    copies = stored(sketches.groupBy("content").agg(first).select("content", "first.*"), "sketches")
    slots = copies.select(F.col("doc_id").alias("node"), "slots")
    texts = docs.select("doc_id", "text")
    members = stored(_members(copies), "members")
    compared = stored(_compared(_led(members), texts, threshold), "compared")
    near = components(compared.where("alike").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
    near = stored(near, "classes")
    pairs = _few_pairs(_with_roots(members, near)).union(_differing_alike(_with_roots(compared, near)))
    found = _links(_alike(pairs.distinct(), slots, threshold - MARGIN), texts, threshold)
    roots = components(found.union(near.select("node", "root")))
    grouped = copies.select("content", F.col("doc_id").alias("node")).join(roots, "node", "left")
    grouped = grouped.select("content", F.coalesce("root", "node").alias("class_id"))
    return sketches.join(grouped, "content").select(
        "doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    )


def _members(copies: DataFrame) -> DataFrame:
    """Texts that share buckets: node; shared, these buckets and their sizes; weight, the sum of these."""
    buckets = copies.where("doc_id is not null").select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = F.collect_list(F.struct("bucket", "n")).alias("shared")
    return buckets.join(sizes, "bucket").groupBy("node").agg(shared, F.sum("n").alias("weight"))


def _led(members: DataFrame) -> DataFrame:
    """Each text of a large bucket with the bucket's pivot.

    The text that shares most with others is most likely their origin, but isn't in all buckets of its edits, and a text
    with parts of many others can be ahead of it in some.  So each text names the one that leads most of its buckets, and
    a bucket takes the one that most of its texts name.
    """
    large = members.select("node", "weight", F.inline("shared")).where(F.col("n") - 1 > 2 * FEW_PAIRS)
    first = large.groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), "node")).getField("node").alias("first"))
    named = large.join(first, "bucket").groupBy("node").agg(F.mode("first", True).alias("named"))
    pivots = large.join(named, "node").groupBy("bucket").agg(F.mode("named", True).alias("pivot"))
    return large.join(pivots, "bucket").where("node <> pivot").select("node", "pivot").distinct()


def _compared(led: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Differences of texts from their pivots."""
    both = _with_texts(stored(led.select(F.col("node").alias("a"), F.col("pivot").alias("b")), "led"), texts)
    found = differences_column(threshold)("text_a", "text_b").alias("found")
    return both.select(F.col("a").alias("node"), F.col("b").alias("pivot"), found).select("node", "pivot", "found.*")


def _with_roots(table: DataFrame, roots: DataFrame) -> DataFrame:
    return table.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _few_pairs(members: DataFrame) -> DataFrame:
    """All pairs that share a small bucket but no class."""
    small = members.select("node", "root", F.inline("shared")).where(F.col("n") - 1 <= 2 * FEW_PAIRS)
    one, other = (small.select("bucket", F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in ("a", "b"))
    return one.join(other, "bucket").where("a > b and root_a <> root_b").select("a", "b")


def _common_last(compared: DataFrame) -> DataFrame:
    """Own elements in an order in which those that many texts of a pivot have come last, as a line that many texts share.

    Texts then seldom meet in them.  About ``SAMPLE`` texts of each pivot tell which these are; any order finds the same
    links.
    """
    large = stored(compared.groupBy("pivot").agg(F.count("*").alias("n")).where(F.col("n") >= SAMPLE), "large")
    sample = compared.join(large, "pivot").where(F.pmod(F.xxhash64("node"), "n") < SAMPLE)
    counts = sample.select("pivot", F.explode("own").alias("part")).groupBy("pivot", "part").agg(F.count("*").alias("n"))
    common = stored(counts.where("n > 2").groupBy("pivot").agg(F.collect_list("part").alias("common")), "common")
    own = "concat(array_except(own, common), array_intersect(own, common))"
    return compared.join(common, "pivot", "left").withColumn("own", F.expr(f"if(common is null, own, {own})"))


def _differing_alike(compared: DataFrame) -> DataFrame:
    """Pairs that have a pivot but no class in common and may differ from the pivot in the same way.

    Two near texts that aren't both near the pivot share enough of what sets them apart from it.  So they meet in the first
    difference they share, own elements before lost ones, and enough of both kinds have to follow there in both texts.
    Most texts miss other elements of the pivot without being near each other, so lost elements are only looked up for
    texts that are shorter than the pivot: others that are near each other share own elements.
    """
    ordered = _common_last(compared)
    own = "transform(slice(own, 1, own_{0}), (part, at) -> struct(part, n_own - at AS own_left, n_lost AS lost_left))"
    lost = "transform(slice(lost, 1, lost_{0}), (part, at) -> struct(part, 0L AS own_left, n_lost - at AS lost_left))"
    parts = f"inline(concat({own}, {lost}))"
    one, other = (
        table.select("pivot", "node", "root", "need", F.expr(parts.format(looked_up)))
        for table, looked_up in ((ordered.where("not alike"), "met"), (ordered, "few"))
    )
    shared = "least(a.own_left, b.own_left) + least(a.lost_left, b.lost_left)"
    pairs = one.alias("a").join(other.alias("b"), ["pivot", "part"])
    pairs = pairs.where(f"a.root <> b.root and a.need + b.need - {ROUNDING} <= {shared}")
    return pairs.selectExpr("greatest(a.node, b.node) AS a", "least(a.node, b.node) AS b")


def _alike(pairs: DataFrame, slots: DataFrame, least: float) -> DataFrame:
    """The pairs whose signatures agree enough."""
    one, other = (slots.select(F.col("node").alias(x), F.col("slots").alias(f"slots_{x}")) for x in ("a", "b"))
    joined = pairs.join(one, "a").join(other, "b")
    return stored(joined.where(estimate("slots_a", "slots_b") >= least).select("a", "b"), "pairs")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    texts = texts.join(needed, "doc_id")
    one, other = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))
    return pairs.join(one, "a").join(other, "b")


def _links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts overlap enough."""
    joined = _with_texts(pairs, texts)
    return stored(joined.where(overlap("text_a", "text_b") >= threshold).select("a", "b"), "links")
