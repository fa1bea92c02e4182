"""Harmonic packing of tokenised documents into training sequences of a fixed capacity.

A piece of length n belongs to class capacity // n, and a sequence of class k holds k pieces of it.  So a
piece's sequence follows from its rank within its class alone: workers rank their own groups of documents
and only the group counts are shared.  Documents are cut so that pieces fill their class: full sequences
first, then the largest equal share of a sequence, until the rest is small.  The one unfilled sequence of
each class is put together with those of other classes, largest first.

Null texts count as empty; an empty document is its end token alone.  Texts that occur repeatedly are
packed as often.  An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.llm.bpe import SPLIT_PATTERN, parse_ranks, read_ranks
from kpiloom.session import checkpoint

CAPACITY = 2048
END_ID = 1
WHOLE_SHARE = 16  # pieces up to this part of a sequence are not cut further,
SLACK_SHARE = 64  # nor those that pad their sequence by less than this part

PIECES = pa.list_(
    pa.struct([("doc_tokens", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
)


def cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        count = capacity // rest
        padding = capacity - count * rest
        whole = rest * WHOLE_SHARE <= capacity or padding * SLACK_SHARE <= capacity
        pieces.append(rest if whole else capacity // (count + 1))
        rest -= pieces[-1]
    return pieces


@lru_cache(1)
def _tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    """One tokenizer per worker process.  The strings of special tokens are ordinary text."""
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_file), special_tokens={}
    )


def pieces(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents: doc_id, doc_tokens of the whole document, start, length and ids.

    The ids are packed as little-endian unsigned 32-bit integers.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))  # as large as the vocabulary

    def cut(ids: list[int]) -> Iterator[tuple[int, int, int, bytes]]:
        packed, start = np.array(ids, "<u4").tobytes(), 0
        for length in cuts(len(ids), capacity):
            yield len(ids), start, length, packed[4 * start : 4 * (start + length)]
            start += length

    @F.arrow_udf("array<struct<doc_tokens: long, start: long, length: long, ids: binary>>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _tokenizer(ranks.value).encode_ordinary
        for batch in batches:
            yield pa.array([[*cut([*encode(text.as_py() or ""), END_ID])] for text in batch], PIECES)

    # No list of pieces is empty; a plain inline would filter on that first, and so tokenise twice.
    return docs.select("doc_id", tokenize("text").alias("cut")).select("doc_id", F.inline_outer("cut"))


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has doc_id, start and length besides any other columns; it is written to the checkpoint
    folder, as it is counted before it is ranked.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = checkpoint(
        pieces.withColumns(
            {"class": F.expr(f"{capacity} div length"), "group": F.expr(f"pmod(xxhash64(doc_id), {groups})")}
        )
    )
    before = Window.partitionBy("class").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        pieces.groupBy("class", "group")
        .count()
        .select("class", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    rank = F.row_number().over(Window.partitionBy("class", "group").orderBy("doc_id", "start"))
    ranked = (
        pieces.withColumn("rank", rank - 1)
        .join(counted, ["class", "group"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .withColumn("bin", F.expr("rank div class"))
    )
    in_bin = Window.partitionBy("class", "bin").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranked.withColumn("offset", F.sum("length").over(in_bin) - F.col("length"))
    return (
        placed.join(F.broadcast(_joined_rests(ranked, capacity)), ["class", "bin"], "left")
        .withColumn("sequence_id", F.coalesce("target", _sequence_id(F.col("class"), F.col("bin"), capacity)))
        .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
        .drop("class", "group", "rank", "before", "bin", "target", "shift")
    )


def _sequence_id(class_: Column | int, bin_: Column | int, capacity: int) -> Column | int:
    return bin_ * (capacity + 1) + class_


def _joined_rests(ranked: DataFrame, capacity: int) -> DataFrame:
    """Sequence and offset of each class's unfilled sequence, put together first-fit from the largest.

    There is one row per class, and pieces have fewer than 2 * sqrt(capacity) classes.
    """
    fills = ranked.groupBy("class", "bin").agg(F.sum("length").alias("fill"), F.count("*").alias("count"))
    rests = fills.where("count < class").collect()
    sequences: list[list[int]] = []  # id, fill
    rows = []
    for rest in sorted(rests, key=lambda row: (-row.fill, row["class"])):
        sequence = next((x for x in sequences if x[1] + rest.fill <= capacity), None)
        if sequence is None:
            sequence = [_sequence_id(rest["class"], rest.bin, capacity), 0]
            sequences.append(sequence)
        rows.append((rest["class"], rest.bin, *sequence))
        sequence[1] += rest.fill
    return ranked.sparkSession.createDataFrame(rows, "class long, bin long, target long, shift long")
