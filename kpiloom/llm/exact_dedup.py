"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after every run of ASCII white space became one space.  The index
has one row per 64-bit text key; texts that differ but share a key are chained in that row.  A directory
over the leading bits of the keys names the bucket of each key range: it doubles while a bucket holds too
many keys, and only the overfull buckets split.  Buckets are folders, each written by the task that owns its
key range.

Copies are combined before the first shuffle by comparing their bytes, so a text that makes up a third of
the table costs one row per task.  Null texts count as empty.  Rows without a doc_id never stand for
a group that has another row; rows that repeat a doc_id are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.session import checkpoint, run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_KEYS = 1 << 16  # keys that a bucket holds before it splits
DIRECTORY_BITS = 12  # the directory has 4096 entries at most; its last buckets may grow beyond BUCKET_KEYS


def normalized(text: str = "text"):
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def directory(counts: dict[int, int], bucket_keys: int = BUCKET_KEYS, bits: int = DIRECTORY_BITS) -> list[int]:
    """The bucket of each key prefix, given the keys counted per prefix of ``bits`` bits.

    A bucket is named by its first prefix.
    """
    buckets, depth = [0], 0
    while depth < bits:
        span = 1 << (bits - depth)  # full prefixes under each entry
        held = [0] * len(buckets)
        for entry, bucket in enumerate(buckets):
            held[bucket] += sum(counts.get(prefix, 0) for prefix in range(entry * span, (entry + 1) * span))
        if max(held) <= bucket_keys:
            break
        # Double the directory; both halves of an entry keep its bucket unless that is overfull.
        buckets = [
            2 * entry + half if held[bucket] > bucket_keys else 2 * bucket
            for entry, bucket in enumerate(buckets)
            for half in (0, 1)
        ]
        depth += 1
    span = 1 << (bits - depth)
    return [bucket * span for bucket in buckets for _ in range(span)]


def build_index(docs: DataFrame, path: str, bucket_keys: int = BUCKET_KEYS) -> None:
    """Write the index of ``docs`` to the new folder ``path``, one subfolder per bucket.

    Columns: key; entries, an array of (text_sha256, keep_id, group_size).
    """
    text = docs.select("doc_id", normalized().alias("text"))
    groups = text.groupBy(F.xxhash64("text").alias("key"), "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    chains = checkpoint(
        groups.select("key", F.struct(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size").alias("entry"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    prefix = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int")
    counts = chains.groupBy(prefix.alias("prefix")).count().collect()  # one row per directory entry at most
    buckets = directory({row.prefix: row["count"] for row in counts}, bucket_keys)
    bucket = F.element_at(F.lit(buckets), prefix + 1)
    (
        chains.withColumn("bucket", bucket)
        .repartitionByRange("bucket", "key")
        .write.partitionBy("bucket")
        .parquet(path)
    )


def look_up(docs: DataFrame, path: str) -> DataFrame:
    """The group of each document in an index that covers it, one row per document.

    doc_id; keep_id, the smallest doc_id with an equal text; group_size; kept, whether this row is the one
    that stays; text_sha256 of the normalised text.
    """
    text = docs.select("doc_id", normalized().alias("text"))
    keys = text.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    index = docs.sparkSession.read.schema(
        "key long, entries array<struct<text_sha256: string, keep_id: long, group_size: long>>"
    ).parquet(path)
    found = keys.join(index, "key").withColumn(
        "entry", F.filter("entries", lambda entry: entry["text_sha256"] == F.col("text_sha256"))[0]
    )
    return found.select(
        "doc_id",
        "entry.keep_id",
        "entry.group_size",
        F.col("doc_id").eqNullSafe(F.col("entry.keep_id")).alias("kept"),
        "text_sha256",
    )


def duplicates(docs: DataFrame) -> DataFrame:
    """The result of ``look_up`` for all documents in an index built from them."""
    path = run_dir(docs.sparkSession, "text-index")
    build_index(docs, path)
    return look_up(docs, path)
