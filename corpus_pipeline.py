"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and works on all documents that the stage before it kept.  All but the last
return the columns of ``documents``.  Null texts count as empty.  Stages that drop copies tell rows apart by a key of
their own, so rows without a doc_id, or with one that others have too, are kept or dropped each by its text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm import exact_dedup, near_dedup, queries, secrets, toxicity
from kpiloom.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, learnt from the labels in ``source_dir``, lets pass."""
    queries.use_small_batches(spark)
    model = queries.toxicity_model(docs, source_dir)
    return docs.where(toxicity.score(docs, model) < queries.TOXIC_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _kept(docs, exact_dedup.duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    queries.use_small_batches(spark)
    return _kept(docs, near_dedup.classes)


def _kept(docs: DataFrame, groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that stand for their group.  Row keys are written once, as they can differ when computed again."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    kept = groups(rows.select(F.col("_row").alias("doc_id"), "text")).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets by a mark and count the characters anew; other texts stay as they are."""
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("_known", secrets.known_forms(text))
    found = found.withColumn("_spans", secrets.all_spans(text, F.col("_known")))
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("_spans")))
    length = F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all documents in training sequences, one row per piece."""
    queries.use_small_batches(spark)
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table, each on what the one before it wrote."""
    docs = queries.documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
