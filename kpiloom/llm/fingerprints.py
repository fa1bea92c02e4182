"""Document fingerprints after I-Match, with randomised lexicons.

The lexicon has the terms whose inverse document frequency lies in a band: neither the words of most texts nor
names and slips that hardly recur.  Each of several random subsets of the lexicon gives one code: the hash of a text's
distinct terms in that subset, in sorted order.  An edit changes the codes of the subsets that hold an edited term,
so the share of equal codes tells how alike two texts are.  Subsets come in three sizes, as long texts need
smaller ones.  A text with fewer than MIN_TERMS terms of the lexicon is represented by all its terms.

The lexicon is bounded: at most the mean number of distinct terms of a text divided by MIN_SHARE.  Null texts count
as empty; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.llm.stored import stored

NO_TERM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MIN_SHARE = 0.005  # of all documents, in which a term of the lexicon occurs
MAX_SHARE = 0.05
MIN_TERMS = 8
SUBSETS = 16  # of each size; a term is in one of these at most
SIZES = (1, 4, 16)  # the largest subsets have all terms between them, the others one term in so many
EMPTY = -1  # code of a subset without terms; other codes have 16 bits


def terms(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(text), NO_TERM), ""))


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> list[str]:
    """Terms in the frequency band that occur in two documents at least."""
    total = docs.count()
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    kept = counts.where(F.col("count").between(max(2, min_share * total), max_share * total))
    return [row.term for row in kept.select("term").sort("term").collect()]


def with_codes(docs: DataFrame, text: str, name: str, band: list[str]) -> DataFrame:
    """Add the codes of a text column as an array of ints, one per subset."""
    listed = ", ".join(f"'{term}'" for term in band) or "NULL"  # terms have no quotes
    docs = docs.withColumn("terms", terms(F.col(text)))
    docs = docs.withColumn("kept", F.expr(f"filter(terms, term -> term IN ({listed}))"))
    chosen = F.when(F.size("kept") >= MIN_TERMS, F.col("kept")).otherwise(F.col("terms"))
    docs = docs.withColumn("kept", F.array_sort(F.transform(chosen, lambda term: F.xxhash64(term))))
    for size in SIZES:
        docs = docs.withColumn("terms", F.expr(f"filter(kept, x -> shiftrightunsigned(x, 8) % {size} = 0)"))
        docs = docs.withColumn(
            f"codes_{size}",
            F.expr(f"transform(sequence(0, {SUBSETS - 1}), i -> xxhash64(filter(terms, x -> x & {SUBSETS - 1} = i)))"),
        )
    every = F.concat(*(f"codes_{size}" for size in SIZES))
    of_none = F.xxhash64(F.array().cast("array<long>"))
    code = lambda x: F.when(x == of_none, EMPTY).otherwise(x.bitwiseAND(0xFFFF)).cast("int")
    return docs.withColumn(name, F.transform(every, code)).drop("terms", "kept", *(f"codes_{size}" for size in SIZES))


def written(codes: str) -> Column:
    """Codes as text: four hex digits each, dashes for an empty subset."""
    return F.array_join(
        F.transform(codes, lambda x: F.when(x == EMPTY, "----").otherwise(F.lpad(F.hex(x), 4, "0"))), ""
    )


def likeness(one: str, other: str) -> Column:
    """Share of equal codes among the subsets that have terms in either text; 1 if none has."""
    both = F.arrays_zip(F.col(one).alias("a"), F.col(other).alias("b"))
    pairs = F.filter(both, lambda x: F.greatest(x["a"], x["b"]) != EMPTY)
    equal = F.size(F.filter(pairs, lambda x: x["a"] == x["b"]))
    return F.when(F.size(pairs) == 0, 1.0).otherwise(equal / F.size(pairs))


def following(docs: DataFrame) -> DataFrame:
    """The document after each one by doc_id, and the first after the last: doc_id, n_chars, next_id.

    Ids are sorted in ranges, and each range ends with the first id of the next.
    """
    ranges = stored(
        docs.select("doc_id", F.length("text").cast("long").alias("n_chars"))
        .where("doc_id is not null")
        .repartitionByRange("doc_id")
        .withColumn("range", F.spark_partition_id()),
        "id-ranges",
    )
    first = ranges.groupBy("range").agg(F.min("doc_id").alias("first"))  # a row per partition
    over = Window.orderBy("range")
    start = F.min("first").over(Window.partitionBy())
    first = first.select("range", F.coalesce(F.lead("first").over(over), start).alias("after"))
    in_range = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ranges.withColumn("next_id", in_range).join(first, "range").select(
        "doc_id", "n_chars", F.coalesce("next_id", "after").alias("next_id")
    )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and how they hold up against an edit.

    The edit replaces the last quarter of a text by the beginning of the next document.  doc_id; n_chars;
    edited_sha256; fingerprint and edited_fingerprint; near_edited and near_next, the likeness of the fingerprint to
    those of the edited text and of the next document.  Rows without a doc_id are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    band = lexicon(texts)
    quarter = F.expr("n_chars div 4").cast("int")
    # Both joins read the texts by doc_id, under the same names, so that they are exchanged once.
    after = following(texts).withColumnRenamed("doc_id", "before_id")
    after = after.join(texts, F.col("next_id") == F.col("doc_id"))
    after = with_codes(after, "text", "next_codes", band).select(
        F.col("before_id").alias("doc_id"),
        "n_chars",
        F.substring("text", F.lit(1), quarter).alias("head"),
        "next_codes",
    )
    kept = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter)
    edited = texts.join(after, "doc_id").withColumn("edited", F.concat(kept, "head"))
    both = with_codes(with_codes(edited, "text", "codes", band), "edited", "edited_codes", band)
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written("codes").alias("fingerprint"),
        written("edited_codes").alias("edited_fingerprint"),
        likeness("codes", "edited_codes").alias("near_edited"),
        likeness("codes", "next_codes").alias("near_next"),
    )
