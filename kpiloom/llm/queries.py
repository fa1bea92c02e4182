"""Each operator run over a whole table of texts, pages or vectors, one function of (spark, source_dir) per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm import (
    bpe, exact_dedup, fingerprints, language_model, licenses, near_dedup, packing, passages, secrets, spelling,
    toxicity, url_filters, whitening,
)
from kpiloom.llm.url_filters import Rule


HELD_OUT_PART = 2
TOXIC_SCORE = 0.3
SITE_RULES = [
    Rule("com/", "allow", 1),
    Rule("example.com/en/", "block", 1),
    Rule("www.example.com/en/", "allow", 1),
    Rule("net/es/", "block", 1),
    Rule("net/fr/", "block", 1),
]


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python 1000 at a time, as they can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int) -> Column:
    """Whether a document is kept from learning: its id falls into one of ``parts`` parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == HELD_OUT_PART


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    doc_id; n_tokens; ids_sha256 of the ids as little-endian unsigned 32-bit integers; decoded_sha256.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = documents(spark, source_dir).select(
        "doc_id", bpe.encode_column(spark, F.col("text"), ranks).alias("ids")
    )
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column(spark, F.col("ids"), ranks).cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens, one row per piece.

    doc_id; start and length of the piece in its document; ids_crc32 of its ids; doc_tokens of the
    document with its end token; sequence_id; offset of the piece there.
    """
    return packed(documents(spark, source_dir))


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.place(digests)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one that stays."""
    return exact_dedup.duplicates(documents(spark, source_dir))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to, and whether it is the one that stays."""
    return near_dedup.classes(documents(spark, source_dir))


def toxicity_model(docs: DataFrame, source_dir: str) -> toxicity.Model:
    """A model learnt from the labelled documents that aren't held out."""
    labels = docs.sparkSession.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(4))
    prior = labels.agg(F.avg("toxic")).first()[0]
    return toxicity.train(docs.where(~held_out(4)), labels.where("toxic = 1"), prior or 0.0)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic.

    doc_id; held_out from learning; score from 0 to 1; predicted, 1 from a score of 0.3.
    """
    docs = documents(spark, source_dir)
    scored = docs.select(
        "doc_id", held_out(4).alias("held_out"), toxicity.score(docs, toxicity_model(docs, source_dir)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probabilities of each document under a model of the documents that aren't held out.

    doc_id; held_out; n_tokens; n_known tokens; train_tokens, all tokens learnt from; base_score by word counts
    alone; score by the bigram model.
    """
    docs = documents(spark, source_dir)
    model = language_model.train(docs.where(~held_out(7)))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document.

    doc_id; n_assign, n_access and n_hex known forms; base_sha256 of their spans as written in ``spans``; spans,
    with random strings too, as kind:start:end in code points.
    """
    text = documents(spark, source_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = text.withColumn("known", secrets.known_forms(F.col("text")))
    counts = (
        F.expr(f"size(filter(known, span -> span.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
        for kind, *_ in secrets.FORMS
    )
    return known.select(
        "doc_id",
        *counts,
        F.sha2(secrets.written(F.col("known")), 256).alias("base_sha256"),
        secrets.written(secrets.all_spans(F.col("text"), F.col("known"))).alias("spans"),
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    return licenses.scan(documents(spark, source_dir))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how alike these are."""
    return fingerprints.compare_edits(documents(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, edited copies included."""
    return passages.repeated(documents(spark, source_dir))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` on its 8 leading components, each with variance one."""
    return whitening.whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each longer word of all documents with the common form that it is a variant of."""
    return spelling.variants(documents(spark, source_dir))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page of ``pages`` may be crawled.

    page_id; host; path; rule, the site rule that decides, or null; verdict, allow or block; junk_pattern, the
    pattern of junk hosts that decides where no site rule does, or null.
    """
    rules = SITE_RULES + [Rule(pattern, "block") for pattern in url_filters.JUNK]
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    by_site = F.col("decision.rank") == 1
    return url_filters.judge(pages, rules).select(
        "page_id",
        "host",
        "path",
        F.when(by_site, F.col("decision.rule")).alias("rule"),
        F.coalesce("decision.verdict", F.lit("allow")).alias("verdict"),
        F.when(~by_site, F.col("decision.rule")).alias("junk_pattern"),
    )
