"""Licence notices in texts, through a positional index of rare words.

Templates are the wordings of licence notices.  The index has the positions of every template word, and for each
template the rarest two neighbouring words of its key phrase, by inverse document frequency among the templates;
single ones, such as "by", are too common in texts.  Only texts with such a pair are cut into words.  Each of
their words that a template has votes for the place where the template would start; the votes for one place are
combined as bits.  A notice is found where all words of the key phrase have voted.  Its score is the share of
the template's words found in place.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case; they count from
0.  Null texts count as empty.  Rows that share a doc_id count as one text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"  # of either case

# Exact phrases, of which every place is counted: label and words.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Notices: label, wording, and the key phrase that has to stand in its place.  At most 60 words each.
NOTICES = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge",
    ),
    ("mit", "licensed under the mit license", "mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    (
        "lgpl-3",
        "licensed under the gnu lesser general public license version 3",
        "gnu lesser general public license version 3",
    ),
    (
        "agpl-3",
        "licensed under the gnu affero general public license version 3",
        "gnu affero general public license version 3",
    ),
    (
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license v 2",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee "
        "is hereby granted",
        "permission to use copy modify and or distribute this software",
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
    ("cc0", "licensed under cc0 1 0", "cc0 1 0"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "cc by nc sa"),
]


def templates() -> list[dict]:
    """Phrases and notices with their words and the bits of the key phrase."""
    rows = []
    for label, wording, key, exact in [*((x, y, y, True) for x, y in PHRASES), *((*x, False) for x in NOTICES)]:
        words, part = wording.split(), key.split()
        start = next(i for i in range(len(words)) if words[i : i + len(part)] == part)
        bits = sum(1 << i for i in range(start, start + len(part)))
        rows.append({"label": label, "words": words, "key": part, "key_bits": bits, "exact": exact})
    return rows


def rare_pairs(rows: list[dict]) -> list[tuple[str, str]]:
    """The two neighbouring words of highest inverse document frequency of each key phrase."""
    pairs = lambda words: [*zip(words, words[1:])]
    seen = Counter(pair for row in rows for pair in {*pairs(row["words"])})
    return sorted({max(pairs(row["key"]), key=lambda pair: (math.log(len(rows) / seen[pair]), pair)) for row in rows})


def scan(docs: DataFrame) -> DataFrame:
    """Licences of each text, one row per document.

    doc_id; n_words; n_base, places of the exact phrases; first_word and last_word, where the first and the last of
    them start; base_labels and labels, sorted and joined by commas; score, the best of the notices found, else 0.
    """
    rows = templates()
    between = WORD.replace("[^", "[") + "+"
    rare = "|".join(between.join(map(re.escape, pair)) for pair in rare_pairs(rows))
    # Few texts have the longest word of any key phrase, which is quick to see; only these are searched for the pairs.
    longest = sorted({max(row["key"], key=len) for row in rows})
    some = reduce(or_, (F.col("lower").contains(word) for word in longest))
    candidate = F.when(some, F.col("text").rlike(f"(?<!{WORD})(?i:{rare})(?!{WORD})"))
    vocabulary = sorted({word for row in rows for word in row["words"]})
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"{WORD}+"), F.lit(0))
    placed = F.transform(words, lambda word, i: F.struct(i.alias("place"), word.alias("word")))
    hits = F.when(candidate, F.filter(placed, lambda hit: hit["word"].isin(vocabulary)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("lower", F.lower("text"))
    # Words are counted before the rows multiply.
    counted = texts.select("doc_id", F.regexp_count("text", F.lit(f"{WORD}+")).alias("n_words"), hits.alias("hits"))
    found = counted.select("doc_id", "n_words", F.explode_outer("hits").alias("hit"))

    postings = docs.sparkSession.createDataFrame(
        [
            (word, number, place, row["label"], row["exact"], len(row["words"]), row["key_bits"])
            for number, row in enumerate(rows)
            for place, word in enumerate(row["words"])
        ],
        "word string, template int, at int, label string, exact boolean, length int, key_bits long",
    )
    votes = (
        found.select("doc_id", "n_words", "hit.*")
        .join(F.broadcast(postings), "word", "left")  # as many rows as the templates have words
        .groupBy("doc_id", "template", (F.col("place") - F.col("at")).alias("start"))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits"),
            *(F.first(x).alias(x) for x in ("n_words", "label", "exact", "length", "key_bits")),
        )
    )
    there = F.col("bits").bitwiseAND(F.col("key_bits")) == F.col("key_bits")
    phrase = there & F.col("exact")
    share = F.bit_count("bits") / F.col("length")
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return votes.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.when(there, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(there & ~F.col("exact"), share)), F.lit(0.0)).alias("score"),
    )
