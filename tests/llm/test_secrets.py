import re

from pyspark.sql import functions as F

from kpiloom.llm import secrets

# All keys here are made up for the tests.
HEX = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
KEY64 = "q7Rf/2kLx9WzPb0Tn4VhYc8Ue1Ms+Gd5Jo6IaXtN3wQy"
TEXTS = [
    None,
    "",
    f'ünï token = "{HEX}" and token="short" then API_KEY: abcdefgh1.',
    "password=secret=abcdefgh passwd: 1234567 token=api_key: abcdefgh1",
    "AKIAABCDEFGHIJKL12 AKIASHORT xAKIAABCDEFGHIJKL12",
    f"😀{HEX}{HEX} {HEX[:31]} {HEX.upper()}",
    f"see {KEY64} or {KEY64}== there",
    "ordinarylongwordswithoutspaces donaudampfschifffahrtsgesellschaft x" + "z" * 5000,
    "token = " + "0123456789" * 3000,
    "word " * 20_000 + "secret: 'abcd1234'",
]


def plain_scan(text):
    """Known spans by scanning with the patterns as the rules state them."""
    text, found = text or "", []
    names = "".join  # letters in either case, ASCII only
    either = lambda word: names(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    words = "|".join(map(either, ["password", "passwd", "secret", "token"])) + "|" + either("api") + "_?" + either("key")
    rules = [
        ("assign", rf"""({words})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    for order, (kind, pattern, group, least) in enumerate(rules):
        for match in re.finditer(pattern, text):
            if len(match[group]) >= least:
                found.append((match.start(), order, match.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def scan(docs):
    known = docs.withColumn("text", F.coalesce("text", F.lit("")))
    known = known.withColumn("known", secrets.known_forms(F.col("text")))
    return known.withColumn("spans", secrets.all_spans(F.col("text"), F.col("known")))


def test_known_forms_match_a_plain_scan(documents):
    rows = scan(documents(TEXTS)).select("doc_id", secrets.written(F.col("known")).alias("found")).collect()
    for row in rows:
        assert row.found == plain_scan(TEXTS[row.doc_id])


def test_random_strings_are_found_and_words_are_not(documents):
    rows = dict(scan(documents(TEXTS)).select("doc_id", secrets.written(F.col("spans"))).collect())
    at = TEXTS[6].index(KEY64)
    assert f"random:{at}:{at + len(KEY64)}" in rows[6]
    assert "random" in rows[5]  # the upper-case hex number
    assert "random" not in rows[7] + rows[8] + rows[9]


def test_values_after_an_equals_sign_are_found(documents):
    names = ["client_key", "AccountKey", "https://example.org/file?sig", "A_RATHER_LONG_NAME_FOR_A_PRIVATE_KEY"]
    texts = [f"{name}={KEY64}{end}" for name in names for end in ("", "==", "&x=1")]
    rows = dict(scan(documents(texts)).select("doc_id", secrets.redacted(F.col("text"), F.col("spans"))).collect())
    assert [rows[i] for i in range(len(texts))] == [
        f"{name}=[secret]{end}" for name in names for end in ("", "", "&x=1")
    ]


def test_redaction_leaves_the_rest(documents):
    rows = dict(scan(documents(TEXTS)).select("doc_id", secrets.redacted(F.col("text"), F.col("spans"))).collect())
    assert rows[0] == rows[1] == ""
    assert rows[2] == 'ünï [secret]" and token="short" then [secret]'
    assert rows[7] == TEXTS[7]
    assert rows[9].endswith("word [secret]'")


def test_empty_table(odd_documents):
    assert scan(odd_documents.limit(0)).collect() == []
