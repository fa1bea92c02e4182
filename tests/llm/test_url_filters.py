import re

import pytest

from kpiloom.llm.url_filters import JUNK, Rule, index, judge

GIVEN = [Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"), Rule("net/es/", "block")]
# Made-up addresses, odd ones included.
URLS = [
    "https://example.com/en/1",
    "https://WWW.Example.com/en/1?x=/de/",
    "https://a.www.example.com/en/",
    "https://www.example.com/EN/1",
    "https://badexample.com/en/1",
    "https://example.com",
    "https://example.com#/en/",
    "https://example.com/en",
    "https://com/x",
    "https://x.net/es/#top",
    "https://x.net/english",
    "https://net.org/es/",
    "https://casino-win.example.org/a",
    "https://www.free-bets.org/a://b",
    "https://casinos.org/",
    "no scheme.com/en/",
    "://x.com/\n\n/en/",
    "https://exämple.com/en/ü",
    "https://example.com:80/en/",
    "",
    None,
    "https://x.net/es/" + "a-b/" * 20_000,
]


def decided(url, rules):
    """The longest fitting rule of the highest rank, for rules without wildcards."""
    address = re.split("[?#]", url.partition("://")[2])[0] if url and "://" in url else ""
    host, slash, path = address.partition("/")
    host, path = re.sub("[A-Z]", lambda x: x[0].lower(), host), slash + path
    fitting = []
    for rule in rules:
        name, slash, start = rule.pattern.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fitting.append((rule.rank, len(rule.pattern), rule.verdict, rule.pattern))
    return host, path, max(fitting, default=None)


def results(spark, urls, rules):
    pages = spark.createDataFrame([(i, url, "h", 7) for i, url in enumerate(urls)], "page_id long, url string, host string, token int")
    found = judge(pages, rules).orderBy("page_id").collect()
    return [(row.host, row.path, row.decision and tuple(row.decision)) for row in found]


@pytest.mark.parametrize("more", [[], [Rule("org", "block", 1)], [Rule("example.com/e", "allow"), Rule("example.com/e", "block")]])
def test_matches_trying_every_rule(spark, more):
    rules = GIVEN + more
    assert results(spark, URLS, rules) == [decided(url, rules) for url in URLS]


def test_wildcards(spark):
    found = results(spark, URLS, [Rule(pattern, "block") for pattern in JUNK])
    assert [url for url, (*_, rule) in zip(URLS, found) if rule] == ["https://casino-win.example.org/a", "https://www.free-bets.org/a://b"]
    found = results(spark, ["https://a.org/x/y.pdf", "https://a.org/pdf", None], [Rule("*/*.pdf", "block"), Rule("*", "allow", -1)])
    assert [rule[3] for *_, rule in found] == ["*/*.pdf", "*", "*"]


def test_tokens_are_whole_in_every_fitting_address():
    assert Rule("Example.com/en/", "").tokens() == {"example", "com", "en"}
    assert Rule("example.com/en", "").tokens() == {"example", "com"}
    assert Rule("example.com", "").tokens() == {"example", "com"}
    assert Rule("casino-*.org/a*b/c*/", "").tokens() == {"casino", "org"}
    assert Rule("*ads*", "").tokens() == set()


def test_rules_are_indexed_by_their_rarest_token():
    buckets = index(GIVEN, {"com": 90, "example": 50, "en": 60, "www": 20, "net": 30, "es": 5})
    assert {entry["rule"]: entry["token"] for bucket in buckets for entry in bucket} == {
        "com/": "com", "example.com/en/": "example", "www.example.com/en/": "www", "net/es/": "es"
    }


def test_no_rules_and_no_rows(spark):
    assert {rule for *_, rule in results(spark, URLS, [])} == {None}
    assert results(spark, [], GIVEN) == []
