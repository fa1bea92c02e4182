"""URL filters: judge each address by a list of pattern rules, running only the rules that can fit it.

A rule such as ``example.com/en/`` fits that host and its subdomains where the path starts with ``/en/``.  A ``*``
stands for any characters (in the host part, any but a slash), as in ``casino-*/``.

Each rule is indexed by its rarest literal token, a run of letters and digits that every fitting address must have
as a whole token.  Rarity is counted over the table's own addresses.  An address looks up its tokens in the index
and runs the regular expressions of the rules found there.  Rules without a literal token run on every address.

The rules are a parameter, so they and their index are part of the query, at most MAX_RULES of them.  Rows are
judged where they are read, without a shuffle; frequent hosts and repeated rows cost no more than others.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII other than letters and digits
WILD = "\uFFFF"  # stands for a wildcard among letters
MAX_RULES = 100_000
ENTRY = "struct<token: string, regex: string, rank: int, length: int, verdict: string, rule: string>"

#: Host names of junk sites: gambling, pills, adult pages, advertising trackers and link farms.
JUNK = (
    "casino-*/", "*-casino.*/", "free-bets.*/", "*-bets.*/", "poker-*/", "cheap-pills.*/", "*-pills.*/", "adult-*/",
    "ads-*/", "*-ads.*/", "spam-*/", "link-farm*/",
)


@dataclass(frozen=True)
class Rule:
    """``verdict`` for all addresses that fit ``pattern``.  Of several, the highest rank decides, then the longest."""

    pattern: str
    verdict: str
    rank: int = 0

    def parts(self) -> tuple[str, str]:
        host, slash, path = self.pattern.partition("/")
        return host.translate(str.maketrans(UPPER, LOWER)), slash + path

    def regex(self) -> str:
        host, path = self.parts()
        any_host, any_path = (part.replace(r"\*", wild) for part, wild in ((re.escape(host), "[^/]*"), (re.escape(path), "(?s:.*)")))
        return rf"\A(?:[^/]*\.)?{any_host}{any_path or r'(?:/|\z)'}"

    def tokens(self) -> set[str]:
        """Runs that are whole tokens in every fitting address: no wildcard and no open end beside them."""
        host, path = self.parts()
        text = f".{host}{path}" if path else f".{host}/"
        if path and not re.search(SEPARATORS + r"\Z", path):
            text += "*"  # the path may go on
        text = text.translate(str.maketrans(UPPER, LOWER)).replace("*", WILD)
        return {run for run in re.split(SEPARATORS, text) if run and WILD not in run}


def lower(text: Column) -> Column:
    """A-Z in lower case, other characters as they are."""
    return F.translate(text, UPPER, LOWER)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to the path, and the path without query and fragment; empty without ``://``."""
    start = F.instr(url, "://")
    address = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    address = F.coalesce(F.regexp_extract(address, r"\A[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(address, r"\A[^/]*", 0)
    return lower(host), F.substring(address, F.length(host) + 1, F.length(address))


def tokens(address: Column) -> Column:
    return F.array_distinct(F.split(lower(address), SEPARATORS))


def token_counts(addresses: DataFrame, wanted: set[str]) -> dict[str, int]:
    """In how many of the addresses each wanted token occurs."""
    found = addresses.select(F.explode(F.array_intersect(tokens(F.col("address")), F.lit(sorted(wanted)))).alias("token"))
    return {row.token: row["count"] for row in found.groupBy("token").count().collect()}


def index(rules: Iterable[Rule], counts: dict[str, int]) -> list[list[dict]]:
    """Rules by the checksum of their rarest token; the last bucket has those without one."""
    rules = {*rules}
    buckets = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: (rule.pattern, rule.verdict, rule.rank)):
        token = min(rule.tokens(), key=lambda token: (counts.get(token, 0), token), default=None)
        place = len(rules) if token is None else zlib.crc32(token.encode()) % len(rules)
        entry = {"token": token, "regex": rule.regex(), "rank": rule.rank, "length": len(rule.pattern)}
        buckets[place].append(entry | {"verdict": rule.verdict, "rule": rule.pattern})
    return [buckets[place] for place in range(len(rules) + 1)]


def deciding_rule(address: Column, buckets: list[list[dict]]) -> Column:
    """The rule that decides on an address, null if none fits.

    Of rules alike in rank and length, the greater verdict decides, so "block" comes before "allow".
    """
    entries = F.from_json(F.lit(json.dumps(buckets)), f"array<array<{ENTRY}>>")
    size = len(buckets) - 1

    def of_token(token: Column) -> Column:
        bucket = F.get(entries, (F.crc32(token.cast("binary")) % F.lit(max(size, 1))).cast("int"))
        return F.filter(bucket, lambda entry: entry["token"] == token)

    candidates = F.concat(F.flatten(F.transform(tokens(address), of_token)), F.get(entries, F.lit(size)))
    fitting = F.filter(candidates, lambda entry: F.regexp_like(address, entry["regex"]))
    order = ("rank", "length", "verdict", "rule")
    return F.array_max(F.transform(fitting, lambda entry: F.struct(*(entry[name].alias(name) for name in order))))


def judge(pages: DataFrame, rules: Iterable[Rule], column: str = "url") -> DataFrame:
    """``pages`` with three more columns: host, path, and decision, the deciding rule or null.

    A null address and one without ``://`` have an empty host and path, which only a rule ``*`` fits.  Columns of
    the same names are replaced.
    """
    rules = [*rules]
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a query holds at most {MAX_RULES}")
    host, path = host_and_path(F.col(column))
    addresses = pages.select(F.concat(host, path).alias("address"))
    shared = {token for rule in rules if len(rule.tokens()) > 1 for token in rule.tokens()}
    counts = token_counts(addresses, shared) if shared else {}
    decision = deciding_rule(F.concat(host, path), index(rules, counts))
    return pages.withColumns({"host": host, "path": path, "decision": decision})
