"""Secrets in texts: known forms, and strings too random to be language.

Three forms are matched as written: values assigned to a name such as ``token``, access keys and long hex
strings.  Other strings of KEY_CHARS characters or more are tested.  Their encoding is the smallest alphabet that has
all their signs.  A string counts as random when three tests fail to reject that: chi-squared for equal use of the
alphabet, the number of runs above and below its middle, and the correlation of neighbours.  Short words can
pass these too.  So a string must also be unlike ordinary text, by how seldom its signs coincide and whether
text would keep to its alphabet.  Both say more the longer the string is, and the Benjamini-Hochberg rule over
the strings of a text bounds the share of false finds.

Everything is an expression over one text: no shuffle, no limit on length or number.  Positions count code points,
the end is exclusive.  Null texts count as empty and have no secrets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name, pattern, the group that holds the value, and the value's least length.  Names are matched in either case.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = [
    ("assign", ASSIGNED, 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
]
RANDOM = "random"
KEY_CHARS = 20
# An equals sign is part of a key only as padding at its end; in name=value both sides are strings of their own.
KEY = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{KEY_CHARS},}}+(?:=++(?![A-Za-z0-9+/_-]))?+"

ALPHABETS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
]
TEXT_COINCIDENCE = 0.066  # how often two letters of ordinary text are the same
TEXT_HEX = 0.32  # share of its letters from a to f
RANDOM_LEVEL = 0.01  # share of random strings that the three tests may miss
FALSE_SHARE = 0.001  # of the strings found

SPANS = "array<struct<start: int, kind_order: int, end: int, kind: string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches in order: start, end and the value of a group."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = "array<struct<start: int, end: int, value: string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(none).alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["whole"]), F.lit(0))
        match = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        found = F.when(part["whole"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(match)))
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(parts, start, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(none))


def _with(rows: Column, **fields: Callable[[Column], Column]) -> Column:
    """Add fields to each struct of an array, each computed from the fields there were."""
    return F.transform(rows, lambda row: reduce(lambda r, x: r.withField(x[0], x[1](row)), fields.items(), row))


def _total(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def _upper_tail(z: Column) -> Column:
    """Share of a normal distribution above z, within 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def random_strings(text: Column) -> Column:
    """Strings that look random in their encoding and unlike text: an array of (start, end, ...)."""

    def alphabet(row: Column) -> Column:
        fits = [(F.translate(row["signs"], letters, "") == "", letters) for letters in ALPHABETS]
        return F.coalesce(*(F.when(fit, F.lit(letters)) for fit, letters in fits))

    def coinciding(row: Column) -> Column:
        """Ordered pairs of equal signs, each sign with itself included."""
        count = lambda sign: row["n"] - F.length(F.replace(row["signs"], sign))
        return _total(F.array_distinct(F.split(row["signs"], "")), lambda sign: F.pow(count(sign), F.lit(2.0)))

    def neighbours(row: Column) -> Column:
        places = row["places"]
        return F.arrays_zip(F.slice(places, 1, row["n"] - 1).alias("a"), F.slice(places, 2, row["n"] - 1).alias("b"))

    def equal_use(row: Column) -> Column:
        """Chi-squared as a normal deviate (Wilson and Hilferty)."""
        free, spread = row["size"] - 1, 2 / (9 * (row["size"] - 1))
        chi = row["pairs"] * row["size"] / row["n"] - row["n"]
        return (F.cbrt(chi / free) - (1 - spread)) / F.sqrt(spread)

    def runs(row: Column) -> Column:
        high = _total(row["places"], lambda x: (x >= row["size"] / 2).cast("double"))
        changes = _total(
            row["next"], lambda x: ((x["a"] >= row["size"] / 2) != (x["b"] >= row["size"] / 2)).cast("double")
        )
        expected = 2 * high * (row["n"] - high) / row["n"]
        return F.abs(changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (row["n"] - 1), F.lit(0.1)))

    def correlation(row: Column) -> Column:
        mean = row["mean"]
        together = _total(row["next"], lambda x: (x["a"] - mean) * (x["b"] - mean))
        spread = _total(row["places"], lambda x: (x - mean) * (x - mean))
        return F.abs(together / F.greatest(spread, F.lit(1e-9)) + 1 / row["n"]) * F.sqrt(row["n"])

    def like_text(row: Column) -> Column:
        """How likely text has so few coincidences, or keeps to the letters of hex numbers."""
        pairs = row["n"] * (row["n"] - 1)
        seen = (row["pairs"] - row["n"]) / pairs
        few = (TEXT_COINCIDENCE - seen) / F.sqrt(2 * TEXT_COINCIDENCE * (1 - TEXT_COINCIDENCE) / pairs)
        hex_only = F.when(row["size"] == 16, F.pow(F.lit(TEXT_HEX), row["n"])).otherwise(1.0)
        return F.least(2 * F.least(_upper_tail(few), hex_only), F.lit(1.0))

    rows = _with(matches(text, KEY), signs=lambda row: F.translate(F.rtrim(row["value"], F.lit("=")), "-_", "+/"))
    rows = _with(rows, n=lambda row: F.length(row["signs"]), alphabet=alphabet)
    rows = _with(
        rows,
        size=lambda row: F.length(row["alphabet"]),
        pairs=coinciding,
        places=lambda row: F.transform(F.split(row["signs"], ""), lambda sign: F.instr(row["alphabet"], sign) - 1),
    )
    rows = _with(rows, next=neighbours, mean=lambda row: _total(row["places"], lambda x: x) / row["n"])
    rows = _with(rows, text_like=like_text)
    rejected = F.lit(RANDOM_LEVEL / 3)
    random = F.filter(
        rows,
        lambda row: (_upper_tail(equal_use(row)) >= rejected)
        & (2 * _upper_tail(runs(row)) >= rejected)
        & (2 * _upper_tail(correlation(row)) >= rejected),
    )
    # Benjamini-Hochberg: of m strings, find those up to the largest likeness within its rank's part of the level.
    bound = lambda found: F.array_max(
        F.transform(
            F.array_sort(F.transform(found, lambda row: row["text_like"])),
            lambda likeness, i: F.when(likeness <= FALSE_SHARE * (i + 1) / F.size(found), likeness).otherwise(-1.0),
        )
    )
    judged = F.transform(F.array(random), lambda found: F.struct(found.alias("found"), bound(found).alias("bound")))
    return F.flatten(
        F.transform(judged, lambda x: F.filter(x["found"], lambda row: row["text_like"] <= x["bound"]))
    )


def known_forms(text: Column) -> Column:
    """Spans of the three forms: start, kind_order, end and kind, in this order."""
    spans = []
    for order, (kind, pattern, group, least) in enumerate(FORMS):
        found = F.filter(matches(text, pattern, group), lambda row: F.length(row["value"]) >= least)
        spans.append(_spans(found, order, kind))
    return F.array_sort(F.concat(*spans))


def all_spans(text: Column, known: Column) -> Column:
    """The known forms and the random strings that none of them covers."""
    apart = lambda row: ~F.exists(known, lambda x: (x["start"] < row["end"]) & (row["start"] < x["end"]))
    return F.array_sort(F.concat(known, _spans(F.filter(random_strings(text), apart), len(FORMS), RANDOM)))


def _spans(found: Column, order: int, kind: str) -> Column:
    return F.transform(
        found,
        lambda row: F.struct(
            row["start"].alias("start"),
            F.lit(order).alias("kind_order"),
            row["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    ).cast(SPANS)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or each group of overlapping ones, replaced by a mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        marked = F.concat(state["text"], before, F.lit(mark))
        longer = F.when(span["start"] < state["at"], state["text"]).otherwise(marked)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), longer.alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)
