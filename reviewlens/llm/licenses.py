"""License texts and notices in documents, found with ordered signature rules.

A cheap test for words that licensing needs lets most documents pass at once.
For the others each rule's keyword decides whether its regular expression runs.
Of overlapping detections those inside a longer one, or on the same words as
an earlier rule, are suppressed. Everything runs in Spark's own functions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.license_rules import GENERIC_RULES, RULES, read_rules
from reviewlens.llm.spans import bound, free_of, match_spans, running

#: Phrases that are always reported, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GENERIC_SCORE = 0.5


def _whole_words(pattern: str) -> str:
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _all_rules() -> list[tuple[int, str, str, str]]:
    """(tier, label, keyword, pattern); tier 1 holds the weaker signs."""
    return [(tier, *rule) for tier, table in enumerate((RULES, GENERIC_RULES)) for rule in read_rules(table)]


def may_match(text: Column, rules: list[tuple[int, str, str, str]]) -> Column:
    """False only for texts on which no rule and no base phrase can match.

    Every match of most rules holds "licen"; the others need a word of their
    keyword. Searching for plain strings is much faster than one expression
    with all of them.
    """
    signs = {"licen"}
    for _, _, keyword, pattern in rules:
        # Optional parts and choices do not count.
        if "licen" not in re.sub(r"\([^()]*\)\??", "", pattern):
            signs.add(max(keyword.split(), key=len))
    lower = F.lower(text)
    return reduce(or_, [F.contains(lower, F.lit(sign)) for sign in sorted(signs, key=lambda s: (s != "licen", s))])


def _word_count(text: Column) -> Column:
    """Spaces in a stretch of words joined by single spaces."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column) -> Column:
    """Array of (start, end, tier, rank, label) over a text of lower-case words joined by one space."""
    rules = _all_rules()
    table = F.array(
        *[
            F.struct(
                F.lit(tier).alias("tier"), F.lit(rank).alias("rank"), F.lit(label).alias("label"),
                F.lit(keyword).alias("keyword"), F.lit(_whole_words(pattern)).alias("pattern"),
            )
            for rank, (tier, label, keyword, pattern) in enumerate(rules)
        ]
    )
    gated = F.filter(table, lambda r: F.contains(words, r["keyword"]))

    def run(rule: Column) -> Column:
        return F.transform(
            match_spans(words, rule["pattern"], _word_count),
            lambda s: F.struct(
                s["start"].alias("start"), (-s["end"]).alias("neg_end"), rule["tier"].alias("tier"),
                rule["rank"].alias("rank"), rule["label"].alias("label"),
            ),
        )

    return F.flatten(F.transform(gated, run))


def _outermost(found: Column) -> Column:
    """Detections that no longer or equal one holds; sorted so, each is compared with the furthest end before it."""

    def reaching(ordered: Column) -> Column:
        before = running(F.transform(ordered, lambda d: -d["neg_end"]), F.greatest, -1)
        pairs = F.zip_with(ordered, before, lambda d, reach: F.struct(d.alias("d"), reach.alias("reach")))
        return F.transform(F.filter(pairs, lambda p: -p["d"]["neg_end"] > p["reach"]), lambda p: p["d"])

    return bound(F.array_sort(found), reaching)


def _with_end(found: Column) -> Column:
    """(start, end, label) of detections."""
    return F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["neg_end"]).alias("end"), d["label"].alias("label")))


def _places(words: Column, phrase: str, label: str) -> Column:
    found = match_spans(words, F.lit(_whole_words(phrase)), _word_count)
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(label).alias("label")))


def licenses(docs: DataFrame) -> DataFrame:
    """Licenses that every row of ``docs`` (``doc_id``, ``text``) mentions.

    Words are runs of ASCII digits, letters (A-Z lower-cased) and characters
    beyond ASCII. Returns ``doc_id``; ``n_words``; ``base``, the places of
    BASE_PHRASES as (start, label), words counted from 0; ``found``, the rules'
    detections as (start, end, label), a weaker sign only where no named
    license overlaps it; and ``score`` from 0 to 1: 1 for a named license, less
    for weaker signs. Null and empty texts have none. Repeated rows come back
    as often as given; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    joined = F.array_join(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), F.lit(0)), " ")
    rows = rows.select(
        "doc_id",
        F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"),
        F.when(may_match(F.col("text"), _all_rules()), joined).alias("words"),
    )
    places = [_places(F.col("words"), phrase, label) for phrase, label in BASE_PHRASES.items()]
    rows = rows.select(
        "doc_id",
        "n_words",
        F.when(F.col("words").isNotNull(), F.array_sort(F.concat(*places))).alias("base"),
        F.when(F.col("words").isNotNull(), _detections(F.col("words"))).alias("all"),
    )
    rows = rows.select(
        "doc_id",
        "n_words",
        "base",
        _with_end(_outermost(F.filter("all", lambda d: d["tier"] == 0))).alias("named"),
        _with_end(_outermost(F.filter("all", lambda d: d["tier"] == 1))).alias("weak"),
    )
    rows = rows.select(
        "doc_id", "n_words", "base", "named", F.array_sort(F.concat("named", free_of(F.col("weak"), F.col("named")))).alias("found")
    )
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce("base", F.array().cast("array<struct<start: int, label: string>>")).alias("base"),
        F.coalesce("found", F.array().cast("array<struct<start: int, end: int, label: string>>")).alias("found"),
        F.when((F.size("named") > 0) | (F.size("base") > 0), 1.0)
        .when(F.size("found") > 0, _GENERIC_SCORE)
        .otherwise(0.0)
        .alias("score"),
    )
