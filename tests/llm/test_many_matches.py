"""Texts with very many matches, and the span functions behind the scans. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import licenses, pii, quality, secret_scan, spans

DOCS = "doc_id bigint, text string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
MANY = 100_000


def test_running_values(spark, monkeypatch):
    monkeypatch.setattr(spans, "_BLOCK", 3)
    rng = random.Random(0)
    rows = [([rng.randrange(100) for _ in range(n)],) for n in range(12)]
    df = spark.createDataFrame(rows, "v array<int>").select(
        "v", spans.running(F.col("v"), lambda a, b: a + b, 0).alias("sums"), spans.running(F.col("v"), F.greatest, -1).alias("highest")
    )
    for v, sums, highest in df.collect():
        assert sums == list(itertools.accumulate(v, initial=0))[:-1]
        assert highest == list(itertools.accumulate(v, max, initial=-1))[:-1]


def test_free_spans(spark, monkeypatch):
    monkeypatch.setattr(spans, "_BLOCK", 4)
    rng = random.Random(1)

    def some(n):
        return [(a, a + rng.randrange(1, 9)) for a in (rng.randrange(80) for _ in range(n))]

    rows = [(some(rng.randrange(9)), some(rng.randrange(9))) for _ in range(200)]
    kind = "array<struct<start: int, end: int>>"
    df = spark.createDataFrame(rows, f"found {kind}, taken {kind}").select("found", "taken", spans.free_of(F.col("found"), F.col("taken")).alias("free"))
    for found, taken, free in df.collect():
        assert sorted(free) == sorted(f for f in found if all(t["end"] <= f["start"] or f["end"] <= t["start"] for t in taken))


@pytest.mark.parametrize(
    ("scan", "unit", "column", "last"),
    [
        (lambda d: secret_scan.secrets(d, RANKS), "password=aB3dE6gH9jK1 ", "secrets", (0, 21)),
        (pii.personal_data, "write to a.b@example.com now ", "base", (9, 24)),
        (licenses.licenses, "see the mit license ", "base", (2, None)),
    ],
    ids=["secrets", "personal data", "licenses"],
)
def test_a_text_may_hold_very_many_matches(spark, scan, unit, column, last):
    found = scan(spark.createDataFrame([(1, unit * MANY)], DOCS)).select(F.size(column).alias("n"), F.element_at(column, -1).alias("last")).first()
    size = len(unit) if last[1] else len(unit.split())
    assert found["n"] == MANY
    assert found["last"]["start"] == (MANY - 1) * size + last[0]
    assert not last[1] or found["last"]["end"] == (MANY - 1) * size + last[1]


def test_context_reaches_over_the_last_match(spark):
    df = spark.createDataFrame([("name: Anna, Bob and then some more words before Carl",)], "text string")
    found = df.select(F.inline(spans.match_spans(F.col("text"), F.lit("Anna|Bob|Carl"), context=12))).collect()
    assert [(r["value"], r["left"]) for r in found] == [("Anna", "name: "), ("Bob", "name: Anna, "), ("Carl", "ords before ")]


def test_one_passage_of_a_long_text_can_decide_its_label(spark):
    rng = random.Random(2)
    words = "the river ran slowly past old stone houses while people talked about weather and work".split()

    def text(good: bool) -> str:
        passages = [[rng.choice(words) for _ in range(quality.PASSAGE_WORDS)] for _ in range(260)]
        if not good:
            passages[rng.randrange(260)] = ["$$%|<>#"] * quality.PASSAGE_WORDS
        return " ".join(w for p in passages for w in p)

    rows = [(i, text(i % 2 == 0)) for i in range(120)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.where("doc_id < 80").selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) quality")
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(80, 120))
