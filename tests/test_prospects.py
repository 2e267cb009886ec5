"""Predicted buyers on made-up reviewers whose tastes decide which category they come to."""

from __future__ import annotations

import random

import pytest

from reviewlens.plans import prospect_jobs
from tests.conftest import data_dir, duck

REVIEWS = "category string, asin string, reviewerID string, day int"


def test_taste_tells_who_comes_to_which_category(spark):
    # All buy books. Readers of adventures come to films in time, readers of poems to music; a third of each has not yet.
    rng = random.Random(5)
    rows = []
    for n in range(300):
        taste, goal = (("adventure", "films"), ("poems", "music"))[n % 2]
        name = f"{taste}-{n}"
        rows += [("books", f"{taste}-{rng.randrange(8)}", name, rng.randrange(300)) for _ in range(5)]
        start = (300, 700, None)[n // 2 % 3]  # before the last year, within it, or not yet
        if start is not None:
            rows += [(goal, f"{goal}-{rng.randrange(6)}", name, start + rng.randrange(300)) for _ in range(3)]
    rows += [("books", "adventure-0", "adventure-0", 1000), (None, "x", "nobody", 5), ("books", "x", None, 5), ("books", "x", "undated", None)]
    found = prospect_jobs.likely_buyers(spark.createDataFrame(rows, REVIEWS), ["books", "films", "music"]).cache()
    chance = {(r["category"], r["reviewerID"]): r["probability"] for r in found.collect()}
    tried = {(c, r) for c, _, r, d in rows if None not in (c, r, d)}
    everyone = {r for _, r in tried}
    assert chance.keys() == {(c, r) for c in ("books", "films", "music") for r in everyone} - tried
    waiting = [r for r in everyone if ("films", r) not in tried and ("music", r) not in tried]
    right = [(chance["films", r] > chance["music", r]) == r.startswith("adventure") for r in waiting]
    assert len(right) == 100 and sum(right) >= 95
    market = {r["category"]: r for r in prospect_jobs.expected_market(found).collect()}
    assert market["films"]["n_prospects"] == sum(c == "films" for c, _ in chance)
    assert market["films"]["expected_buyers"] == pytest.approx(sum(p for (c, _), p in chance.items() if c == "films"))


def test_without_a_past_year_chances_are_unknown(spark):
    rows = [("books", "p", "a", 10), ("films", "q", "b", 20)]
    found = prospect_jobs.likely_buyers(spark.createDataFrame(rows, REVIEWS), ["books", "films"]).collect()
    assert sorted(map(tuple, found), key=str) == [("books", "b", None), ("films", "a", None)]
    assert prospect_jobs.likely_buyers(spark.createDataFrame([], REVIEWS), ["books"]).collect() == []


def test_a_hot_product_is_learned_in_parts(spark, monkeypatch):
    monkeypatch.setattr(prospect_jobs, "REVIEWERS_PER_PART", 10)
    rows = [("books", "hot", f"r{i}", i) for i in range(95)] + [("books", "rare", "r1", 3), ("books", "rare", "r1", 2)]
    bought = prospect_jobs.purchases(spark.createDataFrame(rows, REVIEWS)).collect()
    assert len(bought) == 96 and {r["reviewer"] for r in bought} == set(range(1, 96))
    assert 9 <= len({r["product"] for r in bought}) <= 11
    assert [r["day"] for r in bought if r["reviewerID"] == "r1"].count(2) == 1


def test_every_untried_category_of_the_odd_tables(spark):
    found = prospect_jobs.predicted_audience(spark, data_dir("odd")).collect()
    raw = " UNION ALL ".join(
        f"SELECT '{c}' AS category, reviewerID FROM reviews_{c} WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL"
        for c in ("movies_tv", "cds_vinyl", "kindle")
    )
    want = duck(data_dir("odd")).execute(
        f"WITH r AS ({raw}) SELECT category, reviewerID FROM (SELECT DISTINCT category FROM r), (SELECT DISTINCT reviewerID FROM r) EXCEPT FROM r"
    ).fetchall()
    assert sorted((r["category"], r["reviewerID"]) for r in found) == sorted(want)
    assert all(0 <= r["probability"] <= 1 for r in found)
