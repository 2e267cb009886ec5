"""The review stages on a small hand-made table covering the edge cases.

The reviews are made up for the test: duplicates, no votes, exactly 10 and
11 votes, more helpful than total votes, missing, empty, blank and short
texts, missing and short vote arrays.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import metrics
from reviewlens.operators.dedup import dedup_audit, dedup_reviews
from reviewlens.plans.stages import eligible, review_features, scored_reviews

EDGE_ROWS = [
    (1, "a", "u1", "p1", [9, 12], 5.0, "Great film"),
    (2, "a", "u1", "p1", [1, 20], 1.0, "Changed my mind"),
    (3, "a", "u1", "p2", [0, 0], 4.0, "ok"),
    (4, "a", "u1", "p2", [30, 30], 5.0, "again"),
    (5, "a", "u2", "p1", [5, 10], 5.0, "ten votes"),
    (6, "a", "u3", "p1", [11, 11], 3.0, "a  b "),
    (7, "a", "u4", "p1", [18, 12], 4.0, ""),
    (8, "a", "u5", "p1", [5, 20], 5.0, None),
    (9, "a", "u6", "p1", [0, 16], 2.0, "  "),
    (10, "b", "u1", "p1", None, 5.0, "other category"),
    (11, "b", "u7", "p1", [3], 4.0, "short array"),
]
SCHEMA = (
    "review_id bigint, category string, reviewerID string, asin string, helpful array<bigint>, "
    "overall double, reviewText string"
)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


def test_dedup_keeps_lowest_id_before_vote_filter(raw):
    kept = {r["review_id"] for r in dedup_reviews(raw).collect()}
    assert kept == {1, 3, 5, 6, 7, 8, 9, 10, 11}
    elig = {r["review_id"] for r in eligible(scored_reviews(raw)).collect()}
    assert elig == {1, 6, 7, 8, 9}


def test_dedup_audit_and_missing_votes(raw):
    audit = {r["category"]: (r["n_before"], r["n_after"], r["n_duplicates"]) for r in dedup_audit(raw).collect()}
    assert audit == {"a": (9, 7, 2), "b": (2, 2, 0)}
    missing = {r["category"]: r["n_missing"] for r in metrics.missing_votes_count(dedup_reviews(raw)).collect()}
    assert missing == {"a": 0, "b": 1}


def test_helpfulness_is_a_mean_of_ratios(raw):
    got = {r["overall"]: r["avg_helpfulness"] for r in metrics.helpfulness_by_rating(eligible(scored_reviews(raw))).where(F.col("category") == "a").collect()}
    assert got == {2.0: 0.0, 3.0: 1.0, 4.0: 1.5, 5.0: 0.5}


def test_features_keep_reviews_without_tokens(raw):
    feats = {r["review_id"]: r["word_count"] for r in review_features(raw).collect()}
    assert feats == {1: 2, 6: 3, 7: 1, 8: None, 9: None}


def test_short_array_gives_nulls(raw):
    row = scored_reviews(raw).where(F.col("review_id") == 11).first()
    assert (row["helpful_votes"], row["total_votes"], row["helpfulness"]) == (3, None, None)
