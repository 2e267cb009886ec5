"""The influence of reviewers against the fixed point of its definition, solved as one system of equations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from reviewlens.plans import influence_jobs
from reviewlens.plans.review_sql import with_stages
from tests.conftest import data_dir, duck
from tests.test_plans import exchange_inputs

USED_SQL = with_stages(
    """SELECT category, reviewerID, asin, CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day FROM deduped
WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL"""
)


def fixed_point(reviews: list[tuple]) -> dict[str, float]:
    """(reviewer, product, day) of one category: everybody's equation, review by review."""
    names = sorted({r for r, _, _ in reviews})
    at = {r: i for i, r in enumerate(names)}
    n = len(names)
    followed = defaultdict(list)
    for r, product, day in reviews:
        earlier = [at[s] for s, p, d in reviews if p == product and d < day]
        if earlier:
            followed[at[r]].append(earlier)
    handed_on = np.full((n, n), 0.15 / n)
    for i in range(n):
        if not followed[i]:
            handed_on[:, i] += 0.85 / n
        for earlier in followed[i]:
            for j in earlier:
                handed_on[j, i] += 0.85 / len(followed[i]) / len(earlier)
    # Replaces one equation, since they only fix the values up to a factor.
    system = np.vstack([(handed_on - np.eye(n))[:-1], np.ones(n)])
    return dict(zip(names, np.linalg.solve(system, np.append(np.zeros(n - 1), n)).tolist(), strict=True))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence_is_the_fixed_point(spark, folder):
    by_category = defaultdict(list)
    for category, *review in duck(data_dir(folder)).execute(USED_SQL).fetchall():
        by_category[category].append(tuple(review))
    want = {(c, r): v for c, reviews in by_category.items() for r, v in fixed_point(reviews).items()}
    found = {(r[0], r[1]): (r[2], r[3]) for r in influence_jobs.reviewer_influence(spark, data_dir(folder)).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k][1] / want[k] - 1) < 0.001 for k in want)
    assert sum(n for n, _ in found.values()) == sum(map(len, by_category.values()))


def test_influence_of_three_reviewers(spark):
    # c follows a and b equally, b follows a; what a has goes to all.
    rows = [("m", "a", "p", 1), ("m", "b", "p", 2), ("m", "c", "p", 3)]
    found = influence_jobs.influence(spark.createDataFrame(rows, "category string, reviewerID string, asin string, day int"))
    values = {r["reviewerID"]: r["influence"] for r in found.collect()}
    raw = {"c": 1.0, "b": 1 + 0.425, "a": 1 + 0.425 + 0.85 * 1.425}
    assert values == pytest.approx({k: 3 * v / sum(raw.values()) for k, v in raw.items()}, rel=influence_jobs.MAX_ERROR)


def test_no_reviews_have_no_influence(spark):
    assert influence_jobs.influence(spark.createDataFrame([], "category string, reviewerID string, asin string, day int")).collect() == []


def test_a_step_moves_only_numbers(spark):
    reviews = spark.createDataFrame([(1, 7, 1, 0.0), (2, 7, 2, 0.85)], "reviewer long, product long, day int, share double")
    values = spark.createDataFrame([("m", 1, 1.0), ("m", 2, 1.0)], "category string, reviewer long, value double")
    found = influence_jobs.step(values, reviews)
    moved = exchange_inputs(found)
    assert moved and not any("asin" in columns or "reviewerID" in columns for columns in moved)
    assert len([columns for columns in moved if "day" in columns]) <= 2  # the reviews, to their authors and their products
    assert {r["reviewer"]: r["received"] for r in found.collect()} == {1: 0.85, 2: 0.0}
