"""Reports over a few made-up reviews, with results worked out by hand."""

from __future__ import annotations

import datetime
import json

import pytest

from reviewlens.plans import insight_jobs, review_jobs
from reviewlens.schemas import CATALOG_SCHEMA, FEED_SCHEMA, REVIEW_TABLE_SCHEMA


def seconds(day: str | None) -> int | None:
    return day and int(datetime.datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp())


def review(number, reviewer, product, votes, text, stars, day):
    return (number, reviewer, product, None, votes, text, stars, None, seconds(day), None)


MOVIES = [
    review(1, "u1", "p1", [12, 12], "Good good film", 5.0, "2010-01-05"),
    review(2, "u1", "p1", [0, 20], "posted again", 1.0, "2012-01-05"),
    review(3, "u1", "p2", [6, 12], "good  film ", 4.0, "2012-12-31"),
    review(4, "u2", "p1", [3, 12], "Bad film", 1.0, "2011-01-01"),
    review(5, "u3", "p1", None, "no votes", 3.0, "2011-02-01"),
    review(6, None, "p1", [0, 0], "no name", 2.0, None),
    review(7, "u2", "p3", [0, 12], None, 2.0, "2011-06-01"),
    review(8, "u2", "p4", [1, 2], "few votes", 5.0, "2013-06-01"),
]
BOOKS = [
    review(11, "u1", "q1", [11, 11], "one", 5.0, "2012-01-01"),
    review(12, "u2", "q1", [0, 11], "one two", 4.0, "2012-01-01"),
]


def line(day):
    return json.dumps({"reviewerID": "u9", "asin": "p9", "unixReviewTime": seconds(day)})


FEED = [
    (21, "m/1/part-0.json", "2014-08-11", line("2014-08-01")),
    (22, "m/1/part-0.json", "2014-08-11", line("2014-06-02")),
    (23, "m/1/part-0.json", "2014-08-11", line(None)),
    (24, "m/1/part-0.json", "2014-08-11", "{"),
    (21, "m/1/part-1.json", "2014-08-21", line("2014-08-01")),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    catalog = [("books", "Books", "b", "reviews_books"), ("movies", "Movies", "m", "reviews_movies")]
    feed = [(i, name, datetime.datetime.fromisoformat(f"{day}T12:00:00+00:00"), text) for i, name, day, text in FEED]
    for name, rows, schema in (
        ("category_catalog", catalog, CATALOG_SCHEMA), ("review_feed", feed, FEED_SCHEMA),
        ("reviews_movies", MOVIES, REVIEW_TABLE_SCHEMA), ("reviews_books", BOOKS, REVIEW_TABLE_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(df, category="movies", without=()) -> set:
    """Rows of one category without that column, floats to nine places."""
    names = [c for c in df.columns if c not in ("category", *without)]
    rows = df.where(df["category"] == category).select(*names).collect()
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}


def test_reviews_per_year(spark, tables):
    assert found(review_jobs.reviews_per_year(spark, tables)) == {
        (2010, 1, 5.0, 1, 1, 100.0), (2011, 3, 2.0, 2, 0, 0.0), (2012, 1, 4.0, 1, 1, 100.0),
        (2013, 1, 5.0, 0, 0, None), (None, 1, 2.0, 0, 0, None),
    }


def test_top_products(spark, tables):
    assert found(review_jobs.top_products(spark, tables, n=2)) == {(1, "p1", 4, 3), (2, "p2", 1, 1)}


def test_reviewer_retention(spark, tables):
    assert found(insight_jobs.reviewer_retention(spark, tables)) == {
        (2010, 2010, 1, 1, 100.0), (2010, 2012, 1, 1, 100.0), (2011, 2011, 2, 2, 100.0), (2011, 2013, 2, 1, 50.0),
    }


def test_satisfaction_words(spark, tables):
    assert found(insight_jobs.satisfaction_words(spark, tables)) == {
        ("good", 2, 2, 100.0, 2.0), ("film", 3, 2, 66.666666667, 1.333333333), ("bad", 1, 0, 0.0, 0.0),
    }


def test_helpfulness_drivers(spark, tables):
    # (stars, words) -> helpfulness: (5, 3) -> 1, (4, 3) -> 1/2, (1, 2) -> 1/4; one plane holds all three.
    df = insight_jobs.helpfulness_drivers(spark, tables)
    assert found(df) == {(3, 2.25, 0.5, -1.25, 1.0)}
    assert found(df, "books") == {(2, None, None, None, None)}
