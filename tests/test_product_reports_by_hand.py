"""Reports on products, audiences and gaps over a few made-up reviews, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from reviewlens.operators.rows import stored_stage
from reviewlens.plans import audience_jobs, comparison_jobs, product_jobs
from reviewlens.schemas import CATALOG_SCHEMA, REVIEW_TABLE_SCHEMA
from tests.conftest import data_dir, duck


def review(number, reviewer, product, votes, stars, day):
    seconds = day and int(datetime.datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp())
    return (number, reviewer, product, None, votes, "so so", stars, None, seconds, None)


MOVIES = [
    review(1, "u1", "p1", [6, 12], 5.0, "2010-01-01"),
    review(2, "u2", "p1", [6, 12], 1.0, "2010-01-05"),
    review(2, "u2", "p1", [6, 12], 1.0, "2010-01-05"),
    review(3, "u3", "p1", [6, 12], 4.0, "2011-01-01"),
    review(4, "u4", "p1", [0, 2], 5.0, "2010-01-12"),
    review(5, "u1", "p1", [6, 12], 2.0, "2010-01-20"),
    review(6, "u5", "p2", [6, 12], 3.0, None),
]
BOOKS = [
    review(11, "u1", "q1", [6, 12], 5.0, "2010-02-01"),
    review(12, "u2", "q1", [6, 12], 4.0, "2010-02-01"),
    review(13, "u3", "q1", None, 4.0, "2010-02-02"),
    review(14, "u9", "q2", [6, 12], None, "2010-02-01"),
]
SALES = [(1, "p1", "2010-01-04", 3), (1, "p1", "2010-01-04", 3), (2, "p1", "2010-01-05", -1), (3, "p1", "2009-12-31", 1), (4, None, "2010-01-05", 1), (5, "p1", None, None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    catalog = [("books", "Books", "b", "reviews_books"), ("movies", "Movies", "m", "reviews_movies")]
    sales = [(i, "movies", p, day and datetime.date.fromisoformat(day), n) for i, p, day, n in SALES]
    for name, rows, schema in (
        ("category_catalog", catalog, CATALOG_SCHEMA), ("reviews_movies", MOVIES, REVIEW_TABLE_SCHEMA),
        ("reviews_books", BOOKS, REVIEW_TABLE_SCHEMA),
        ("sales_postings", sales, "sale_id bigint, category string, asin string, sold_on date, units bigint"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(df, condition="true") -> set:
    rows = df.where(condition).collect()
    return {tuple(str(v) if isinstance(v, datetime.date) else round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}


def test_rating_at_sale(spark, tables):
    df = product_jobs.rating_at_sale(spark, tables)
    assert df.count() == 5
    assert found(df.drop("category", "asin")) == {
        (1, "2010-01-04", 3, 1, 1, 100.0), (2, "2010-01-05", -1, 2, 1, 50.0), (3, "2009-12-31", 1, 0, 0, None),
        (4, "2010-01-05", 1, 0, 0, None), (5, None, None, 0, 0, None),
    }


def test_trailing_satisfaction(spark, tables):
    # On 1 January 2011 the review of 1 January 2010 is 365 days old and no longer counts.
    assert found(product_jobs.trailing_satisfaction(spark, tables), "category = 'movies'") == {
        ("movies", "p1", "2010-01-01", 1, 1, 100.0), ("movies", "p1", "2010-01-05", 2, 1, 50.0), ("movies", "p1", "2011-01-01", 2, 1, 50.0),
    }


def test_review_bursts(spark, tables):
    # 12 January is seven days after the 5th and belongs to its run; the 20th is eight days later and does not.
    assert found(product_jobs.review_bursts(spark, tables), "category = 'movies'") == {
        ("movies", "p1", "2010-01-01", "2010-01-12", 3, 3, 2, 3.666667), ("movies", "p1", "2010-01-20", "2010-01-20", 1, 1, 0, 2.0),
        ("movies", "p1", "2011-01-01", "2011-01-01", 1, 1, 1, 4.0),
    }


def test_scorecard_cube(spark, tables):
    df = comparison_jobs.scorecard_cube(spark, tables)
    total = (None, None, None, True, True, True, 9, 6, 7, 4, 57.142857, 2.0)
    movies = ("movies", None, None, False, True, True, 5, 5, 4, 2, 50.0, 2.0)
    undated = ("movies", None, None, False, False, True, 1, 1, 1, 0, 0.0, 2.0)
    unrated = (None, None, None, True, True, False, 1, 1, 1, 0, 0.0, 2.0)
    assert found(df) >= {total, movies, undated, unrated}
    assert found(df, "not all_categories and all_years and all_ratings") == {movies, ("books", None, None, False, True, True, 4, 4, 3, 2, 66.666667, 2.0)}


def test_satisfaction_gap(spark, tables):
    # Books: q1 has 2 of 2, q2 none of 1; movies: p1 has 2 of 3, p2 none of 1.
    margin = round(196 * (8 / 81 + 1 / 32) ** 0.5, 6)
    assert found(comparison_jobs.satisfaction_gap(spark, tables)) == {("books", "movies", 66.666667, 50.0, 16.666667, margin, False)}


def test_audience_of_twelve_months(spark, tables):
    assert found(audience_jobs.audience_sketches(spark, tables)) == {
        ("movies", "2010-01-01", 3), ("movies", "2011-01-01", 1), ("books", "2010-02-01", 4),
    }


def test_product_pairs(spark, tables):
    # Three of six reviewers know both; p1 has four reviewers, q1 three.
    assert found(audience_jobs.product_pairs(spark, tables)) == {("books", "q1", "movies", "p1", 3, 4, 3, 1.5)}


def test_stored_summaries_answer_other_choices(spark, tables):
    summaries = audience_jobs.monthly_summaries(audience_jobs.load_category_reviews(spark, tables))
    assert audience_jobs.audience(summaries).first()[0] == 5  # u5's only review has no day
    assert found(audience_jobs.audience(summaries.where("month < '2011-01-01'"), "category")) == {("movies", 3), ("books", 4)}


def test_audience_estimates_are_close(spark):
    folder = data_dir("sf0.1")
    exact = {(c, m): n for c, m, n in duck(folder).execute(audience_jobs.AUDIENCE_12_MONTHS_SQL).fetchall()}
    rows = audience_jobs.audience_sketches(spark, folder).collect()
    assert len(rows) == len(exact)
    assert all(abs(r[2] - exact[r[0], r[1]]) <= max(1, 0.05 * exact[r[0], r[1]]) for r in rows)


def test_stages_release_name_and_storage(spark):
    stage = spark.range(10).selectExpr("id * 3 as three")
    with stored_stage(stage, "kept_stage") as kept:
        assert stage.storageLevel.useMemory and kept.count() == spark.table("kept_stage").count() == 10
    assert not spark.catalog.tableExists("kept_stage")
    assert not stage.storageLevel.useMemory and not stage.storageLevel.useDisk
    assert kept.count() == 10
    spark.range(1).createOrReplaceTempView("taken")
    with pytest.raises(Exception, match="already exists"), stored_stage(stage, "taken"):
        pass
    assert spark.table("taken").count() == 1
    spark.catalog.dropTempView("taken")
