"""Whom others follow: an iterative rank of reviewers through the products they share.

A reviewer hands influence on to everyone who reviewed the same products on an
earlier day. Written as links between reviews this would grow with the square of a
product's reviews. Here a running sum over each product's days, latest first, tells what
each earlier review gets. Reviewers and products are numbered first, so that a step moves
every review as a few numbers: to its author's value, to its product and back.
"""

from __future__ import annotations

from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.dedup import dedup_reviews
from reviewlens.plans.product_jobs import review_day
from reviewlens.session import run_dir
from reviewlens.sources.reviews import load_category_reviews

#: Part of a reviewer's influence that goes to those they follow; the rest goes to everyone.
FOLLOWED_SHARE = 0.85
#: Largest relative error of an influence value.
MAX_ERROR = 0.001
#: Steps between two looks at how much the values still grow.
STEPS_PER_LOOK = 3

_DAY = ("product", "day")
_REVIEWER = ("category", "reviewerID")


def passing_reviews(reviews: DataFrame) -> DataFrame:
    """``reviews`` (reviewer, product, day) with ``share``: the part of its author's influence that each earlier review gets; 0 without any."""
    earlier = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = reviews.groupBy(*_DAY).agg(F.count("*").alias("n"))  # a product has a row for each day
    followed = days.select(*_DAY, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("followed"))
    known = reviews.join(followed, [*_DAY])
    passing = known.groupBy("reviewer").agg(F.count_if(F.col("followed") > 0).alias("passing"))
    share = F.when(F.col("followed") > 0, FOLLOWED_SHARE / F.col("passing") / F.col("followed")).otherwise(0.0)
    return known.join(passing, "reviewer").select("reviewer", *_DAY, share.alias("share"))


def step(values: DataFrame, reviews: DataFrame) -> DataFrame:
    """What every reviewer ``received`` when each handed its ``value`` on once; ``last`` is that value."""
    later = Window.partitionBy("product").orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, -1)
    given = reviews.join(values.select("reviewer", "value"), "reviewer").select("reviewer", *_DAY, (F.col("share") * F.col("value")).alias("given"))
    received = given.select("reviewer", F.sum("given").over(later).alias("received")).where("received > 0")
    sums = received.groupBy("reviewer").agg(F.sum("received").alias("received"))
    return values.join(sums, "reviewer", "left").select(
        "category", "reviewer", F.coalesce("received", F.lit(0.0)).alias("received"), F.col("value").alias("last")
    )


def with_equal_rest(received: DataFrame) -> DataFrame:
    """The ``value`` of every reviewer: what was received and an equal part of all that was not handed on to anyone, so that it averages 1 in a category."""
    means = received.groupBy("category").agg(F.avg("received").alias("mean"))
    value = F.col("received") + 1 - F.col("mean")
    return received.join(F.broadcast(means), "category").select("category", "reviewer", value.alias("value"), "last")


def influence(reviews: DataFrame, max_error: float = MAX_ERROR) -> DataFrame:
    """``category, reviewerID, n_reviews, influence`` from one row per review (category, reviewerID, asin and the day's number).

    Values are handed on until they stay the same. If a step changes each by the part ``d``
    of it at most, all further steps change none by more than ``d`` times the
    largest value over the smallest possible one, which is what everyone gets in any case.
    """
    folder = run_dir(reviews.sparkSession, "influence")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    def numbered(rows: DataFrame, name: str) -> DataFrame:
        return written(rows.withColumn(name, F.monotonically_increasing_id()), f"{name}s")

    reviews = written(reviews, "given")
    reviewers = numbered(reviews.groupBy(*_REVIEWER).agg(F.count("*").alias("n_reviews")), "reviewer")
    products = numbered(reviews.select("category", "asin").distinct(), "product")
    known = reviews.join(products, ["category", "asin"]).join(reviewers, [*_REVIEWER]).select("reviewer", "product", "day")
    reviews = written(passing_reviews(written(known, "known")), "reviews")
    values = reviewers.select("category", "reviewer", F.lit(1.0).alias("value"))
    change = largest = 1.0
    steps = count()
    while change * largest > max_error * (1 - FOLLOWED_SHARE):
        for n in islice(steps, STEPS_PER_LOOK):
            # A step reads the values twice; written ones are not computed twice, and Spark knows their size.
            values = with_equal_rest(written(step(values, reviews), f"received-{n}"))
        change, largest = values.agg(F.max(F.abs(F.col("value") / F.col("last") - 1)), F.max("value")).first()
        if change is None:  # no reviews
            break
    return reviewers.join(values, ["category", "reviewer"]).select(*_REVIEWER, "n_reviews", F.col("value").alias("influence"))


def reviewer_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers of each category ranked by how far others review the same products after them, to find whom a launch should win first."""
    raw = load_category_reviews(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "unixReviewTime")
    used = dedup_reviews(raw).dropna(subset=["reviewerID", "asin", "unixReviewTime"])
    return influence(used.select(*_REVIEWER, "asin", F.unix_date(review_day()).alias("day")))
