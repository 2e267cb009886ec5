"""Whom a launch could win: reviewers likely to buy in a category they have not tried.

What a reviewer bought so far says something about the rest of their taste. A matrix factorisation of
reviewers and products gives both a place in one space, and the products of a
category a common centre there; how well a reviewer matches that centre is their
taste for the category. What taste, activity and recency are worth is learned from the
past: reviewers are described as they stood a year before the last review, and a
logistic regression learns who of them came to a new category in that year.
The same description of today then gives probabilities for the year ahead.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.rows import dense_index
from reviewlens.plans.product_jobs import review_day
from reviewlens.session import run_dir, shared_dir
from reviewlens.sources.catalog import catalog_entries, read_catalog
from reviewlens.sources.reviews import load_category_reviews

#: Days in which a reviewer has to come to a new category.
HORIZON_DAYS = 365
#: Dimensions of taste, and passes over all purchases to find them.
TASTE_RANK, TASTE_PASSES = 8, 8
#: How much surer a purchase is as a sign of taste than a product left alone.
PURCHASE_WEIGHT = 40.0
#: Products with more reviewers are learned as several, each from a part of them, so no task holds a hot product whole.
REVIEWERS_PER_PART = 1_000_000
#: Purchases in a block of the factorisation.
BLOCK_PURCHASES = 5_000_000
SEED = 17


def purchases(reviews: DataFrame) -> DataFrame:
    """Each reviewer's first day with each product, reviewers and products numbered from 1.

    ``reviews`` has ``category, asin, reviewerID, day``; rows with a null are left out. Returns
    ``category, reviewerID, reviewer, product, day``, stored, since numbers must not change when a task is repeated.
    """
    folder = run_dir(reviews.sparkSession, "purchases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    def numbered(keys: DataFrame, out: str) -> DataFrame:
        hashed = keys.select("*", F.xxhash64(*keys.columns).alias("hash"), F.lit(0).alias("all"))
        return stored(dense_index(hashed, "all", "hash", out).select(*keys.columns, F.col(out).cast("int").alias(out)), out)

    first = reviews.dropna().groupBy("category", "asin", "reviewerID").agg(F.min("day").alias("day"))
    sizes = first.groupBy("category", "asin").agg(F.ceil(F.count("*") / REVIEWERS_PER_PART).alias("parts"))
    part = F.pmod(F.xxhash64("reviewerID"), F.col("parts")).alias("part")
    first = stored(first.join(sizes, ["category", "asin"]).select("category", "asin", "reviewerID", "day", part), "first")
    product = ["category", "asin", "part"]
    return stored(
        first.join(numbered(first.select("reviewerID").distinct(), "reviewer"), "reviewerID")
        .join(numbered(first.select(*product).distinct(), "product"), product)
        .select("category", "reviewerID", "reviewer", "product", "day"),
        "numbered",
    )


def tastes(bought: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``reviewer, place`` and ``category, centre``: arrays whose product is the reviewer's taste for the category."""
    blocks = max(10, bought.count() // BLOCK_PURCHASES)
    model = ALS(
        userCol="reviewer", itemCol="product", ratingCol="bought", implicitPrefs=True, alpha=PURCHASE_WEIGHT, rank=TASTE_RANK, maxIter=TASTE_PASSES,
        seed=SEED, numUserBlocks=blocks, numItemBlocks=blocks,
    ).fit(bought.select("reviewer", "product", F.lit(1.0).alias("bought")))
    sold = bought.groupBy("category", "product").agg(F.count("*").alias("n"))
    axes = sold.join(model.itemFactors.withColumnRenamed("id", "product"), "product").select("category", "n", F.posexplode("features"))
    means = axes.groupBy("category", "pos").agg((F.sum(F.col("col") * F.col("n")) / F.sum("n")).alias("mean"))
    centres = means.groupBy("category").agg(F.array_sort(F.collect_list(F.struct("pos", "mean")))["mean"].alias("centre"))
    return model.userFactors.select(F.col("id").alias("reviewer"), F.col("features").alias("place")), centres


def prospects(bought: DataFrame, categories: list[str], today: int) -> DataFrame:
    """Every reviewer with each of the ``categories`` they have not tried by day ``today``, and what speaks for it.

    Returns ``category, reviewerID, reviewer, taste, activity, recency``. A category that nobody has tried matches no taste: 0.
    """
    known = bought.where(F.col("day") <= today)
    places, centres = tastes(known)
    reviewers = known.groupBy("reviewerID", "reviewer").agg(
        F.collect_set("category").alias("tried"),
        F.log1p(F.count("*")).alias("activity"),
        F.log1p(F.lit(today) - F.max("day")).alias("recency"),
    )
    untried = F.explode(F.array_except(F.array(*map(F.lit, categories)), "tried")).alias("category")
    match = F.aggregate(F.zip_with("place", "centre", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return (
        reviewers.join(places, "reviewer")
        .select("reviewerID", "reviewer", "place", "activity", "recency", untried)
        .join(centres, "category", "left")
        .select("category", "reviewerID", "reviewer", F.coalesce(match, F.lit(0.0)).alias("taste"), "activity", "recency")
    )


def with_outcome(then: DataFrame, bought: DataFrame, today: int) -> DataFrame:
    """Prospects of day ``today`` with ``came``: 1.0 if the reviewer bought in the category within the horizon, else 0.0."""
    later = bought.where(F.col("day").between(today + 1, today + HORIZON_DAYS)).select("category", "reviewer").distinct()
    return then.join(later.withColumn("came", F.lit(1.0)), ["category", "reviewer"], "left").na.fill(0.0, ["came"])


def _described(rows: DataFrame, categories: list[str]) -> DataFrame:
    """``rows`` with a vector of what speaks for each prospect; taste counts for every category on its own scale."""
    inputs = {"activity": F.col("activity"), "recency": F.col("recency")}
    for i, name in enumerate(categories):
        here = F.col("category") == name
        inputs |= {f"is_{i}": here.cast("double"), f"taste_{i}": F.when(here, F.col("taste")).otherwise(0.0)}
    assembled = rows.withColumns({f"input_{k}": v for k, v in inputs.items()})
    names = [f"input_{k}" for k in inputs]
    return VectorAssembler(inputCols=names, outputCol="inputs").transform(assembled).drop(*names)


def predict(known: DataFrame, asked: DataFrame, categories: list[str]) -> DataFrame:
    """``asked`` prospects with their ``probability``, as learned from ``known`` ones with their outcome ``came``."""
    model = LogisticRegression(featuresCol="inputs", labelCol="came", regParam=1e-4).fit(_described(known, categories))
    scored = model.transform(_described(asked, categories))
    return scored.select(*asked.columns, vector_to_array("probability")[1].alias("probability"))


def likely_buyers(reviews: DataFrame, categories: list[str]) -> DataFrame:
    """``category, reviewerID, probability`` for every reviewer and each category they have not tried.

    ``reviews`` has ``category, asin, reviewerID, day`` (a day number). The probability is that of a first
    purchase in the year after the last review of the table. Without any review older than a
    year there is nothing to learn from and it is null; without reviews there are no rows.
    """
    shared_dir(reviews.sparkSession)
    bought = purchases(reviews)
    first, last = bought.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return bought.select("category", "reviewerID", F.lit(None).cast("double").alias("probability"))
    now = prospects(bought, categories, last)
    then = last - HORIZON_DAYS
    if first > then:
        return now.select("category", "reviewerID", F.lit(None).cast("double").alias("probability"))
    known = with_outcome(prospects(bought, categories, then), bought, then)
    return predict(known, now, categories).select("category", "reviewerID", "probability")


def expected_market(buyers: DataFrame) -> DataFrame:
    """Reviewers who have not tried each category, and how many of them are expected to come within a year."""
    return buyers.groupBy("category").agg(F.count("*").alias("n_prospects"), F.sum("probability").alias("expected_buyers"))


def predicted_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers with the probability that they buy within a year in each category they have not tried, to estimate the market a launch could win."""
    catalog = read_catalog(spark, f"{tables_dir}/category_catalog.parquet")
    day = F.unix_date(review_day()).alias("day")
    reviews = load_category_reviews(spark, tables_dir).select("category", "asin", "reviewerID", day)
    return likely_buyers(reviews, sorted(entry["category"] for entry in catalog_entries(catalog)))
