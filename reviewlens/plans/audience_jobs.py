"""Jobs about who reviews: audiences of chosen months, and products that share their reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans.product_jobs import review_day
from reviewlens.plans.review_sql import with_stages
from reviewlens.session import run_dir, shared_dir
from reviewlens.sources.reviews import load_category_reviews

#: Size of a monthly summary, as a power of two: 16 KB at most, with a standard error below 1 %.
SUMMARY_LOG_SIZE = 14
#: Reviewers that two products must share to count as a pair.
MIN_SHARED = 3
#: Products of one reviewer in a block: pairs are formed between two blocks at a time.
BLOCK_PRODUCTS = 512
#: Pairs that one task forms on average, whose counts it holds in memory.
PAIRS_PER_TASK = 1_000_000


def monthly_summaries(raw: DataFrame) -> DataFrame:
    """``category, month, reviewers``: a mergeable sketch of each month's reviewers.

    Sketches are filled inside every map task, so the shuffle carries one of
    them per task, category and month, never reviewer ids.
    """
    used = raw.where("reviewerID is not null and unixReviewTime is not null")
    return used.groupBy("category", F.trunc(review_day(), "month").alias("month")).agg(
        F.hll_sketch_agg("reviewerID", F.lit(SUMMARY_LOG_SIZE)).alias("reviewers")
    )


def audience(summaries: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct reviewers of each ``by`` group of stored summaries, each counted once however many months they are in."""
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("n_reviewers"))


def audience_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers of the twelve months up to each month, from stored monthly summaries alone.

    The summaries stay below the session's shared folder, a row for each category and month;
    :func:`audience` answers any other choice of months and categories from them without reading reviews again.
    """
    path = f"{run_dir(spark, 'monthly-audience')}/summaries"
    monthly_summaries(load_category_reviews(spark, tables_dir)).write.parquet(path)
    stored = spark.read.parquet(path)
    counted_in = F.explode(F.sequence("month", F.add_months("month", 11), F.expr("interval 1 month")))
    years = stored.select("category", "reviewers", counted_in.alias("month")).join(stored.select("category", "month"), ["category", "month"])
    return audience(years, "category", "month").withColumnRenamed("n_reviewers", "n_reviewers_12m")


#: Exact numbers, which the estimates come close to.
AUDIENCE_12_MONTHS_SQL = with_stages(
    """, used AS (
  SELECT DISTINCT category, reviewerID, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS DATE) AS month
  FROM raw WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL
),
months AS (SELECT DISTINCT category, month FROM used)
SELECT m.category, m.month, count(DISTINCT reviewerID) AS n_reviewers_12m
FROM months m JOIN used u ON u.category = m.category AND u.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month GROUP BY ALL"""
)


def supported(visits: DataFrame, min_shared: int) -> DataFrame:
    """Visits (``product``, ``reviewerID``) that can still be part of a pair.

    A product in a pair has ``min_shared`` reviewers who know another product, and such a
    reviewer knows two products; dropping the others thins out the rest in turn.
    """
    active = visits.groupBy("reviewerID").agg(F.count("*").alias("n")).where("n > 1")
    visits = visits.join(active.select("reviewerID"), "reviewerID", "left_semi")
    known = visits.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= min_shared)
    return visits.join(known.select("product"), "product", "left_semi")


def pairs_by_reviewer(visits: DataFrame, block: int = BLOCK_PRODUCTS, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``product, other``: every two products of each reviewer in ``visits`` (``product``, ``reviewerID``), the smaller number first.

    The number of tasks follows the pairs to form, not the much smaller visits. Each two blocks of a
    reviewer's products meet on their own, so a very active reviewer is spread over many tasks.
    """
    reviewers = visits.groupBy("reviewerID").agg(F.count("*").alias("n"))
    n_pairs = reviewers.agg(F.sum(F.expr("n * (n - 1) div 2")).alias("n")).first()["n"] or 0
    dealt = visits.join(reviewers.select("reviewerID", F.ceil(F.col("n") / block).alias("blocks")), "reviewerID")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("product"), "blocks"))
    meeting = ["reviewerID", "low", "high"]
    n_tasks = n_pairs // pairs_per_task + 1
    low = dealt.select("reviewerID", F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"), "product")
    high = dealt.select("reviewerID", F.explode(F.sequence(F.lit(0).cast("bigint"), "block")).alias("low"), F.col("block").alias("high"), F.col("product").alias("other"))
    met = low.repartition(n_tasks, *meeting).join(high.repartition(n_tasks, *meeting), meeting).where("low < high or product < other")
    return met.select(F.least("product", "other").alias("product"), F.greatest("product", "other").alias("other"))


def product_pairs(spark: SparkSession, tables_dir: str, min_shared: int = MIN_SHARED) -> DataFrame:
    """Products that share more reviewers than chance predicts, within and across categories, to see what sells together.

    Products are numbered in the order of category and name, so pairs are
    counted as two numbers. Before any pair is formed, products
    and reviewers that no pair can rest on are dropped. Counts are added up inside each task
    before the shuffle. A reviewer of ``d`` products still gives ``d * d / 2`` pairs, dealt over tasks of about equal work.
    """
    shared_dir(spark)
    raw = load_category_reviews(spark, tables_dir).where("asin is not null and reviewerID is not null")
    visits = raw.select("category", "asin", "reviewerID").distinct()
    n_reviewers = visits.agg(F.count_distinct("reviewerID").alias("n")).first()["n"]
    products = (
        visits.groupBy("category", "asin")
        .agg(F.count("*").alias("n_reviewers"))
        .where(F.col("n_reviewers") >= min_shared)
        .orderBy("category", "asin")
        .withColumn("product", F.monotonically_increasing_id())
        .checkpoint()
    )
    numbered = visits.join(products, ["category", "asin"]).select("product", "reviewerID")
    numbered = supported(supported(numbered, min_shared), min_shared).checkpoint()
    shared = pairs_by_reviewer(numbered).groupBy("product", "other").agg(F.count("*").alias("n_shared")).where(F.col("n_shared") >= min_shared)

    def named(side: str, number: str) -> DataFrame:
        return products.select(
            F.col("product").alias(number), F.col("category").alias(f"category_{side}"), F.col("asin").alias(f"asin_{side}"),
            F.col("n_reviewers").alias(f"n_reviewers_{side}"),
        )

    lift = F.col("n_shared") * F.lit(float(n_reviewers)) / (F.col("n_reviewers_a").cast("double") * F.col("n_reviewers_b"))
    return (
        shared.join(named("a", "product"), "product")
        .join(named("b", "other"), "other")
        .select("category_a", "asin_a", "category_b", "asin_b", "n_reviewers_a", "n_reviewers_b", "n_shared", lift.alias("lift"))
        .where("lift > 1")
    )


PRODUCT_PAIRS_SQL = with_stages(
    """, visits AS (SELECT DISTINCT category, asin, reviewerID FROM raw WHERE asin IS NOT NULL AND reviewerID IS NOT NULL),
products AS (SELECT category, asin, count(*) AS n FROM visits GROUP BY category, asin),
pairs AS (
  SELECT a.category AS category_a, a.asin AS asin_a, b.category AS category_b, b.asin AS asin_b, count(*) AS n_shared
  FROM visits a JOIN visits b ON a.reviewerID = b.reviewerID AND (a.category < b.category OR (a.category = b.category AND a.asin < b.asin))
  GROUP BY ALL HAVING count(*) >= 3
),
counted AS (
  SELECT category_a, asin_a, category_b, asin_b, a.n AS n_reviewers_a, b.n AS n_reviewers_b, n_shared,
    n_shared * (SELECT count(DISTINCT reviewerID) FROM visits)::DOUBLE / (a.n * b.n) AS lift
  FROM pairs JOIN products a ON a.category = category_a AND a.asin = asin_a JOIN products b ON b.category = category_b AND b.asin = asin_b
)
SELECT * FROM counted WHERE lift > 1"""
)
