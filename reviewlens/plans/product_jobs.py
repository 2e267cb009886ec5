"""Jobs that follow single products over time: satisfaction at each sale and over the last year, and runs of reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.dedup import dedup_reviews
from reviewlens.operators.metrics import satisfaction_pct
from reviewlens.plans.review_sql import with_stages
from reviewlens.plans.stages import eligible, with_votes
from reviewlens.sources.reviews import load_category_reviews

#: Days between two reviews of a product that still belong to one run of reviews.
BURST_PAUSE_DAYS = 7
#: Days over which a product's satisfaction is followed, the day itself included.
TRAILING_DAYS = 365

_PRODUCT = ("category", "asin")


def review_day(seconds: str = "unixReviewTime") -> Column:
    """The UTC date of a review."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(seconds) / 86400).cast("int"))


def daily_satisfaction(raw: DataFrame) -> DataFrame:
    """``n_eligible`` and ``n_positive`` of every product and day with an eligible review; undated and nameless ones are left out.

    However many reviews a product has, it has one row a day, so what follows
    can order a product's days in one task.
    """
    narrow = with_votes(raw.select("category", "review_id", "reviewerID", "asin", "overall", "unixReviewTime", "helpful"))
    rows = eligible(dedup_reviews(narrow.drop("helpful", "helpful_votes", "helpfulness")))
    return (
        rows.where("asin is not null and unixReviewTime is not null")
        .groupBy(*_PRODUCT, review_day().alias("day"))
        .agg(F.count("*").alias("n_eligible"), F.count_if(F.col("overall") > 3).alias("n_positive"))
    )


def satisfaction_as_of(daily: DataFrame, asked: DataFrame) -> DataFrame:
    """For each ``category, asin, day`` of ``asked``, the product's eligible and positive reviews up to that day.

    An as-of join without a join: a product's days of both tables are put in
    one order, and running sums over the reviewed days are read off at the days asked for.
    """
    days = asked.select(*_PRODUCT, "day").dropna().distinct()
    both = daily.select("*", F.lit(False).alias("asked")).unionByName(days.select("*", F.lit(True).alias("asked")), allowMissingColumns=True)
    up_to_day = Window.partitionBy(*_PRODUCT).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.withColumns({c: F.coalesce(F.sum(c).over(up_to_day), F.lit(0)) for c in ("n_eligible", "n_positive")})
    return running.where("asked").drop("asked")


def rating_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The satisfaction that buyers could see on the day of each sale, to learn whether units sell on well-rated products.

    One row per posting of the sales book, returns and incomplete postings
    included. Reviews after the sale do not count. A posting without a product, a day or
    earlier reviews has none, and no percentage.
    """
    sales = spark.read.parquet(f"{tables_dir}/sales_postings.parquet").select("sale_id", *_PRODUCT, "sold_on", "units").distinct()
    known = satisfaction_as_of(
        daily_satisfaction(load_category_reviews(spark, tables_dir)), sales.withColumnRenamed("sold_on", "day")
    ).withColumnRenamed("day", "sold_on")
    # The day is part of the key, so even a hot product's postings spread over many tasks.
    figures = sales.join(known, [*_PRODUCT, "sold_on"], "left").na.fill(0, ["n_eligible", "n_positive"])
    return figures.select(
        "sale_id", *_PRODUCT, "sold_on", "units", "n_eligible", "n_positive", satisfaction_pct().alias("satisfaction_pct")
    )


_DAY_SQL = "DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)"

RATING_AT_SALE_SQL = with_stages(
    f""", dated AS (SELECT category, asin, overall, {_DAY_SQL} AS day FROM eligible WHERE unixReviewTime IS NOT NULL),
sales AS (SELECT DISTINCT sale_id, category, asin, sold_on, units FROM sales_postings),
seen AS (
  SELECT sale_id, count(*) AS n_eligible, count(*) FILTER (overall > 3) AS n_positive
  FROM sales s JOIN dated d ON d.category = s.category AND d.asin = s.asin AND d.day <= s.sold_on
  GROUP BY sale_id
)
SELECT sale_id, category, asin, sold_on, units, coalesce(n_eligible, 0) AS n_eligible, coalesce(n_positive, 0) AS n_positive,
  100.0::DOUBLE * n_positive / n_eligible AS satisfaction_pct
FROM sales LEFT JOIN seen USING (sale_id)"""
)


def trailing_satisfaction(spark: SparkSession, tables_dir: str, days: int = TRAILING_DAYS) -> DataFrame:
    """Every product's satisfaction over the last year, on each day with a new eligible review, to see when customers turn away or come back.

    A window by calendar days, not rows, runs over the product's daily counts.
    """
    number = F.datediff("day", F.lit("1970-01-01"))
    last_year = Window.partitionBy(*_PRODUCT).orderBy(number).rangeBetween(1 - days, 0)
    daily = daily_satisfaction(load_category_reviews(spark, tables_dir))
    sums = {c: F.sum(c).over(last_year) for c in ("n_eligible", "n_positive")}
    return daily.withColumns(sums).select(*_PRODUCT, "day", "n_eligible", "n_positive", satisfaction_pct().alias("satisfaction_pct"))


TRAILING_SATISFACTION_SQL = with_stages(
    f""", used AS (SELECT category, asin, overall, {_DAY_SQL} AS day FROM eligible WHERE unixReviewTime IS NOT NULL AND asin IS NOT NULL),
days AS (SELECT DISTINCT category, asin, day FROM used)
SELECT d.category, d.asin, d.day, count(*) AS n_eligible, count(*) FILTER (u.overall > 3) AS n_positive,
  100.0::DOUBLE * count(*) FILTER (u.overall > 3) / count(*) AS satisfaction_pct
FROM days d JOIN used u ON u.category = d.category AND u.asin = d.asin AND u.day BETWEEN d.day - 364 AND d.day
GROUP BY ALL"""
)


def review_runs(reviews: DataFrame, pause_days: int = BURST_PAUSE_DAYS) -> DataFrame:
    """``category, asin, day, first_day``: the run of reviews to which each reviewed day of a product belongs."""
    order = Window.partitionBy(*_PRODUCT).orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(order)) > pause_days, F.lit(True))
    days = reviews.select(*_PRODUCT, "day").distinct().withColumn("starts", starts)
    return days.select(*_PRODUCT, "day", F.max(F.when(F.col("starts"), F.col("day"))).over(order).alias("first_day"))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of reviews on one product without a pause of more than a week, to find rating campaigns.

    All delivered reviews count, re-posts too, each review_id once. Only the
    distinct days of a product are put in order; its reviews then find their run by
    day, so a product with a tenth of all reviews is no single task's work.
    """
    reviews = (
        load_category_reviews(spark, tables_dir)
        .where("asin is not null and unixReviewTime is not null")
        .select(*_PRODUCT, "review_id", "reviewerID", "overall", review_day().alias("day"))
        .distinct()
    )
    return (
        reviews.join(review_runs(reviews), [*_PRODUCT, "day"])
        .groupBy(*_PRODUCT, "first_day")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("n_reviews"),
            F.count_distinct("reviewerID").alias("n_reviewers"),
            F.count_if(F.col("overall") > 3).alias("n_positive"),
            F.avg("overall").alias("mean_rating"),
        )
    )


REVIEW_BURSTS_SQL = with_stages(
    f""", used AS (
  SELECT DISTINCT category, asin, review_id, reviewerID, overall, {_DAY_SQL} AS day
  FROM raw WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN day - lag(day) OVER w <= 7 THEN 0 ELSE 1 END AS starts FROM used WINDOW w AS (PARTITION BY category, asin ORDER BY day, review_id)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY category, asin ORDER BY day, review_id) AS run FROM marked)
SELECT category, asin, min(day) AS first_day, max(day) AS last_day, count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_reviewers,
  count(*) FILTER (overall > 3) AS n_positive, avg(overall) AS mean_rating
FROM runs GROUP BY category, asin, run"""
)
