"""Jobs that test the category comparison: real sales against reviews, and reviewers that categories share."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.dedup import dedup_reviews
from reviewlens.plans.review_sql import with_stages
from reviewlens.sources.catalog import catalog_entries, read_catalog
from reviewlens.sources.reviews import load_category_reviews


def _month_of(day: Column) -> Column:
    return F.trunc(day, "month")


def sales_proxy_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold beside deduplicated reviews per category: totals, ranks and monthly correlation.

    Compares the calendar months from the first to the last sale of any
    category; a month without sales or reviews counts as zero. Both tables are
    reduced to one row per category and month before they meet.
    """
    sales = (
        spark.read.parquet(f"{tables_dir}/sales_postings.parquet")
        .select("sale_id", "category", "sold_on", "units")
        .where("sold_on is not null and units is not null")
        .distinct()
    )
    units = sales.groupBy("category", _month_of(F.col("sold_on")).alias("month")).agg(F.sum("units").alias("units"))
    raw = load_category_reviews(spark, tables_dir)
    reviews = dedup_reviews(raw.select("category", "review_id", "reviewerID", "asin", "unixReviewTime"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    counts = reviews.groupBy("category", _month_of(day).alias("month")).agg(F.count("*").alias("reviews"))
    first, last = sales.agg(_month_of(F.min("sold_on")), _month_of(F.max("sold_on"))).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = read_catalog(spark, f"{tables_dir}/category_catalog.parquet").select("category", F.explode_outer(months).alias("month"))
    monthly = grid.join(units, ["category", "month"], "left").join(counts, ["category", "month"], "left").na.fill(0)
    varies = (F.min("units") < F.max("units")) & (F.min("reviews") < F.max("reviews"))
    totals = monthly.groupBy("category").agg(
        F.sum("units").alias("units_sold"),
        F.sum("reviews").alias("n_reviews"),
        F.when(varies, F.corr("units", "reviews")).alias("monthly_correlation"),
    )

    def rank(column: str) -> Column:
        # One row per category of the catalog.
        return F.rank().over(Window.partitionBy(F.lit(0)).orderBy(F.desc(column)))

    return totals.select(
        "category", "units_sold", "n_reviews", rank("units_sold").alias("units_rank"), rank("n_reviews").alias("reviews_rank"),
        "monthly_correlation",
    )


SALES_PROXY_CHECK_SQL = with_stages(
    """, sales AS (SELECT DISTINCT sale_id, category, sold_on, units FROM sales_postings WHERE sold_on IS NOT NULL AND units IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(sold_on)), date_trunc('month', max(sold_on)), INTERVAL 1 MONTH)) AS DATE) AS month FROM sales),
monthly AS (
  SELECT c.category, m.month,
    coalesce((SELECT sum(units) FROM sales s WHERE s.category = c.category AND date_trunc('month', s.sold_on) = m.month), 0) AS units,
    (SELECT count(*) FROM deduped d WHERE d.category = c.category
       AND date_trunc('month', DATE '1970-01-01' + CAST(floor(d.unixReviewTime / 86400) AS INTEGER)) = m.month) AS reviews
  FROM category_catalog c CROSS JOIN months m
)
SELECT category, CAST(units_sold AS BIGINT) AS units_sold, CAST(n_reviews AS BIGINT) AS n_reviews,
  CAST(rank() OVER (ORDER BY units_sold DESC) AS INTEGER) AS units_rank,
  CAST(rank() OVER (ORDER BY n_reviews DESC) AS INTEGER) AS reviews_rank, monthly_correlation
FROM (SELECT category, sum(units) AS units_sold, sum(reviews) AS n_reviews,
        CASE WHEN min(units) < max(units) AND min(reviews) < max(reviews) THEN corr(units, reviews) END AS monthly_correlation
      FROM monthly GROUP BY category)"""
)


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers that each two categories share, and their share of each category's reviewers.

    Reviewers are first reduced to the set of categories they wrote in and
    counted per set, so pairs are formed from a few sets, not from reviewers.
    """
    catalog = read_catalog(spark, f"{tables_dir}/category_catalog.parquet")
    names = sorted(r["category"] for r in catalog_entries(catalog))
    reviewers = load_category_reviews(spark, tables_dir).where("reviewerID is not null").select("category", "reviewerID")
    sets = (
        reviewers.groupBy("reviewerID")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("n"))
    )

    def both(a: str, b: str) -> Column:
        held = F.array_contains("categories", a) & F.array_contains("categories", b)
        return F.coalesce(F.sum(F.when(held, F.col("n"))), F.lit(0))

    rows = [
        F.struct(F.lit(a).alias("category_a"), F.lit(b).alias("category_b"), both(a, a).alias("n_reviewers_a"),
                 both(b, b).alias("n_reviewers_b"), both(a, b).alias("n_shared"))
        for a, b in combinations(names, 2)
    ]
    share = "CASE WHEN n_reviewers_{0} > 0 THEN 100.0D * n_shared / n_reviewers_{0} END AS pct_of_{0}"
    empty = "array<struct<category_a: string, category_b: string, n_reviewers_a: bigint, n_reviewers_b: bigint, n_shared: bigint>>"
    pairs = sets.agg((F.array(*rows) if rows else F.array().cast(empty)).alias("pairs"))
    return pairs.select(F.inline("pairs")).selectExpr("*", share.format("a"), share.format("b"))


AUDIENCE_OVERLAP_SQL = with_stages(
    """, reviewers AS (SELECT DISTINCT category, reviewerID FROM raw WHERE reviewerID IS NOT NULL),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b,
    (SELECT count(*) FROM reviewers r WHERE r.category = a.category) AS n_reviewers_a,
    (SELECT count(*) FROM reviewers r WHERE r.category = b.category) AS n_reviewers_b,
    (SELECT count(*) FROM reviewers r JOIN reviewers s USING (reviewerID) WHERE r.category = a.category AND s.category = b.category) AS n_shared
  FROM category_catalog a JOIN category_catalog b ON a.category < b.category
)
SELECT *, CASE WHEN n_reviewers_a > 0 THEN 100.0::DOUBLE * n_shared / n_reviewers_a END AS pct_of_a,
  CASE WHEN n_reviewers_b > 0 THEN 100.0::DOUBLE * n_shared / n_reviewers_b END AS pct_of_b
FROM pairs"""
)
