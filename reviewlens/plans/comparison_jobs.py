"""Jobs that look behind the category comparison: at every level of detail, and at whether a gap is more than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.dedup import dedup_reviews
from reviewlens.operators.metrics import satisfaction_pct
from reviewlens.plans.product_jobs import review_day
from reviewlens.plans.review_sql import with_stages
from reviewlens.plans.stages import eligible, feature_rows, is_eligible, with_votes
from reviewlens.sources.reviews import load_category_reviews

#: Standard errors on each side of a gap that hold it in 95 of 100 cases.
INTERVAL_ERRORS = 1.96


def scorecard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard by category, review year and star rating with all subtotals, for reports at any level of detail.

    A dimension that a row sums over is null and its ``all_*`` flag true;
    undated and unrated reviews are groups of their own. Reviews are first
    reduced to one row per reviewer and finest group, so that only
    those are multiplied by the eight levels; reviewers are counted once at each level.
    """
    raw = load_category_reviews(spark, tables_dir)
    reviews = dedup_reviews(feature_rows(raw, extra=("unixReviewTime",)))
    elig = is_eligible()
    per_reviewer = reviews.groupBy("category", F.year(review_day()).alias("review_year"), "overall", "reviewerID").agg(
        F.count("*").alias("reviews"),
        F.count_if(elig).alias("eligible"),
        F.count_if(elig & (F.col("overall") > 3)).alias("positive"),
        F.sum(F.when(elig, F.col("word_count"))).alias("words"),
        F.count(F.when(elig, F.col("word_count"))).alias("counted"),
    )
    return (
        per_reviewer.cube("category", "review_year", "overall")
        .agg(
            *[(F.grouping(c) == 1).alias(name) for c, name in (("category", "all_categories"), ("review_year", "all_years"), ("overall", "all_ratings"))],
            F.sum("reviews").alias("n_reviews"),
            F.count_distinct("reviewerID").alias("n_reviewers"),
            F.sum("eligible").alias("n_eligible"),
            F.sum("positive").alias("n_positive"),
            F.try_divide(F.sum("words"), F.sum("counted")).alias("avg_word_count"),
        )
        .where("n_reviews > 0")  # the total of an empty table
        .select(
            "category", "review_year", "overall", "all_categories", "all_years", "all_ratings", "n_reviews", "n_reviewers",
            "n_eligible", "n_positive", satisfaction_pct().alias("satisfaction_pct"), "avg_word_count",
        )
    )


SCORECARD_CUBE_SQL = with_stages(
    """, counted AS (
  SELECT d.category, CAST(year(DATE '1970-01-01' + CAST(floor(d.unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS review_year, d.overall,
    d.reviewerID, f.review_id IS NOT NULL AS judged, f.word_count
  FROM deduped d LEFT JOIN features f ON f.review_id = d.review_id AND f.category = d.category
)
SELECT category, review_year, overall, grouping(category) = 1 AS all_categories, grouping(review_year) = 1 AS all_years,
  grouping(overall) = 1 AS all_ratings, count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_reviewers,
  count(*) FILTER (judged) AS n_eligible, count(*) FILTER (judged AND overall > 3) AS n_positive,
  CASE WHEN count(*) FILTER (judged) > 0 THEN 100.0::DOUBLE * count(*) FILTER (judged AND overall > 3) / count(*) FILTER (judged) END AS satisfaction_pct,
  avg(word_count) AS avg_word_count
FROM counted GROUP BY CUBE (category, review_year, overall)"""
)


def satisfaction_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether two categories' satisfaction really differs, since a recommendation may rest on calling the gap small.

    Reviews of one product are alike, so products, not reviews, count as
    independent: a category's variance comes from how far each product's
    positive reviews are from the category's share. It is written out as sums
    over products, which makes it one aggregation; pairs are formed from one row per category.
    """
    narrow = with_votes(
        load_category_reviews(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "overall", "helpful")
    ).drop("helpful", "helpful_votes", "helpfulness")
    products = (
        eligible(dedup_reviews(narrow))
        .groupBy("category", "asin")
        .agg(F.count("*").alias("n"), F.count_if(F.col("overall") > 3).alias("p"))
    )
    sums = products.groupBy("category").agg(*[F.expr(f"sum({x})").alias(name) for name, x in (("n", "n"), ("p", "p"), ("pp", "p * p"), ("pn", "p * n"), ("nn", "n * n"))])
    shares = sums.withColumn("s", F.col("p") / F.col("n"))
    variance = F.greatest(F.lit(0.0), F.expr("(pp - 2 * s * pn + s * s * nn) / (double(n) * n)"))
    everyone = shares.agg(F.sort_array(F.collect_list(F.struct("category", "s", variance.alias("v")))).alias("all"))
    pairs = everyone.select("all", F.posexplode("all").alias("at", "a")).select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
    gaps = pairs.select(
        F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b"),
        (100 * F.col("a.s")).alias("satisfaction_a"), (100 * F.col("b.s")).alias("satisfaction_b"),
        (100 * INTERVAL_ERRORS * F.sqrt(F.col("a.v") + F.col("b.v"))).alias("margin_points"),
    ).withColumn("gap_points", F.col("satisfaction_a") - F.col("satisfaction_b"))
    return gaps.select(
        "category_a", "category_b", "satisfaction_a", "satisfaction_b", "gap_points", "margin_points",
        (F.abs("gap_points") > F.col("margin_points")).alias("beyond_chance"),
    )


SATISFACTION_GAP_SQL = with_stages(
    """, products AS (SELECT category, asin, count(*) AS n, count(*) FILTER (overall > 3) AS p FROM eligible GROUP BY category, asin),
shares AS (SELECT category, sum(p)::DOUBLE / sum(n) AS s, sum(n)::DOUBLE AS total FROM products GROUP BY category),
spread AS (SELECT category, s, sum((p - s * n) * (p - s * n)) / (total * total) AS v FROM products JOIN shares USING (category) GROUP BY category, s, total),
gaps AS (
  SELECT a.category AS category_a, b.category AS category_b, 100 * a.s AS satisfaction_a, 100 * b.s AS satisfaction_b,
    100 * a.s - 100 * b.s AS gap_points, 196 * sqrt(a.v + b.v) AS margin_points
  FROM spread a JOIN spread b ON a.category < b.category
)
SELECT *, abs(gap_points) > margin_points AS beyond_chance FROM gaps"""
)
