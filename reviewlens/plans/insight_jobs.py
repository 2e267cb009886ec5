"""Jobs that explain the scorecard: what goes with helpfulness and satisfaction, and whether reviewers return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import tokens
from reviewlens.operators import metrics
from reviewlens.operators.dedup import dedup_reviews
from reviewlens.plans.review_sql import TOKENS_SQL, with_stages
from reviewlens.plans.stages import MIN_VOTES, eligible_text, is_eligible, review_features, with_votes
from reviewlens.sources.reviews import load_category_reviews


def helpfulness_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the least-squares fit of helpfulness on star rating and word count.

    Eligible reviews are first reduced to one row per category, rating and
    word count, so everything after that first aggregation handles a table no
    larger than ratings times lengths. Sums are taken around the means, which
    keeps them exact enough at any number of reviews. The fit is not unique,
    and null, when all points (rating, word count) lie on one line.
    """
    used = review_features(load_category_reviews(spark, tables_dir)).where(
        "helpfulness is not null and overall is not null and word_count is not null"
    )
    points = used.groupBy("category", "overall", "word_count").agg(
        F.count("*").alias("n"),
        F.avg("helpfulness").alias("h"),
        (F.var_pop("helpfulness") * F.count("*")).alias("h_within"),
        F.min("helpfulness").alias("h_min"),
        F.max("helpfulness").alias("h_max"),
    )
    category = Window.partitionBy("category")
    point = F.struct("overall", "word_count")

    def off_mean(column: str) -> Column:
        return F.col(column) - F.sum(F.col(column) * F.col("n")).over(category) / F.sum("n").over(category)

    centred = points.select(
        "*",
        off_mean("overall").alias("x"),
        off_mean("word_count").alias("w"),
        off_mean("h").alias("y"),
        F.min(point).over(category).alias("a"),
        F.max(point).over(category).alias("b"),
    )
    off_line = "(overall - a.overall) * (b.word_count - a.word_count) <> (word_count - a.word_count) * (b.overall - a.overall)"
    sums = centred.groupBy("category").agg(
        F.sum("n").alias("n_reviews"),
        *[F.expr(f"sum(n * {p} * {q})").alias(p + q) for p, q in ("xx", "xw", "ww", "xy", "wy")],
        F.expr("sum(h_within + n * y * y)").alias("yy"),
        *[F.expr(f"sum(n * {c}) / sum(n)").alias(f"mean_{c}") for c in ("overall", "word_count", "h")],
        F.expr(f"bool_or({off_line})").alias("unique"),
        F.expr("min(h_min) < max(h_max)").alias("varies"),
    )
    fit = sums.withColumns(
        {
            "rating_effect": F.expr("CASE WHEN unique THEN (xy * ww - wy * xw) / (xx * ww - xw * xw) END"),
            "length_effect": F.expr("CASE WHEN unique THEN (wy * xx - xy * xw) / (xx * ww - xw * xw) END"),
        }
    )
    return fit.selectExpr(
        "category",
        "n_reviews",
        "mean_h - rating_effect * mean_overall - length_effect * mean_word_count AS intercept",
        "rating_effect",
        "length_effect",
        "CASE WHEN varies THEN (rating_effect * xy + length_effect * wy) / yy END AS r_squared",
    )


HELPFULNESS_DRIVERS_SQL = with_stages(
    """, used AS (SELECT category, helpfulness AS y, overall AS x, CAST(word_count AS DOUBLE) AS w FROM features
  WHERE helpfulness IS NOT NULL AND overall IS NOT NULL AND word_count IS NOT NULL),
moments AS (
  SELECT category, count(*) AS n_reviews, avg(x) AS mx, avg(w) AS mw, avg(y) AS my, var_pop(x) AS xx, var_pop(w) AS ww,
    var_pop(y) AS yy, covar_pop(x, w) AS xw, covar_pop(x, y) AS xy, covar_pop(w, y) AS wy, min(y) < max(y) AS varies
  FROM used GROUP BY category
),
fit AS (
  SELECT *, CASE WHEN solvable THEN (xy * ww - wy * xw) / (xx * ww - xw * xw) END AS bx,
    CASE WHEN solvable THEN (wy * xx - xy * xw) / (xx * ww - xw * xw) END AS bw
  FROM (SELECT *, xx * ww - xw * xw > 1e-10 * xx * ww AS solvable FROM moments)
)
SELECT category, n_reviews, my - bx * mx - bw * mw AS intercept, bx AS rating_effect, bw AS length_effect,
  CASE WHEN varies THEN (bx * xy + bw * wy) / yy END AS r_squared
FROM fit"""
)


def satisfaction_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and word, how satisfied the eligible reviews are that contain it.

    ``lift`` compares them with all eligible reviews of the category, with or
    without text. A review's repeated words are dropped before its words
    become rows, and common words are counted within each task first.
    """
    raw = load_category_reviews(spark, tables_dir)
    words = F.array_distinct(F.filter(tokens("reviewText"), lambda word: word != ""))
    per_word = (
        eligible_text(raw)
        .select("category", "overall", F.explode(words).alias("word"))
        .groupBy("category", "word")
        .agg(F.count("*").alias("n_reviews"), F.count_if(F.col("overall") > 3).alias("n_positive"))
        .withColumn("satisfaction_pct", metrics.satisfaction_pct("n_positive", "n_reviews"))
    )
    votes = with_votes(dedup_reviews(raw.select("category", "review_id", "reviewerID", "asin", "helpful", "overall")))
    overall = metrics.satisfaction_rate(votes, is_eligible(MIN_VOTES)).select(
        "category", F.col("satisfaction_pct").alias("category_pct")
    )
    lift = F.when(F.col("category_pct") > 0, F.col("satisfaction_pct") / F.col("category_pct"))
    return per_word.join(overall, "category").withColumn("lift", lift).drop("category_pct")


SATISFACTION_WORDS_SQL = with_stages(
    f""", totals AS (SELECT category, 100.0::DOUBLE * count(*) FILTER (WHERE overall > 3) / count(*) AS pct FROM eligible GROUP BY category),
words AS (
  SELECT DISTINCT category, review_id, overall, word
  FROM (SELECT category, review_id, overall, unnest({TOKENS_SQL}) AS word FROM eligible) WHERE word <> ''
),
counts AS (
  SELECT category, word, count(*) AS n_reviews, count(*) FILTER (WHERE overall > 3) AS n_positive FROM words GROUP BY category, word
)
SELECT category, word, n_reviews, n_positive, 100.0::DOUBLE * n_positive / n_reviews AS satisfaction_pct,
  CASE WHEN pct > 0 THEN 100.0::DOUBLE * n_positive / n_reviews / pct END AS lift
FROM counts JOIN totals USING (category)"""
)


def reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and first year of its reviewers, how many of them review in each later year.

    Every reviewer becomes one row with the set of years in which they wrote,
    so the largest group that a task holds is one reviewer's years.
    """
    raw = load_category_reviews(spark, tables_dir)
    reviews = dedup_reviews(raw.select("category", "review_id", "reviewerID", "asin", "unixReviewTime"))
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    reviewers = (
        reviews.where("reviewerID is not null and unixReviewTime is not null")
        .groupBy("category", "reviewerID")
        .agg(F.collect_set(F.year(day)).alias("years"))
    )
    active = (
        reviewers.select("category", F.array_min("years").alias("cohort_year"), F.explode("years").alias("active_year"))
        .groupBy("category", "cohort_year", "active_year")
        .agg(F.count("*").alias("n_active"))
    )
    # All of a cohort is active in its first year.
    first_year = F.when(F.col("active_year") == F.col("cohort_year"), F.col("n_active"))
    size = F.max(first_year).over(Window.partitionBy("category", "cohort_year"))
    return active.select(
        "category", "cohort_year", "active_year", size.alias("cohort_size"), "n_active",
        (F.lit(100.0) * F.col("n_active") / size).alias("retention_pct"),
    )


REVIEWER_RETENTION_SQL = with_stages(
    """, used AS (
  SELECT category, reviewerID, CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS active_year
  FROM deduped WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL
),
cohorts AS (SELECT category, reviewerID, min(active_year) AS cohort_year FROM used GROUP BY category, reviewerID),
sizes AS (SELECT category, cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY category, cohort_year)
SELECT category, cohort_year, active_year, any_value(cohort_size) AS cohort_size, count(DISTINCT reviewerID) AS n_active,
  100.0::DOUBLE * count(DISTINCT reviewerID) / any_value(cohort_size) AS retention_pct
FROM used JOIN cohorts USING (category, reviewerID) JOIN sizes USING (category, cohort_year)
GROUP BY category, cohort_year, active_year"""
)
