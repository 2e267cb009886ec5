"""Per-category aggregates of the review stages.

All are hash aggregates with a map-side partial step, so a hot category,
product or reviewer is pre-aggregated inside each task before any shuffle.
Reports over the small aggregated tables (ranks, shares, means per category)
use windows over those few rows, never over review-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import bin_center, length_bucket, length_bucket_label

# Decimal places kept for means of ratios: well above any reporting need, and
# enough to hide the last-bit noise of a floating-point sum whose order
# depends on the partitioning.
RATIO_DIGITS = 12


def review_count(deduped: DataFrame) -> DataFrame:
    """Deduplicated reviews per category (the sales proxy)."""
    return deduped.groupBy("category").agg(F.count(F.lit(1)).alias("n_reviews"))


def distinct_reviewers(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null reviewers per category (the market proxy).

    Dedup keeps one row of every (reviewer, product) key, so every reviewer of
    the raw rows survives it: the count over raw rows equals the count over
    deduplicated rows, and this saves the dedup shuffle.
    """
    return df.groupBy("category").agg(F.count_distinct("reviewerID").alias("n_reviewers"))


def approx_distinct_reviewers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per category.

    The sketch is merged map-side, so the shuffle carries one small sketch per
    task and category instead of the reviewer ids.
    """
    return df.groupBy("category").agg(
        F.approx_count_distinct("reviewerID", rsd).cast("bigint").alias("n_reviewers_approx")
    )


def rating_distribution(deduped: DataFrame) -> DataFrame:
    """Reviews per star rating per category; a null rating is its own group."""
    return deduped.groupBy("category", "overall").agg(F.count(F.lit(1)).alias("n_reviews"))


def ratings_by_frequency(distribution: DataFrame) -> DataFrame:
    """Ratings ordered most frequent first, ties by higher rating, with the 1-based position."""
    w = Window.partitionBy("category").orderBy(F.desc("n_reviews"), F.desc_nulls_last("overall"))
    return distribution.withColumn("position", F.row_number().over(w).cast("int"))


def rating_share(distribution: DataFrame) -> DataFrame:
    """Percentage of each rating among the category's deduplicated reviews."""
    total = F.sum("n_reviews").over(Window.partitionBy("category"))
    return distribution.withColumn("share_pct", F.lit(100.0) * F.col("n_reviews") / total)


def missing_votes_count(deduped: DataFrame) -> DataFrame:
    """Deduplicated reviews whose vote array is null (empty or short arrays are present)."""
    return deduped.groupBy("category").agg(F.count_if(F.col("helpful").isNull()).alias("n_missing"))


def vote_array_audit(scored: DataFrame) -> DataFrame:
    """Vote arrays per category: missing, shorter than two, no votes, helpful above total."""
    h = F.col("helpful")
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(h.isNull()).alias("n_missing"),
        F.count_if(h.isNotNull() & (F.size(h) < 2)).alias("n_short"),
        F.count_if(F.col("total_votes") == 0).alias("n_no_votes"),
        F.count_if(F.col("helpful_votes") > F.col("total_votes")).alias("n_helpful_above_total"),
    )


def helpfulness_by_rating(eligible: DataFrame) -> DataFrame:
    """Mean helpfulness ratio per rating: a mean of ratios, not pooled votes."""
    return eligible.groupBy("category", "overall").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.round(F.avg("helpfulness"), RATIO_DIGITS).alias("avg_helpfulness"),
    )


def mean_word_count(features: DataFrame) -> DataFrame:
    """Mean tokens per eligible review per category, over reviews that have tokens."""
    return features.groupBy("category").agg(F.avg("word_count").alias("avg_word_count"))


def word_count_histogram(features: DataFrame) -> DataFrame:
    """Reviews per 200-word bin, with the category's mean length on every row.

    Bins and the mean come out of one aggregation: per-bin counts and word
    sums, then a window over the few bin rows of each category.
    """
    per_bin = (
        features.where(F.col("word_count").isNotNull())
        .groupBy("category", bin_center("word_count").alias("bin_center"))
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("word_count").alias("_words"))
    )
    cat = Window.partitionBy("category")
    return per_bin.select(
        "category",
        "bin_center",
        "n_reviews",
        (F.sum("_words").over(cat) / F.sum("n_reviews").over(cat)).alias("avg_word_count"),
    )


def helpfulness_by_length(features: DataFrame) -> DataFrame:
    """Mean helpfulness per length bucket over eligible reviews that have tokens."""
    return (
        features.where(F.col("word_count").isNotNull())
        .withColumn("bucket", length_bucket("word_count"))
        .groupBy("category", "bucket")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.round(F.avg("helpfulness"), RATIO_DIGITS).alias("avg_helpfulness"),
        )
        .select("category", "bucket", length_bucket_label("bucket").alias("bucket_label"), "n_reviews", "avg_helpfulness")
    )


def positive_review_count(eligible: DataFrame) -> DataFrame:
    """Eligible reviews rated above 3 stars (a null rating is not positive)."""
    return eligible.groupBy("category").agg(F.count_if(F.col("overall") > 3).alias("n_positive"))


def satisfaction_pct(n_positive: str = "n_positive", n_eligible: str = "n_eligible"):
    """Positive reviews as a percentage of eligible ones; null without eligible reviews."""
    return F.when(F.col(n_eligible) > 0, F.lit(100.0) * F.col(n_positive) / F.col(n_eligible))


def satisfaction_rate(scored: DataFrame, eligible_flag) -> DataFrame:
    """Eligible and positive counts per category and their ratio.

    Conditional counts over all deduplicated rows keep a category that has no
    eligible review, with a null percentage.
    """
    return (
        scored.groupBy("category")
        .agg(
            F.count_if(eligible_flag).alias("n_eligible"),
            F.count_if(eligible_flag & (F.col("overall") > 3)).alias("n_positive"),
        )
        .withColumn("satisfaction_pct", satisfaction_pct())
    )
