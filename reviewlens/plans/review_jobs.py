"""Jobs over the per-category review tables.

Each job takes a session and the folder holding the review tables and the
category catalog, and returns a DataFrame; nothing is collected. The SQL
constant beside each job states the same result in DuckDB's dialect over the
same tables; the test suite compares the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.sampling import in_sample
from reviewlens.functions.text import length_bucket, length_bucket_label, tokens
from reviewlens.operators import metrics
from reviewlens.operators.dedup import dedup_audit as _dedup_audit
from reviewlens.operators.dedup import dedup_reviews as _dedup
from reviewlens.operators.dedup import duplicate_key_groups as _duplicate_key_groups
from reviewlens.operators.rows import bind_by_key, dense_index, first_rows, stored_stage
from reviewlens.plans import scorecard as _scorecard
from reviewlens.plans.review_sql import TOKENS_SQL, with_stages
from reviewlens.plans.stages import (
    FEATURE_COLUMNS,
    MIN_VOTES,
    eligible,
    eligible_text,
    is_eligible,
    review_features as _review_features,
    scored_features,
    with_votes,
)
from reviewlens.session import run_dir
from reviewlens.sources.reviews import RAW_COLUMNS, load_category_reviews

# Default sample for a trial run of the word counts: fraction and seed.
SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 20000229


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_category_reviews(spark, tables_dir)


# ---------------------------------------------------------------- loading and dedup


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered review line of every category, tagged with its category."""
    return _raw(spark, tables_dir).select(*RAW_COLUMNS)


LOAD_REVIEWS_SQL = with_stages("SELECT * FROM raw")


def dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review per (category, reviewer, product): the lowest review_id."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "overall")
    return _dedup(raw)


DEDUP_REVIEWS_SQL = with_stages("SELECT category, review_id, reviewerID, asin, overall FROM deduped")


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per category before and after dedup."""
    return _dedup_audit(_raw(spark, tables_dir)).select("category", "n_before", "n_after", "n_duplicates")


DEDUP_AUDIT_SQL = with_stages(
    """SELECT r.category, r.n_before, d.n_after, r.n_before - d.n_after AS n_duplicates
FROM (SELECT category, count(*) AS n_before FROM raw GROUP BY category) r
JOIN (SELECT category, count(*) AS n_after FROM deduped GROUP BY category) d USING (category)"""
)


def duplicate_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer-product keys seen on more than one raw row, with the kept review."""
    return _duplicate_key_groups(_raw(spark, tables_dir)).select(
        "category", "reviewerID", "asin", "n_rows", "n_review_ids", "kept_review_id"
    )


DUPLICATE_KEY_GROUPS_SQL = with_stages(
    """SELECT category, reviewerID, asin, count(*) AS n_rows, count(DISTINCT review_id) AS n_review_ids,
       min(review_id) AS kept_review_id
FROM raw GROUP BY category, reviewerID, asin HAVING count(*) > 1"""
)


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated reviews numbered 1..n by review_id within each category."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin")
    deduped = _dedup(raw).select("category", "review_id")
    return dense_index(deduped, "category", "review_id", bounds_from=raw.select("review_id"))


ROW_INDEX_SQL = with_stages(
    "SELECT category, review_id, row_number() OVER (PARTITION BY category ORDER BY review_id) AS row_index FROM deduped"
)


# ---------------------------------------------------------------- volume and market


def review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated reviews per category: the sales proxy."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin")
    return metrics.review_count(_dedup(raw))


REVIEW_COUNT_SQL = with_stages("SELECT category, count(*) AS n_reviews FROM deduped GROUP BY category")


def distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct reviewers per category: the market-size proxy."""
    return metrics.distinct_reviewers(_raw(spark, tables_dir))


DISTINCT_REVIEWERS_SQL = with_stages(
    "SELECT category, count(DISTINCT reviewerID) AS n_reviewers FROM deduped GROUP BY category"
)


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reviewers per category (relative error about 1%)."""
    return metrics.approx_distinct_reviewers(_raw(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated reviews per star rating."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "overall")
    return metrics.rating_distribution(_dedup(raw))


RATING_DISTRIBUTION_SQL = with_stages(
    "SELECT category, overall, count(*) AS n_reviews FROM deduped GROUP BY category, overall"
)


def ratings_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings most frequent first, with their position."""
    return metrics.ratings_by_frequency(rating_distribution(spark, tables_dir))


RATINGS_BY_FREQUENCY_SQL = with_stages(
    """SELECT category, overall, n_reviews,
       CAST(row_number() OVER (PARTITION BY category ORDER BY n_reviews DESC, overall DESC NULLS LAST) AS INTEGER) AS position
FROM (SELECT category, overall, count(*) AS n_reviews FROM deduped GROUP BY category, overall)"""
)


def rating_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each star rating among deduplicated reviews."""
    return metrics.rating_share(rating_distribution(spark, tables_dir))


RATING_SHARE_SQL = with_stages(
    """SELECT category, overall, n_reviews,
       100.0::DOUBLE * n_reviews / sum(n_reviews) OVER (PARTITION BY category) AS share_pct
FROM (SELECT category, overall, count(*) AS n_reviews FROM deduped GROUP BY category, overall)"""
)


def missing_votes_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated reviews with no vote array."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful")
    return metrics.missing_votes_count(_dedup(raw))


MISSING_VOTES_COUNT_SQL = with_stages(
    "SELECT category, count(*) FILTER (WHERE helpful IS NULL) AS n_missing FROM deduped GROUP BY category"
)


def vote_array_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, short, vote-less and inconsistent vote arrays per category."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful")
    return metrics.vote_array_audit(with_votes(_dedup(raw)))


VOTE_ARRAY_AUDIT_SQL = with_stages(
    """SELECT category, count(*) AS n_reviews,
       count(*) FILTER (WHERE helpful IS NULL) AS n_missing,
       count(*) FILTER (WHERE helpful IS NOT NULL AND len(helpful) < 2) AS n_short,
       count(*) FILTER (WHERE total_votes = 0) AS n_no_votes,
       count(*) FILTER (WHERE helpful_votes > total_votes) AS n_helpful_above_total
FROM scored GROUP BY category"""
)


# ---------------------------------------------------------------- projections and filters


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated reviews narrowed to rating and text."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "overall", "reviewText")
    return _dedup(raw).select("category", "review_id", "overall", "reviewText")


PROJECT_COLUMNS_SQL = with_stages("SELECT category, review_id, overall, reviewText FROM deduped")


def unpack_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helpful and total votes of every deduplicated review."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful")
    return with_votes(_dedup(raw)).select("category", "review_id", "helpful_votes", "total_votes")


UNPACK_VOTES_SQL = with_stages("SELECT category, review_id, helpful_votes, total_votes FROM scored")


def helpfulness_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helpful over total votes per deduplicated review, zero without votes."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful")
    return with_votes(_dedup(raw)).select("category", "review_id", "helpful_votes", "total_votes", "helpfulness")


HELPFULNESS_RATIO_SQL = with_stages(
    "SELECT category, review_id, helpful_votes, total_votes, helpfulness FROM scored"
)


def drop_vote_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored reviews without the raw vote array."""
    raw = _raw(spark, tables_dir).select(
        "category", "review_id", "reviewerID", "asin", "helpful", "overall", "reviewText"
    )
    return (
        with_votes(_dedup(raw))
        .drop("helpful")
        .select(
            "category", "review_id", "reviewerID", "asin", "helpful_votes", "total_votes", "helpfulness",
            "overall", "reviewText",
        )
    )


DROP_VOTE_ARRAY_SQL = with_stages(
    """SELECT category, review_id, reviewerID, asin, helpful_votes, total_votes, helpfulness, overall, reviewText
FROM scored"""
)


def filter_min_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated reviews with more than 10 total votes."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful")
    return eligible(with_votes(_dedup(raw))).select("category", "review_id", "total_votes")


FILTER_MIN_VOTES_SQL = with_stages("SELECT category, review_id, total_votes FROM eligible")


def filter_positive_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible reviews rated above 3 stars."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful", "overall")
    return eligible(with_votes(_dedup(raw))).where(F.col("overall") > 3).select("category", "review_id", "overall")


FILTER_POSITIVE_RATINGS_SQL = with_stages("SELECT category, review_id, overall FROM eligible WHERE overall > 3")


def sample_reviews(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Seeded, repeatable Bernoulli sample of eligible reviews."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful", "overall")
    elig = eligible(with_votes(_dedup(raw)))
    return elig.where(in_sample("review_id", fraction, seed)).select("category", "review_id", "overall")


_SAMPLE_PREDICATE_SQL = (
    f"CAST('0x' || substr(md5(concat('{SAMPLE_SEED}:', review_id)), 1, 8) AS BIGINT) < {int(SAMPLE_FRACTION * 2**32)}"
)

SAMPLE_REVIEWS_SQL = with_stages(f"SELECT category, review_id, overall FROM eligible WHERE {_SAMPLE_PREDICATE_SQL}")


# ---------------------------------------------------------------- per-review features


def review_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes, ratio, rating and word count of every eligible review."""
    return _review_features(_raw(spark, tables_dir))


REVIEW_FEATURES_SQL = with_stages(
    "SELECT category, review_id, helpful_votes, total_votes, helpfulness, overall, word_count FROM features"
)


def bind_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible review's word count attached to its votes by review key."""
    feats = _review_features(_raw(spark, tables_dir))
    votes = feats.select("category", "review_id", "helpfulness")
    counts = feats.select("category", "review_id", "word_count")
    return bind_by_key(votes, counts, ["category", "review_id"])


BIND_COLUMNS_SQL = with_stages("SELECT category, review_id, helpfulness, word_count FROM features")


def materialize_stage(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The feature stage kept once, read back by name, then name and storage released.

    The rows returned stay readable: without the kept copy they are computed
    from the review tables. Without a ``name``, each run takes one of its own,
    and runs in one session do not meet.
    """
    name = name or f"feature_stage_{uuid.uuid4().hex[:12]}"
    with stored_stage(_review_features(_raw(spark, tables_dir)), name) as stage:
        return stage.select(*FEATURE_COLUMNS)


MATERIALIZE_STAGE_SQL = REVIEW_FEATURES_SQL


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """The first six feature rows (lowest review_id) of each category."""
    feats = _review_features(_raw(spark, tables_dir))
    return first_rows(feats, "category", ["review_id"], n)


PREVIEW_ROWS_SQL = with_stages(
    """SELECT category, review_id, helpful_votes, total_votes, helpfulness, overall, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY review_id) AS rk FROM features
) WHERE rk <= 6"""
)


def review_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per eligible review."""
    return _review_features(_raw(spark, tables_dir)).select("category", "review_id", "word_count")


REVIEW_WORD_COUNT_SQL = with_stages("SELECT category, review_id, word_count FROM features")


def cast_to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible review's word count as a double."""
    feats = _review_features(_raw(spark, tables_dir))
    return feats.select("category", "review_id", F.col("word_count").cast("double").alias("word_count"))


CAST_TO_DOUBLE_SQL = with_stages("SELECT category, review_id, CAST(word_count AS DOUBLE) AS word_count FROM features")


def bucketize_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One of ten length buckets per eligible review."""
    feats = _review_features(_raw(spark, tables_dir))
    return feats.select("category", "review_id", "word_count", length_bucket("word_count").alias("bucket"))


_BUCKET_SQL = "CAST(CASE WHEN word_count >= 1801 THEN 9 WHEN word_count >= 1 THEN (word_count - 1) // 200 END AS INTEGER)"
_LABEL_SQL = (
    "CASE WHEN bucket = 9 THEN '1800-Inf' WHEN bucket IS NOT NULL "
    "THEN CAST(bucket * 200 AS VARCHAR) || '-' || CAST(bucket * 200 + 200 AS VARCHAR) END"
)

BUCKETIZE_WORD_COUNT_SQL = with_stages(f"SELECT category, review_id, word_count, {_BUCKET_SQL} AS bucket FROM features")


def label_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length bucket and its label per eligible review."""
    return bucketize_word_count(spark, tables_dir).withColumn("bucket_label", length_bucket_label("bucket"))


LABEL_BUCKETS_SQL = with_stages(
    f"""SELECT category, review_id, word_count, bucket, {_LABEL_SQL} AS bucket_label
FROM (SELECT category, review_id, word_count, {_BUCKET_SQL} AS bucket FROM features)"""
)


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens of each eligible review and their number."""
    text = eligible_text(_raw(spark, tables_dir))
    return text.select(
        "category",
        "review_id",
        tokens("reviewText").alias("tokens"),
    ).withColumn("n_tokens", F.array_size("tokens").cast("bigint"))


TOKENIZE_TEXT_SQL = with_stages(
    f"""SELECT category, review_id, tokens, CAST(len(tokens) AS BIGINT) AS n_tokens
FROM (SELECT category, review_id, {TOKENS_SQL} AS tokens FROM eligible)"""
)


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each eligible review, with its 0-based position."""
    text = eligible_text(_raw(spark, tables_dir))
    return text.select("category", "review_id", F.posexplode(tokens("reviewText")).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int")
    )


EXPLODE_TOKENS_SQL = with_stages(
    f"""SELECT category, review_id, CAST(pos - 1 AS INTEGER) AS pos, tokens[pos] AS token
FROM (SELECT category, review_id, {TOKENS_SQL} AS tokens FROM eligible) e,
     LATERAL (SELECT unnest(range(1, len(e.tokens) + 1)) AS pos)"""
)


def sampled_word_counts(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Word counts of a seeded sample of eligible reviews (the trial run).

    Only sampled reviews keep their text, so no other review's words are counted.
    """
    sampled = in_sample("review_id", fraction, seed)
    raw = _raw(spark, tables_dir).withColumn("reviewText", F.when(sampled, F.col("reviewText")))
    return _review_features(raw).where(sampled).select("category", "review_id", "word_count")


SAMPLED_WORD_COUNTS_SQL = with_stages(
    f"SELECT category, review_id, word_count FROM features WHERE {_SAMPLE_PREDICATE_SQL}"
)


# ---------------------------------------------------------------- per-category metrics


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean helpfulness ratio per star rating over eligible reviews."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful", "overall")
    return metrics.helpfulness_by_rating(eligible(with_votes(_dedup(raw))))


HELPFULNESS_BY_RATING_SQL = with_stages(
    """SELECT category, overall, count(*) AS n_reviews, round(avg(helpfulness), 12) AS avg_helpfulness
FROM eligible GROUP BY category, overall"""
)


def mean_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tokens per eligible review per category."""
    return metrics.mean_word_count(_review_features(_raw(spark, tables_dir)))


MEAN_WORD_COUNT_SQL = with_stages("SELECT category, avg(word_count) AS avg_word_count FROM features GROUP BY category")


def word_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible reviews per 200-word bin, with the category mean as a marker."""
    return metrics.word_count_histogram(_review_features(_raw(spark, tables_dir)))


WORD_COUNT_HISTOGRAM_SQL = with_stages(
    """SELECT category, CAST(ceil((word_count - 100) / 200.0) * 200 AS BIGINT) AS bin_center, count(*) AS n_reviews,
       any_value(m.avg_word_count) AS avg_word_count
FROM features JOIN (SELECT category, avg(word_count) AS avg_word_count FROM features GROUP BY category) m USING (category)
WHERE word_count IS NOT NULL
GROUP BY category, bin_center"""
)


def helpfulness_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean helpfulness per length bucket over eligible reviews."""
    return metrics.helpfulness_by_length(_review_features(_raw(spark, tables_dir)))


HELPFULNESS_BY_LENGTH_SQL = with_stages(
    f"""SELECT category, bucket, {_LABEL_SQL} AS bucket_label, count(*) AS n_reviews,
       round(avg(helpfulness), 12) AS avg_helpfulness
FROM (SELECT *, {_BUCKET_SQL} AS bucket FROM features WHERE word_count IS NOT NULL)
GROUP BY category, bucket"""
)


def positive_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible reviews rated above 3 stars, per category."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful", "overall")
    return metrics.positive_review_count(eligible(with_votes(_dedup(raw))))


POSITIVE_REVIEW_COUNT_SQL = with_stages(
    "SELECT category, count(*) FILTER (WHERE overall > 3) AS n_positive FROM eligible GROUP BY category"
)


def satisfaction_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive eligible reviews as a percentage of eligible reviews."""
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin", "helpful", "overall")
    return metrics.satisfaction_rate(with_votes(_dedup(raw)), is_eligible(MIN_VOTES)).select(
        "category", "n_eligible", "n_positive", "satisfaction_pct"
    )


SATISFACTION_RATE_SQL = with_stages(
    """SELECT category, n_eligible, n_positive,
       CASE WHEN n_eligible > 0 THEN 100.0::DOUBLE * n_positive / n_eligible END AS satisfaction_pct
FROM (SELECT category,
             count(*) FILTER (WHERE total_votes > 10) AS n_eligible,
             count(*) FILTER (WHERE total_votes > 10 AND overall > 3) AS n_positive
      FROM scored GROUP BY category)"""
)


# ---------------------------------------------------------------- the comparison


def category_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: load, dedup, score votes, count words, report the proxies."""
    return _scorecard.category_scorecard(_raw(spark, tables_dir))


SCORECARD_BODY_SQL = """SELECT s.category, s.n_reviews, s.n_reviewers, s.n_eligible, s.n_positive,
       CASE WHEN s.n_eligible > 0 THEN 100.0::DOUBLE * s.n_positive / s.n_eligible END AS satisfaction_pct,
       f.avg_word_count
FROM (SELECT category, count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_reviewers,
             count(*) FILTER (WHERE total_votes > 10) AS n_eligible,
             count(*) FILTER (WHERE total_votes > 10 AND overall > 3) AS n_positive
      FROM scored GROUP BY category) s
LEFT JOIN (SELECT category, avg(word_count) AS avg_word_count FROM features GROUP BY category) f USING (category)"""

CATEGORY_SCORECARD_SQL = with_stages(SCORECARD_BODY_SQL)


def category_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks on each proxy and the recommended category, sales first."""
    return _scorecard.category_recommendation(category_scorecard(spark, tables_dir))


RECOMMENDATION_BODY_SQL = """SELECT category, n_reviews, n_reviewers, satisfaction_pct,
       CAST(rank() OVER (ORDER BY n_reviews DESC) AS INTEGER) AS sales_rank,
       CAST(rank() OVER (ORDER BY n_reviewers DESC) AS INTEGER) AS market_rank,
       CAST(rank() OVER (ORDER BY satisfaction_pct DESC NULLS LAST) AS INTEGER) AS satisfaction_rank,
       CAST(row_number() OVER (ORDER BY n_reviews DESC, n_reviewers DESC, satisfaction_pct DESC NULLS LAST, category)
            AS INTEGER) AS overall_rank,
       row_number() OVER (ORDER BY n_reviews DESC, n_reviewers DESC, satisfaction_pct DESC NULLS LAST, category) = 1
            AS recommended
FROM scorecard"""

CATEGORY_RECOMMENDATION_SQL = with_stages(
    "".join([", scorecard AS (", SCORECARD_BODY_SQL, ")\n", RECOMMENDATION_BODY_SQL])
)


def category_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole per-category study as one long table.

    One row per (category, section, label): review and reviewer counts, the
    rating chart (count and share per rating), mean helpfulness by rating and
    by length bucket, mean length, the length histogram and satisfaction.
    ``n`` holds a count and ``value`` a mean, share or percentage; ``label``
    names the rating, bucket or bin.

    The narrow, text-free deduplicated stage is written once as Parquet below
    the shared checkpoint folder, so lost executors cost no recomputation and
    each of its five readers takes only the columns that it needs.
    """
    path = run_dir(spark, "category-analysis")
    scored_features(_raw(spark, tables_dir)).write.parquet(path)
    feats = spark.read.parquet(path)
    elig = eligible(feats)

    def row(name: str, label: Column, n: Column, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("section"),
            label.cast("string").alias("label"),
            n.cast("bigint").alias("n"),
            value.cast("double").alias("value"),
        )

    none = F.lit(None)
    totals = F.array(
        row("reviews", none, F.col("n_reviews"), none),
        row("reviewers", none, F.col("n_reviewers"), none),
        row("eligible_reviews", none, F.col("n_eligible"), none),
        row("mean_word_count", none, none, F.col("avg_word_count")),
        row("satisfaction", none, F.col("n_positive"), F.col("satisfaction_pct")),
    )

    def section(df: DataFrame, name: str, label: str, value: Column) -> DataFrame:
        return df.select("category", F.inline(F.array(row(name, F.col(label), F.col("n_reviews"), value))))

    shares = metrics.rating_share(metrics.rating_distribution(feats))
    return (
        _scorecard.scorecard_from_features(feats)
        .select("category", F.inline(totals))
        .unionByName(section(shares, "rating_share", "overall", F.col("share_pct")))
        .unionByName(section(metrics.helpfulness_by_rating(elig), "helpfulness_by_rating", "overall", F.col("avg_helpfulness")))
        .unionByName(section(metrics.helpfulness_by_length(elig), "helpfulness_by_length", "bucket_label", F.col("avg_helpfulness")))
        .unionByName(section(metrics.word_count_histogram(elig), "word_count_histogram", "bin_center", none))
    )


CATEGORY_ANALYSIS_SQL = with_stages(
    "".join(
        [
            ", card AS (",
            SCORECARD_BODY_SQL,
            f"""),
dist AS (SELECT category, overall, count(*) AS n_reviews FROM deduped GROUP BY category, overall),
lengths AS (SELECT *, {_BUCKET_SQL} AS bucket FROM features WHERE word_count IS NOT NULL)
SELECT category, 'reviews' AS section, CAST(NULL AS VARCHAR) AS label, n_reviews AS n, CAST(NULL AS DOUBLE) AS value FROM card
UNION ALL SELECT category, 'reviewers', NULL, n_reviewers, NULL FROM card
UNION ALL SELECT category, 'eligible_reviews', NULL, n_eligible, NULL FROM card
UNION ALL SELECT category, 'rating_share', CAST(overall AS VARCHAR), n_reviews,
                 100.0::DOUBLE * n_reviews / sum(n_reviews) OVER (PARTITION BY category) FROM dist
UNION ALL SELECT category, 'helpfulness_by_rating', CAST(overall AS VARCHAR), count(*), round(avg(helpfulness), 12)
          FROM eligible GROUP BY category, overall
UNION ALL SELECT category, 'helpfulness_by_length', {_LABEL_SQL}, count(*), round(avg(helpfulness), 12)
          FROM lengths GROUP BY category, bucket
UNION ALL SELECT category, 'mean_word_count', NULL, NULL, avg_word_count FROM card
UNION ALL SELECT category, 'word_count_histogram', CAST(CAST(ceil((word_count - 100) / 200.0) * 200 AS BIGINT) AS VARCHAR),
                 count(*), NULL
          FROM features WHERE word_count IS NOT NULL GROUP BY category, CAST(ceil((word_count - 100) / 200.0) * 200 AS BIGINT)
UNION ALL SELECT category, 'satisfaction', NULL, n_positive, satisfaction_pct FROM card""",
        ]
    )
)

# ---------------------------------------------------------------- trends and leaders


def reviews_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and review year: reviews, mean rating, eligible and positive reviews.

    Shows whether each proxy grows or shrinks over time. The year is the UTC
    calendar year of the review day (whole days since 1970, so no session time
    zone shifts it); reviews without a day form their own group.
    """
    raw = _raw(spark, tables_dir).select(
        "category", "review_id", "reviewerID", "asin", "helpful", "overall", "unixReviewTime"
    )
    scored = with_votes(_dedup(raw))
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    elig = is_eligible(MIN_VOTES)
    return (
        scored.withColumn("review_year", F.year(day))
        .groupBy("category", "review_year")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.avg("overall").alias("avg_overall"),
            F.count_if(elig).alias("n_eligible"),
            F.count_if(elig & (F.col("overall") > 3)).alias("n_positive"),
        )
        .withColumn("satisfaction_pct", metrics.satisfaction_pct())
    )


REVIEWS_PER_YEAR_SQL = with_stages(
    """SELECT category, review_year, n_reviews, avg_overall, n_eligible, n_positive,
       CASE WHEN n_eligible > 0 THEN 100.0::DOUBLE * n_positive / n_eligible END AS satisfaction_pct
FROM (SELECT category, CAST(year(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS INTEGER) AS review_year,
             count(*) AS n_reviews, avg(overall) AS avg_overall,
             count(*) FILTER (WHERE total_votes > 10) AS n_eligible,
             count(*) FILTER (WHERE total_votes > 10 AND overall > 3) AS n_positive
      FROM scored GROUP BY ALL)"""
)


def top_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most reviewed products of each category, with their reviewers.

    Ranked by deduplicated reviews, ties by product id. Product counts are
    pre-aggregated per task, and the top-n per category is pre-limited per
    task, so a hot product or a category with millions of products never
    lands whole in one task.
    """
    raw = _raw(spark, tables_dir).select("category", "review_id", "reviewerID", "asin")
    # A deduplicated product holds each reviewer once, so counting them needs no distinct.
    per_product = _dedup(raw).groupBy("category", "asin").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("reviewerID").alias("n_reviewers")
    )
    ranked = first_rows(per_product, "category", [F.desc("n_reviews"), F.asc_nulls_last("asin")], n)
    w = Window.partitionBy("category").orderBy(F.desc("n_reviews"), F.asc_nulls_last("asin"))
    return ranked.select(
        "category", F.row_number().over(w).cast("int").alias("rank"), "asin", "n_reviews", "n_reviewers"
    )


TOP_PRODUCTS_SQL = with_stages(
    """SELECT category, rank, asin, n_reviews, n_reviewers FROM (
  SELECT category, asin, count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_reviewers,
         CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, asin ASC NULLS LAST) AS INTEGER) AS rank
  FROM deduped GROUP BY category, asin
) WHERE rank <= 10"""
)


# The query name and reference SQL of every job above, for the checks.
JOBS = {
    "load_category_reviews": (load_reviews, LOAD_REVIEWS_SQL),
    "dedup_reviews": (dedup_reviews, DEDUP_REVIEWS_SQL),
    "dedup_audit": (dedup_audit, DEDUP_AUDIT_SQL),
    "duplicate_key_groups": (duplicate_key_groups, DUPLICATE_KEY_GROUPS_SQL),
    "row_index": (row_index, ROW_INDEX_SQL),
    "review_count": (review_count, REVIEW_COUNT_SQL),
    "distinct_reviewers": (distinct_reviewers, DISTINCT_REVIEWERS_SQL),
    "approx_distinct_reviewers": (approx_distinct_reviewers, None),
    "rating_distribution": (rating_distribution, RATING_DISTRIBUTION_SQL),
    "ratings_by_frequency": (ratings_by_frequency, RATINGS_BY_FREQUENCY_SQL),
    "rating_share": (rating_share, RATING_SHARE_SQL),
    "missing_votes_count": (missing_votes_count, MISSING_VOTES_COUNT_SQL),
    "vote_array_audit": (vote_array_audit, VOTE_ARRAY_AUDIT_SQL),
    "project_columns": (project_columns, PROJECT_COLUMNS_SQL),
    "unpack_votes": (unpack_votes, UNPACK_VOTES_SQL),
    "helpfulness_ratio": (helpfulness_ratio, HELPFULNESS_RATIO_SQL),
    "drop_vote_array": (drop_vote_array, DROP_VOTE_ARRAY_SQL),
    "filter_min_votes": (filter_min_votes, FILTER_MIN_VOTES_SQL),
    "filter_positive_ratings": (filter_positive_ratings, FILTER_POSITIVE_RATINGS_SQL),
    "sample_reviews": (sample_reviews, SAMPLE_REVIEWS_SQL),
    "review_features": (review_features, REVIEW_FEATURES_SQL),
    "bind_columns": (bind_columns, BIND_COLUMNS_SQL),
    "materialize_stage": (materialize_stage, MATERIALIZE_STAGE_SQL),
    "preview_rows": (preview_rows, PREVIEW_ROWS_SQL),
    "review_word_count": (review_word_count, REVIEW_WORD_COUNT_SQL),
    "cast_to_double": (cast_to_double, CAST_TO_DOUBLE_SQL),
    "bucketize_word_count": (bucketize_word_count, BUCKETIZE_WORD_COUNT_SQL),
    "label_buckets": (label_buckets, LABEL_BUCKETS_SQL),
    "tokenize_text": (tokenize_text, TOKENIZE_TEXT_SQL),
    "explode_tokens": (explode_tokens, EXPLODE_TOKENS_SQL),
    "sampled_word_counts": (sampled_word_counts, SAMPLED_WORD_COUNTS_SQL),
    "helpfulness_by_rating": (helpfulness_by_rating, HELPFULNESS_BY_RATING_SQL),
    "mean_word_count": (mean_word_count, MEAN_WORD_COUNT_SQL),
    "word_count_histogram": (word_count_histogram, WORD_COUNT_HISTOGRAM_SQL),
    "helpfulness_by_length": (helpfulness_by_length, HELPFULNESS_BY_LENGTH_SQL),
    "positive_review_count": (positive_review_count, POSITIVE_REVIEW_COUNT_SQL),
    "satisfaction_rate": (satisfaction_rate, SATISFACTION_RATE_SQL),
    "category_scorecard": (category_scorecard, CATEGORY_SCORECARD_SQL),
    "category_recommendation": (category_recommendation, CATEGORY_RECOMMENDATION_SQL),
    "category_analysis": (category_analysis, CATEGORY_ANALYSIS_SQL),
    "reviews_per_year": (reviews_per_year, REVIEWS_PER_YEAR_SQL),
    "top_products": (top_products, TOP_PRODUCTS_SQL),
}

