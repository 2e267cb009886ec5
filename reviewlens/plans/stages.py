"""The stages every review job passes through.

::

    raw ──dedup──> deduped ──unpack votes──> scored ──votes > 10──> eligible ──count words──> features

Dedup always runs before the vote filter: a key's survivor is its lowest
``review_id`` row, and only then does that row's own vote count decide whether
it is eligible. Filtering first would let a later re-post survive.

The feature builders move per-row work in front of the dedup shuffle. The
vote array is unpacked and the words are counted on every raw row, and text is
only kept (or counted) where that row's own total is above the threshold. The
shuffle then carries a few numbers per row instead of review bodies; since a
survivor keeps its own columns, the result is the same as counting after
dedup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import word_count
from reviewlens.functions.votes import helpful_votes, helpfulness, total_votes
from reviewlens.operators.dedup import dedup_reviews

# Reviews need strictly more votes than this to be judged (exactly 10 is not enough).
MIN_VOTES = 10

FEATURE_COLUMNS = (
    "category",
    "review_id",
    "helpful_votes",
    "total_votes",
    "helpfulness",
    "overall",
    "word_count",
)


def with_votes(df: DataFrame, helpful: str = "helpful") -> DataFrame:
    """Add ``helpful_votes``, ``total_votes`` and ``helpfulness`` from the vote array."""
    return df.withColumns(
        {"helpful_votes": helpful_votes(helpful), "total_votes": total_votes(helpful)}
    ).withColumn("helpfulness", helpfulness("helpful_votes", "total_votes"))


def is_eligible(min_votes: int = MIN_VOTES) -> Column:
    """More than ``min_votes`` total votes; a missing total is not eligible."""
    return F.coalesce(F.col("total_votes") > F.lit(min_votes), F.lit(False))


def eligible(scored: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Scored reviews with more than ``min_votes`` total votes."""
    return scored.where(is_eligible(min_votes))


def scored_reviews(raw: DataFrame) -> DataFrame:
    """Deduplicated reviews with their votes unpacked."""
    return with_votes(dedup_reviews(raw))


def feature_rows(raw: DataFrame, min_votes: int = MIN_VOTES, keep_text: bool = False, extra: tuple = ()) -> DataFrame:
    """Narrow per-row features of raw rows, before any dedup.

    Key, ``review_id``, ``overall``, the vote columns and ``word_count``,
    counted only where the row's own total makes it eligible (plus that
    text when ``keep_text``, and any ``extra`` columns carried along).
    """
    pre = with_votes(raw.select("category", "review_id", "reviewerID", "asin", "overall", "helpful", "reviewText", *extra))
    guarded_text = F.when(is_eligible(min_votes), F.col("reviewText"))
    cols = {"word_count": word_count(guarded_text)}
    if keep_text:
        cols["reviewText"] = guarded_text
    pre = pre.withColumns(cols)
    keep = [
        "category",
        "review_id",
        "reviewerID",
        "asin",
        "overall",
        "helpful_votes",
        "total_votes",
        "helpfulness",
        "word_count",
    ] + (["reviewText"] if keep_text else []) + list(extra)
    return pre.select(*keep)


def scored_features(raw: DataFrame, min_votes: int = MIN_VOTES, keep_text: bool = False) -> DataFrame:
    """Deduplicated, scored reviews with ``word_count`` filled on eligible rows only.

    Columns: key, ``review_id``, ``overall``, the vote columns and
    ``word_count`` (plus ``reviewText`` of eligible rows when ``keep_text``).
    Words are counted before the dedup shuffle, guarded by the row's own vote
    condition, so no review body crosses the network.
    """
    return dedup_reviews(feature_rows(raw, min_votes, keep_text))


def review_features(raw: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Per-review table of votes, ratio, rating and word count for eligible reviews.

    Reviews without any token (null or separator-only text) stay, with a null
    ``word_count``.
    """
    return eligible(scored_features(raw, min_votes), min_votes).select(*FEATURE_COLUMNS)


def eligible_text(raw: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Eligible reviews with their text: ``category, review_id, overall, reviewText``.

    Only text of rows that can be eligible enters the dedup shuffle.
    """
    feats = scored_features(raw, min_votes, keep_text=True)
    return eligible(feats, min_votes).select("category", "review_id", "overall", "helpfulness", "word_count", "reviewText")
