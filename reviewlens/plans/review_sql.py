"""Reference SQL (DuckDB dialect) for the review stages, shared by the job checks.

Each constant is a complete query over tables registered under their own
names (the three review tables and ``category_catalog``). It states each
definition directly and independently of the Spark plans: dedup by window,
word counts and tokens from string functions.
"""

from __future__ import annotations

# The six separators: space, tab, line feed, vertical tab, form feed, carriage return.
_SEP = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_STRIPPED = f"rtrim(reviewText, {_SEP})"

WORD_COUNT_SQL = f"""CAST(CASE
    WHEN reviewText IS NULL THEN NULL
    WHEN reviewText = '' THEN 1
    WHEN {_STRIPPED} = '' THEN NULL
    ELSE length({_STRIPPED}) - length(regexp_replace({_STRIPPED}, '[' || {_SEP} || ']', '', 'g')) + 1
  END AS BIGINT)"""

TOKENS_SQL = f"""CASE
    WHEN reviewText IS NULL THEN NULL
    WHEN reviewText = '' THEN ['']
    WHEN {_STRIPPED} = '' THEN CAST([] AS VARCHAR[])
    ELSE string_split_regex(lower({_STRIPPED}), '[' || {_SEP} || ']')
  END"""

_FIELDS = "review_id, reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime"


def _category_table(table: str) -> str:
    cols = ", ".join(f"t.{c.strip()}" for c in _FIELDS.split(","))
    return f"SELECT c.category, {cols} FROM {table} t JOIN category_catalog c ON c.review_table = '{table}'"


RAW_SQL = "\n  UNION ALL\n  ".join(
    _category_table(t) for t in ("reviews_movies_tv", "reviews_cds_vinyl", "reviews_kindle")
)

_STAGES_AFTER_RAW = f"""deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY category, reviewerID, asin ORDER BY review_id) AS rn FROM raw
  ) WHERE rn = 1
),
scored AS (
  SELECT *,
    helpful[1] AS helpful_votes,
    helpful[2] AS total_votes,
    CASE WHEN helpful[1] IS NULL OR helpful[2] IS NULL THEN NULL
         WHEN helpful[2] = 0 THEN 0.0::DOUBLE
         ELSE helpful[1]::DOUBLE / helpful[2] END AS helpfulness
  FROM deduped
),
eligible AS (SELECT * FROM scored WHERE total_votes > 10),
features AS (SELECT *, {WORD_COUNT_SQL} AS word_count FROM eligible)
"""


def stages_sql(raw_body: str = RAW_SQL, before: str = "") -> str:
    """The stage CTEs over a given ``raw`` query, after optional earlier CTEs."""
    return f"WITH {before}raw AS (\n  {raw_body}\n),\n" + _STAGES_AFTER_RAW


STAGES_SQL = stages_sql()


def with_stages(body: str) -> str:
    """A full query: the stage CTEs followed by ``body``."""
    return STAGES_SQL + body
