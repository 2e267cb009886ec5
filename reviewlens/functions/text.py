"""Review length: tokens, word counts, length buckets and histogram bins.

A token is what Spark ML's ``Tokenizer`` yields: the text lower-cased and split
at every single one of the six characters Java's ``\\s`` matches, with empty
pieces kept except at the end. These builders compute the same result with
plain string functions, so no ML transformer (an opaque UDF) sits in the plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six separator characters: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\u000b\f\r"
_SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Lower bounds of the ten review-length buckets (words), closed on the left, and their labels.
LENGTH_SPLITS = (1, 201, 401, 601, 801, 1001, 1201, 1401, 1601, 1801, math.inf)
LENGTH_LABELS = (
    "0-200",
    "200-400",
    "400-600",
    "600-800",
    "800-1000",
    "1000-1200",
    "1200-1400",
    "1400-1600",
    "1600-1800",
    "1800-Inf",
)

# Width of a histogram bin in words; bins are centred on multiples of it.
HISTOGRAM_BIN_WIDTH = 200


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(text: Column) -> Column:
    return F.rtrim(text, F.lit(SEPARATORS))


def tokens(text: str | Column = "reviewText") -> Column:
    """Token array of a text: null for null, ``[""]`` for ``""``, ``[]`` for separators only."""
    t = _col(text)
    s = _stripped(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .when(s == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.lower(s), _SEPARATOR_CLASS, -1))
    )


def word_count(text: str | Column = "reviewText") -> Column:
    """Number of tokens, counted without building the array.

    Null for null text and for text made only of separators (such a review has
    no token to count), 1 for the empty string, otherwise one more than the
    separators left after stripping trailing ones. The separators are
    counted in one pass, with no token strings built (measured faster than
    splitting, and much faster than deleting them with ``translate``).
    """
    t = _col(text)
    s = _stripped(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("bigint"))
        .when(t == "", F.lit(1).cast("bigint"))
        .when(s == "", F.lit(None).cast("bigint"))
        .otherwise((F.regexp_count(s, F.lit(_SEPARATOR_CLASS)) + 1).cast("bigint"))
    )


def length_bucket(words: str | Column = "word_count", splits: tuple = LENGTH_SPLITS) -> Column:
    """Index ``i`` of the bucket with ``splits[i] <= words < splits[i + 1]``; null outside."""
    w = _col(words)
    expr = None
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        cond = w >= F.lit(lo)
        if not math.isinf(hi):
            cond = cond & (w < F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def length_bucket_label(bucket: str | Column = "bucket", labels: tuple = LENGTH_LABELS) -> Column:
    """Name of a bucket index, by number, whether or not the bucket is empty.

    The null check is explicit: ``element_at`` over a literal array has been
    seen to return the last element for a null index.
    """
    b = _col(bucket)
    return F.when(b.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in labels]), b + 1))


def bin_center(words: str | Column = "word_count", width: int = HISTOGRAM_BIN_WIDTH) -> Column:
    """Multiple ``c`` of ``width`` with ``c - width/2 < words <= c + width/2``."""
    w = _col(words)
    half = width // 2
    return (F.ceil((w - F.lit(half)) / F.lit(width)) * F.lit(width)).cast("bigint")
