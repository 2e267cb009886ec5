"""Column builders: pure expressions on one row, all JVM-side Spark functions."""

from reviewlens.functions.sampling import in_sample, sample_draw
from reviewlens.functions.text import (
    LENGTH_LABELS,
    LENGTH_SPLITS,
    bin_center,
    length_bucket,
    length_bucket_label,
    tokens,
    word_count,
)
from reviewlens.functions.votes import helpful_votes, helpfulness, total_votes

__all__ = [
    "LENGTH_LABELS",
    "LENGTH_SPLITS",
    "bin_center",
    "helpful_votes",
    "helpfulness",
    "in_sample",
    "length_bucket",
    "length_bucket_label",
    "sample_draw",
    "tokens",
    "total_votes",
    "word_count",
]
