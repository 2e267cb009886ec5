"""Repeatable Bernoulli sampling decided by a seed and a row key alone.

``DataFrame.sample`` draws per partition, so the same seed picks different
rows when the partitioning changes. Here each row's draw is a hash of the seed
and its key: the first 32 bits of ``md5("<seed>:<key>")``. A row is kept when
its draw is below ``fraction * 2^32``, so every row is kept independently with
probability ``fraction`` and the choice never depends on the layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_draw(key: str | Column, seed: int) -> Column:
    """Uniform 32-bit draw in ``[0, 2^32)`` from the seed and the key."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_sample(key: str | Column, fraction: float, seed: int) -> Column:
    """True for the rows of a seeded sample with the given fraction."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    threshold = int(fraction * 2**32)
    return sample_draw(key, seed) < F.lit(threshold)
