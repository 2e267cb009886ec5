"""Row utilities: dense numbering, first rows per group, keyed binding, named stages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def dense_index(
    df: DataFrame,
    group: str,
    order: str,
    out: str = "row_index",
    n_ranges: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Number rows ``1..n`` without gaps within ``group``, in ascending ``order``.

    ``order`` must be a number, unique within a group. A window over a whole
    group would put the group in one task, and ``monotonically_increasing_id``
    leaves gaps. Instead the span between the smallest and the largest key is
    cut into equal ranges; rows are numbered within each (group, range) by a
    window, and each range gets the number of rows before it. A hot group is
    spread over all ranges. Numbering is right however the keys are spread;
    evenly spread ones also balance the ranges.

    The two ends may come from a cheaper frame that holds the same keys or
    more (``bounds_from``, e.g. the raw rows before dedup, which saves
    computing ``df`` twice).
    """
    if n_ranges is None:
        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = bounds_from if bounds_from is not None else df
    low, high = source.agg(F.min(order), F.max(order)).first()
    rng = "__range"
    if low is None or low == high:
        ranged = df.withColumn(rng, F.lit(0).cast("bigint"))
    else:
        ranged = df.withColumn(rng, F.width_bucket(F.col(order), F.lit(float(low)), F.lit(float(high)), F.lit(max(1, n_ranges))))
    within = ranged.withColumn("__pos", F.row_number().over(Window.partitionBy(group, rng).orderBy(order)))
    sizes = ranged.groupBy(group, rng).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy(rng).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return (
        within.join(offsets, [group, rng])
        .withColumn(out, (F.col("__offset") + F.col("__pos")).cast("bigint"))
        .drop(rng, "__pos", "__offset")
    )


def first_rows(df: DataFrame, group: str, order: Sequence[str | Column], n: int = 6) -> DataFrame:
    """The first ``n`` rows of every group in ``order`` (all rows if fewer).

    Planned as a partial top-n inside each map task, then a final top-n.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n).drop("__rank")


def bind_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Put two tables side by side by key, never by row position.

    A left join keeps every left row; the key must be unique on the right.
    """
    return left.join(right, list(keys), "left")


@contextmanager
def stored_stage(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Keep a stage under a name for several reports, then release name and storage.

    The stage is computed once, kept in the executors' memory and on their
    disks, and registered as a temporary view; inside the block
    ``spark.table(name)`` reads it back. Parts that a lost executor held are
    computed again. Rows that are still read after the block come from the
    stage's own inputs. A name that is taken raises an error.
    """
    spark: SparkSession = df.sparkSession
    df.createTempView(name)
    try:
        df.persist().count()
        yield spark.table(name)
    finally:
        df.unpersist()
        spark.catalog.dropTempView(name)
