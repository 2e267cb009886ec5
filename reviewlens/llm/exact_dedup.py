"""Exact duplicates: texts that are equal but for ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import run_dir

_SPACES = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _SPACES, "")


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the row of its group that stays.

    Texts are equal when identical after their ASCII white space is deleted;
    null counts as empty. Of equal texts the one with the most characters
    stays, then the one with the smallest doc_id (a null doc_id comes last).

    Rows are grouped by a 128-bit ``content_hash`` and the texts behind each hash are compared
    byte by byte: every map task sends one copy of a text, however often it holds it,
    and a hash left with several different texts is a collision, whose rows
    are then grouped by the text itself. All other rows travel without their text. Groups are
    written before rows look them up: a join of two shuffled tables lets Spark
    split the rows of a large group between tasks.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row. Rows that repeat the doc_id that stays are all marked as kept.
    Other columns are not read; an empty table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "exact-duplicates")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.length(text).alias("n_chars"), without_spaces(text).alias("plain"))
    texts = texts.withColumn("hash", content_hash(F.col("plain")))
    rows = written(texts.select("doc_id", "n_chars", "hash", F.sha2("plain", 256).alias("text_sha256")), "rows")
    different = texts.select("hash", "plain").distinct()
    collisions = written(different.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "collisions")

    # Only rows of a collision need their text to find their group.
    told_apart = texts.join(collisions, "hash", "left_semi").select(
        "doc_id", "n_chars", "hash", F.sha2("plain", 256).alias("text_sha256"), "plain"
    )
    alone = rows.join(collisions, "hash", "left_anti").withColumn("plain", F.lit(""))
    keyed = alone.unionByName(told_apart)
    best = F.struct(F.col("n_chars"), F.col("doc_id").isNotNull(), -F.col("doc_id"))
    groups = written(
        keyed.groupBy("hash", "plain").agg(F.max_by("doc_id", best).alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    return keyed.join(groups, ["hash", "plain"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
