"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes (spark, docs, tables_dir) and works on all rows that the one
before it kept. A null text counts as empty. Rows are numbered before the first
duplicates are dropped, and the last stage drops the numbers; stages decide about each row by its number,
so rows without a doc_id, or with a repeated one, are judged like all others. Other columns pass unchanged, except
one named ROW_ID and those that the last stage adds; an empty table
gives an empty one. ``run`` writes each stage's result below the session's shared
folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import byte_bpe, decontamination, exact_dedup, quality, simhash
from reviewlens.llm.jobs import GOOD_SCORE, vocabulary_path
from reviewlens.session import run_dir

#: Shorter benchmark items, such as a single "yes", stand in too many clean documents to drop those.
MIN_ITEM_WORDS = 5
#: Column with the number of each row; a table must not have it for another purpose.
ROW_ID = "corpus_row_id"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with stored numbers in the order of their doc_id, null last; as they are if they have numbers."""
    if ROW_ID in docs.columns:
        return docs
    path = f"{run_dir(spark, 'numbered')}/rows"
    # The hash spreads rows with one doc_id, or none, over several tasks.
    order = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    order.withColumn(ROW_ID, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _by_number(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ROW_ID).alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The other rows. The dropped numbers are written first: Spark then knows their size, and shuffles texts only if they are many."""
    path = f"{run_dir(rows.sparkSession, 'dropped')}/rows"
    dropped.select(F.col("doc_id").alias(ROW_ID)).distinct().write.parquet(path)
    return rows.join(rows.sparkSession.read.parquet(path), ROW_ID, "left_anti").select(rows.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(quality.scorer(model)(F.col("text").cast("string")) >= GOOD_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = numbered(spark, docs)
    return _without(rows, exact_dedup.exact_duplicates(_by_number(rows)).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    rows = numbered(spark, docs)
    found = simhash.near_duplicates(_by_number(rows), shingle_words=4, max_bits=4)
    return _without(rows, found.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of a benchmark item of MIN_ITEM_WORDS words or more."""
    rows = numbered(spark, docs)
    items = spark.read.parquet(f"{tables}/benchmark.parquet").where(F.regexp_count("text", F.lit(r"\S+")) >= MIN_ITEM_WORDS)
    found = decontamination.contaminated(_by_number(rows), items)
    return _without(rows, found.select("doc_id").distinct())


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the very text.

    Adds ``token_ids``, ``n_tokens`` and ``round_trip``; columns of these names, and one called ``decoded``, are replaced.
    """
    path = vocabulary_path()
    coded = byte_bpe.with_decoded(byte_bpe.with_token_ids(docs.drop(ROW_ID), path), path)
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.withColumns({"n_tokens": F.size("token_ids"), "round_trip": same}).drop("decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, in order."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
