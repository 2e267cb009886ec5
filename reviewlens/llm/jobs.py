"""The corpus operators applied to the tables of a folder; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    importance,
    licenses,
    minhash,
    periodic_runs,
    pii,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
)

#: Score from which a document counts as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the fixed shapes, their digest, all spans, and ``start:end:cost`` of each credential value."""
    found = secret_scan.secrets(_table(spark, tables, "documents"), vocabulary_path())
    fixed = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.KINDS))
    return found.select(
        "doc_id",
        *[_of_kind("secrets", kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(_written(fixed), 256).alias("base_sha256"),
        _written(F.col("secrets")).alias("spans"),
        F.array_join(F.transform("credentials", lambda c: F.concat_ws(":", c["start"], c["end"], F.round(c["cost"], 2))), ",").alias("guess_costs"),
    )


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the best aligned span."""
    return decontamination.contaminated(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encode_and_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    path = vocabulary_path()
    coded = byte_bpe.with_decoded(byte_bpe.with_token_ids(_table(spark, tables, "documents"), path), path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the one of its group of equal texts that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables, "documents"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many an earlier one already holds in passages of 50 words, and the rest's digest."""
    found = substring_dedup.without_repeats(_table(spark, tables, "documents"), window_words=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a fifth of the labels, chosen by the id's checksum, is never learned from."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality.score(docs, quality.train(docs, labels.where(~held_out)))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"), "main_passage"
    )


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that every document mentions: places of the base phrases, labels and a score."""
    found = licenses.licenses(_table(spark, tables, "documents"))
    start = F.transform("base", lambda b: b["start"].cast("bigint"))
    base = F.transform("base", lambda b: b["label"])
    more = F.transform("found", lambda b: b["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        "score",
    )


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts of the fixed shapes, their digest, and all spans."""
    found = pii.personal_data(_table(spark, tables, "documents"))
    return found.select(
        "doc_id",
        *[_of_kind("base", kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("base", "found"))).alias("spans"),
    )


def draw_benchmark_like(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the longer documents, drawn so that their words resemble those of the benchmark."""
    found = importance.resample(
        _table(spark, tables, "documents"), _table(spark, tables, "benchmark"), longest=1, n_buckets=10_000, percent=10, min_words=20, seed=2024
    )
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def describe_periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every row of ``docs``: how many, the one said most often, and digests of all runs and of the collapsed text."""

    def said_more(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]  # the ratios, without rounding
        return F.when(best["period"].isNull() | more, run).otherwise(best)

    found = periodic_runs.periodic_runs(docs, min_words=24)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.aggregate("runs", none, said_more)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def group_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of documents that have at least 80 % of their two-word shingles in common."""
    found = minhash.near_duplicates(_table(spark, tables, "documents"), shingle_words=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
