"""Tokens, word counts, buckets and bins against worked examples and Spark ML."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import Bucketizer, Tokenizer
from pyspark.sql import functions as F

from reviewlens.functions.text import LENGTH_SPLITS, bin_center, length_bucket, length_bucket_label, tokens, word_count

TOKEN_CASES = [
    ("Hi, there!", ["hi,", "there!"], 2),
    ("end.Next", ["end.next"], 1),
    ("a  b", ["a", "", "b"], 3),
    (" a", ["", "a"], 2),
    ("a \n ", ["a"], 1),
    ("a\r\nb", ["a", "", "b"], 3),
    ("a\u000bb", ["a", "b"], 2),
    ("a b", ["a b"], 1),
    ("", [""], 1),
    ("  ", [], None),
    (None, None, None),
    ("\tÉté　Ünïcode  😀", ["", "été　ünïcode", "", "😀"], 4),
]


def test_tokens_and_word_counts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "reviewText string")
    got = df.select("reviewText", tokens("reviewText").alias("t"), word_count("reviewText").alias("n")).collect()
    for (text, want_tokens, want_n), row in zip(TOKEN_CASES, got):
        assert row["reviewText"] == text
        assert row["t"] == want_tokens, text
        assert row["n"] == want_n, text


def _random_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = ["a", "B", "z", ".", ",", "!", " ", "  ", "\t", "\n", "\r\n", "\u000b", "\f", " ", "　", "É", "ß", "😀"]
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_tokens_match_spark_ml_tokenizer(spark):
    texts = _random_texts(3000, 7)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, reviewText string")
    ml = Tokenizer(inputCol="reviewText", outputCol="ml").transform(df)
    out = ml.select("id", "ml", tokens("reviewText").alias("ours"), word_count("reviewText").alias("n")).collect()
    for row in out:
        assert row["ours"] == row["ml"], texts[row["id"]]
        # A count of exploded tokens: an empty token list gives no count at all.
        assert row["n"] == (len(row["ml"]) or None)


def test_explode_count_equals_word_count(spark):
    texts = _random_texts(500, 11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, reviewText string")
    exploded = df.select("id", F.explode(tokens("reviewText"))).groupBy("id").count()
    counted = df.select("id", word_count("reviewText").alias("n")).where("n is not null")
    assert sorted(map(tuple, exploded.collect())) == sorted(map(tuple, counted.collect()))


BUCKET_CASES = [
    (1, 0, "0-200", 0),
    (100, 0, "0-200", 0),
    (101, 0, "0-200", 200),
    (200, 0, "0-200", 200),
    (201, 1, "200-400", 200),
    (301, 1, "200-400", 400),
    (1800, 8, "1600-1800", 1800),
    (1801, 9, "1800-Inf", 1800),
    (20000, 9, "1800-Inf", 20000),
    (None, None, None, None),
]


def test_buckets_labels_and_bins(spark):
    df = spark.createDataFrame([(w,) for w, *_ in BUCKET_CASES], "word_count bigint")
    got = df.select(
        length_bucket("word_count").alias("b"),
        length_bucket_label(length_bucket("word_count")).alias("l"),
        bin_center("word_count").alias("c"),
    ).collect()
    for (w, b, label, center), row in zip(BUCKET_CASES, got):
        assert (row["b"], row["l"], row["c"]) == (b, label, center), w


def test_buckets_match_spark_ml_bucketizer(spark):
    values = list(range(1, 2500)) + [5000, 19999, 20000]
    df = spark.createDataFrame([(v, float(v)) for v in values], "word_count bigint, x double")
    splits = [float(s) for s in LENGTH_SPLITS]
    ml = Bucketizer(splits=splits, inputCol="x", outputCol="ml").transform(df)
    bad = ml.where(F.col("ml").cast("int") != length_bucket("word_count")).count()
    assert bad == 0


@pytest.mark.parametrize("bucket", range(10))
def test_every_label_follows_its_number(spark, bucket):
    label = spark.range(1).select(length_bucket_label(F.lit(bucket)).alias("l")).first()["l"]
    assert label == ("1800-Inf" if bucket == 9 else f"{bucket * 200}-{bucket * 200 + 200}")
