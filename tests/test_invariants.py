"""Laws the jobs must keep whatever the data and the partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.dedup import dedup_reviews
from reviewlens.operators.rows import dense_index
from reviewlens.plans import review_jobs as J
from reviewlens.sources.reviews import load_category_reviews
from tests.conftest import data_dir, rows_of

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_is_idempotent(spark, folder):
    raw = load_category_reviews(spark, data_dir(folder))
    once = dedup_reviews(raw)
    assert rows_of(dedup_reviews(once)) == rows_of(once)


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_add_up(spark, folder):
    tables = data_dir(folder)
    n = {r["category"]: r["n_reviews"] for r in J.review_count(spark, tables).collect()}
    dist = J.rating_distribution(spark, tables).groupBy("category").agg(F.sum("n_reviews").alias("s")).collect()
    assert {r["category"]: r["s"] for r in dist} == n
    share = J.rating_share(spark, tables).groupBy("category").agg(F.sum("share_pct").alias("s")).collect()
    assert all(math.isclose(r["s"], 100.0) for r in share)
    audit = {r["category"]: r["n_duplicates"] for r in J.dedup_audit(spark, tables).collect()}
    groups = J.duplicate_key_groups(spark, tables).groupBy("category").agg(F.sum(F.col("n_rows") - 1).alias("d"))
    assert {r["category"]: r["d"] for r in groups.collect()} == {c: d for c, d in audit.items() if d}
    counted = J.review_word_count(spark, tables).where("word_count is not null").groupBy("category").count()
    hist = J.word_count_histogram(spark, tables).groupBy("category").agg(F.sum("n_reviews").alias("s"))
    by_len = J.helpfulness_by_length(spark, tables).groupBy("category").agg(F.sum("n_reviews").alias("s"))
    want = {r["category"]: r["count"] for r in counted.collect()}
    assert {r["category"]: r["s"] for r in hist.collect()} == want
    assert {r["category"]: r["s"] for r in by_len.collect()} == want


def test_dense_index_with_one_hot_group(spark):
    df = spark.range(0, 5000).select(F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("g"), (F.col("id") * 7).alias("k"))
    got = dense_index(df, "g", "k", n_ranges=16)
    want = df.selectExpr("g", "k", "row_number() over (partition by g order by k) as row_index")
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("name", ["helpfulness_by_rating", "sampled_word_counts"])
def test_results_do_not_depend_on_partitioning(spark, name):
    fn = J.JOBS[name][0]
    tables = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(fn(spark, tables))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows_of(fn(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.mark.parametrize("fraction", [0.001, 0.1, 0.5])
def test_sample_size_is_within_bounds(spark, fraction):
    tables = data_dir("sf0.1")
    n = J.filter_min_votes(spark, tables).count()
    k = J.sample_reviews(spark, tables, fraction=fraction).count()
    slack = 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
    assert abs(k - fraction * n) <= slack
    again = J.sample_reviews(spark, tables, fraction=fraction).repartition(5)
    assert rows_of(again) == rows_of(J.sample_reviews(spark, tables, fraction=fraction))


def test_approx_distinct_reviewers_within_five_percent(spark):
    tables = data_dir("sf0.1")
    exact = {r["category"]: r["n_reviewers"] for r in J.distinct_reviewers(spark, tables).collect()}
    approx = {r["category"]: r["n_reviewers_approx"] for r in J.approx_distinct_reviewers(spark, tables).collect()}
    assert set(exact) == set(approx)
    for c in exact:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_materialized_stage_is_released(spark):
    tables = data_dir("sf0.01")
    got = J.materialize_stage(spark, tables, name="stage_under_test")
    assert not spark.catalog.tableExists("stage_under_test")
    assert rows_of(got) == rows_of(J.review_features(spark, tables))


def test_shared_and_run_folders(spark):
    from reviewlens.session import run_dir, shared_dir

    root = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root + "/reviewlens/job-")
