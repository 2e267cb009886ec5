"""How the pairs of each reviewer's products are formed."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from reviewlens.plans.audience_jobs import pairs_by_reviewer


def test_an_active_reviewer_is_spread_over_many_tasks(spark):
    products = {"busy": range(0, 900, 3), "u1": [4, 2, 9], "u2": [2, 4], "single": [5]}
    visits = spark.createDataFrame([(p, r) for r, ps in products.items() for p in ps], "product bigint, reviewerID string")
    pairs = pairs_by_reviewer(visits, block=20, pairs_per_task=2000)
    want = sorted(pair for ps in products.values() for pair in combinations(sorted(ps), 2))
    assert sorted(map(tuple, pairs.collect())) == want
    largest = pairs.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < len(want) / 5


def test_no_visits_give_no_pairs(spark):
    assert pairs_by_reviewer(spark.createDataFrame([], "product bigint, reviewerID string")).collect() == []
