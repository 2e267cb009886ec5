"""Physical-plan checks: built-in expressions only, narrow shuffles, pushed scans."""

from __future__ import annotations

import re

from reviewlens.plans import review_jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(df) -> list[str]:
    text = formatted(df)
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text)


def test_scorecard_has_no_join_and_no_text_in_shuffles(spark):
    df = review_jobs.category_scorecard(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    # The dedup pick runs inside each map task before the shuffle.
    assert "partial_min_by(" in plan and "SortAggregate" not in plan
    inputs = exchange_inputs(df)
    assert len(inputs) == 3
    assert all("reviewText" not in cols for cols in inputs)


def test_eligible_text_shuffle_carries_text_only_for_eligible_rows(spark):
    df = review_jobs.tokenize_text(spark, data_dir("sf0.01"))
    text = formatted(df)
    assert "CASE WHEN coalesce((helpful" in text and "THEN reviewText" in text


def test_scans_read_only_needed_columns(spark):
    df = review_jobs.rating_distribution(spark, data_dir("sf0.01"))
    plan = plan_of(df)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("reviewText" not in s and "summary" not in s for s in schemas)
