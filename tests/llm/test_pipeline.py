"""The corpus pipeline over small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# Columns after text have names that the stages use themselves.
SCHEMA = "doc_id bigint, text string, score string, kept int, component_id string, item_id array<int>, hash int"
EXTRA = ("s", 1, "c", [1], 2)


def prose(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(30)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    texts = {i: prose(rng, 80) for i in range(100)}
    junk = {i: " ".join(rng.choice(["$$##", "||", "<<>>", "@@@"]) for _ in range(80)) for i in range(100, 140)}
    item = prose(rng, 30)
    long = prose(rng, 4000)
    planted = {
        200: texts[7] + " ",  # copy of 7 with one more character, so it stays instead of 7
        201: long,
        202: long + " word",  # near copy of 201
        203: prose(rng, 40) + " " + item,  # holds a benchmark passage
        204: prose(rng, 3),
    }
    rows = [(i, t, *EXTRA) for i, t in (texts | junk | planted).items()]
    rows += [(None, prose(rng, 80), *EXTRA), (205, prose(rng, 80), None, None, None, None, None)]
    rows += [(5, texts[5], *EXTRA), (None, texts[6], *EXTRA), (None, junk[100], *EXTRA), (None, planted[203], *EXTRA)]  # all to go
    labels = [(i, 1) for i in texts] + [(i, 0) for i in junk] + [(None, 1), (3, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, data, schema in (
        ("documents", rows, SCHEMA), ("labels", labels, "doc_id bigint, quality int"),
        ("benchmark", [(1, item), (2, None), (None, item)], "item_id bigint, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_planted_documents_go_and_clean_ones_stay(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == [*spark.read.parquet(f"{tables}/documents.parquet").columns, "token_ids", "n_tokens", "round_trip"]
    rows = found.collect()
    clean = {*range(100), 200, 201, 204, 205} - {7}
    assert {r["doc_id"] for r in rows} == clean | {None}
    assert len(rows) == len(clean) + 1
    assert all(r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_rows(spark, tables, name, stage):
    """Rows without id or text, repeated rows, and an empty table."""
    rng = random.Random(2)
    one = prose(rng, 80)
    rows = [(None, None, *EXTRA), (1, one, *EXTRA), (1, one, *EXTRA), (2, None, *EXTRA), (3, "", *EXTRA), (None, one, *EXTRA)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, tables)
    kept = found.collect()
    if "dedup" in name:
        assert sorted(r["doc_id"] for r in kept) == [1, 2]
    else:
        assert [r["text"] for r in kept].count(one) == 3
    assert found.columns[: len(docs.columns)] == docs.columns
    assert stage(spark, docs.limit(0), tables).collect() == []
