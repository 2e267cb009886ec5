"""New and delivered reviews of streamed feed files, over lines made up for the tests."""

from __future__ import annotations

import datetime
import itertools

import pytest

from reviewlens.schemas import FEED_SCHEMA
from reviewlens.streaming import seen_ids

GOOD = '{"reviewerID": "u1"}'


def line(review_id, file, hour, text=GOOD):
    return (review_id, f"m/{file}.json", datetime.datetime(2014, 8, 1, hour, tzinfo=datetime.timezone.utc), text)


# Review 3 is stored already; 4 first comes broken; 5 comes in two files at once, of which "b" is first by name.
LINES = [
    line(1, "a", 1), line(2, "a", 1), line(2, "a", 1), line(3, "a", 1), line(4, "a", 1, "{"),
    line(1, "b", 2), line(4, "b", 2), line(5, "b", 2), line(5, "c", 2), line(6, "c", 2),
    line(6, "d", 3), line(7, "e", 3, "[]"),
]
COUNTS = {("m/a.json", 3, 2), ("m/b.json", 3, 2), ("m/c.json", 2, 1), ("m/d.json", 1, 0), ("m/e.json", 0, 0)}


def counted(spark, folder, portions, stored_at: int = 0) -> set:
    """Run the stream after each landed portion, with the stored reviews landing before one of them."""
    (folder / "stored").mkdir()
    for i, portion in enumerate(portions):
        spark.createDataFrame(portion, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/feed/{i}")
        if i == stored_at:
            spark.createDataFrame([(3,), (99,)], "review_id bigint").coalesce(1).write.parquet(f"{folder}/stored/0")
        stored = spark.readStream.schema("review_id bigint").parquet(f"{folder}/stored/*")
        seen_ids.start_seen_ids(spark, f"{folder}/feed/*", stored, f"{folder}/out").awaitTermination()
    return {tuple(r) for r in seen_ids.read_seen_ids(spark, f"{folder}/out").collect()}


@pytest.mark.parametrize("size", [12, 5, 3])
def test_counts_do_not_depend_on_portions(spark, tmp_path, size):
    assert counted(spark, tmp_path, list(itertools.batched(LINES, size))) == COUNTS


def test_late_news_correct_earlier_counts(spark, tmp_path):
    """Files that land in the wrong order, and stored reviews that become known after their delivery."""
    assert counted(spark, tmp_path, [LINES[8:], LINES[:8]], stored_at=1) == COUNTS


def test_a_batch_that_runs_again_counts_once(spark, tmp_path):
    assert counted(spark, tmp_path, [LINES[:7], LINES[7:]]) == COUNTS
    (last,) = (tmp_path / "out/checkpoint/commits").glob("1")
    last.unlink()  # as if the stream had stopped before the batch was done
    for crc in (tmp_path / "out/checkpoint/commits").glob(".1.crc"):
        crc.unlink()
    stored = spark.readStream.schema("review_id bigint").parquet(f"{tmp_path}/stored/*")
    seen_ids.start_seen_ids(spark, f"{tmp_path}/feed/*", stored, f"{tmp_path}/out").awaitTermination()
    assert {tuple(r) for r in seen_ids.read_seen_ids(spark, f"{tmp_path}/out").collect()} == COUNTS
