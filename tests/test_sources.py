"""Review inputs: JSON lines with a declared schema, and the category tagging.

The review lines are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from reviewlens.sources.reviews import load_category_reviews, read_reviews_json

LINES = [
    '{"review_id": 1, "reviewerID": "u1", "asin": "p1", "helpful": [9, 12], "overall": 5.0, "reviewText": "Great film", "extra": 1}',
    '{"review_id": 2, "reviewerID": "u2", "asin": "p1", "helpful": [0, 0], "overall": 3.0, "reviewText": "ok"}',
]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_read_reviews_json(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "kindle.json", LINES)
    df = read_reviews_json(spark, f"{folder}/kindle.json", "kindle")
    rows = sorted(df.collect(), key=lambda r: r["review_id"])
    assert [r["category"] for r in rows] == ["kindle", "kindle"]
    assert rows[0]["helpful"] == [9, 12] and rows[0]["reviewText"] == "Great film"
    assert "extra" not in df.columns


def test_read_reviews_json_fails_fast(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "bad.json", LINES + ['{"review_id": 3, "overall": "five"}'])
    with pytest.raises(Exception):
        read_reviews_json(spark, f"{folder}/bad.json", "kindle").collect()
    permissive = read_reviews_json(spark, f"{folder}/bad.json", "kindle", mode="PERMISSIVE").count()
    assert permissive == 3
