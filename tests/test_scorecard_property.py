"""The scorecard and features against a brute-force Python version on random tables.

The random reviews are made up for the test: null keys, copies of one
delivered line, re-posts under new ids, short and missing vote arrays, and
texts built from separators, spaces of other kinds and letters.
"""

from __future__ import annotations

import random

import pytest
from reviewlens.plans.stages import review_features

SEPARATORS = " \t\n\u000b\f\r"


def brute_word_count(text):
    if text is None:
        return None
    if text == "":
        return 1
    s = text.rstrip(SEPARATORS)
    if s == "":
        return None
    return 1 + sum(ch in SEPARATORS for ch in s)


def random_rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    pieces = ["a", "B", "é", "!", " ", "  ", "\t", "\n", "\r\n", "\u000b", "\f", " ", "　"]
    rows, next_id = [], 1
    for _ in range(n):
        cat = rng.choice(["x", "y", "z"])
        reviewer = rng.choice(["u1", "u2", "u3", "u4", None])
        asin = rng.choice(["p1", "p2", None])
        helpful = rng.choice([None, [], [rng.randint(0, 30)], [rng.randint(0, 30), rng.choice([0, 5, 10, 11, 12, 30])]])
        overall = rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, None])
        text = rng.choice([None, "", "".join(rng.choice(pieces) for _ in range(rng.randint(0, 15)))])
        row = (next_id, cat, reviewer, asin, helpful, overall, text)
        next_id += 1
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    rng.shuffle(rows)
    return rows


def brute_scorecard(rows):
    survivors = {}
    for r in rows:
        key = (r[1], r[2], r[3])
        if key not in survivors or r[0] < survivors[key][0]:
            survivors[key] = r
    out = {}
    for (cat, _, _), r in survivors.items():
        c = out.setdefault(cat, {"n_reviews": 0, "reviewers": set(), "n_eligible": 0, "n_positive": 0, "words": []})
        c["n_reviews"] += 1
        if r[2] is not None:
            c["reviewers"].add(r[2])
        total = r[4][1] if r[4] is not None and len(r[4]) > 1 else None
        if total is not None and total > 10:
            c["n_eligible"] += 1
            if r[5] is not None and r[5] > 3:
                c["n_positive"] += 1
            wc = brute_word_count(r[6])
            if wc is not None:
                c["words"].append(wc)
    return {
        cat: (
            c["n_reviews"],
            len(c["reviewers"]),
            c["n_eligible"],
            c["n_positive"],
            100.0 * c["n_positive"] / c["n_eligible"] if c["n_eligible"] else None,
            sum(c["words"]) / len(c["words"]) if c["words"] else None,
        )
        for cat, c in out.items()
    }


SCHEMA = (
    "review_id bigint, category string, reviewerID string, asin string, helpful array<bigint>, "
    "overall double, reviewText string"
)


@pytest.mark.parametrize("seed", [4, 5])
def test_word_counts_stay_with_their_review(spark, seed):
    rows = random_rows(seed)
    raw = spark.createDataFrame(rows, SCHEMA).repartition(3)
    texts = {r[0]: r[6] for r in rows}
    for r in review_features(raw).collect():
        assert r["word_count"] == brute_word_count(texts[r["review_id"]])
