"""Periodic runs, MinHash groups and importance resampling against plain computations. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from reviewlens.llm import importance, jobs, minhash, periodic_runs
from reviewlens.llm.word_arrays import mix
from tests.conftest import data_dir

DOCS = "doc_id bigint, text string"


def texts_of(folder: str, table: str, key: str) -> dict[int, str]:
    rows = pq.read_table(os.path.join(data_dir(folder), f"{table}.parquet"), columns=[key, "text"]).to_pylist()
    return {r[key]: r["text"] or "" for r in rows}


def runs_by_period(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Maximal stretches for each period in turn; the smallest period of a stretch counts."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        same = "".join("1" if a == b else "0" for a, b in zip(words, words[q:], strict=False))
        for m in re.finditer("1+", same):
            length = m.end() - m.start() + q
            if length >= max(min_words, 3 * q):
                found.setdefault((m.start(), length), q)
    return sorted((start, length, q) for (start, length), q in found.items())


def nested_repeats(rng: random.Random, depth: int, letters: int) -> list[int]:
    if not depth:
        return [rng.randrange(letters) for _ in range(rng.randrange(1, 12))]
    return [w for _ in range(rng.randrange(1, 4)) for w in nested_repeats(rng, depth - 1, letters) * rng.choice([1, 1, 2, 3, 4, 7])]


@pytest.mark.parametrize("min_words", [24, 12, 7, 3])
def test_runs_equal_a_search_over_all_periods(min_words):
    rng = random.Random(min_words)
    n_found = 0
    for _ in range(400):
        words = nested_repeats(rng, rng.randrange(1, 4), rng.choice([1, 2, 3, 6]))[:400]
        opening = periodic_runs.openings(mix(np.array(words, dtype=np.uint64) + np.uint64(9)), min_words)
        found = periodic_runs.find_runs(words, opening, min_words)
        assert found == runs_by_period(words, min_words)
        n_found += len(found)
    assert n_found > 400


def test_few_lags_are_followed_in_texts_that_repeat_everywhere():
    lines = random.Random(3)
    log = [w for _ in range(5000) for w in ("line", lines.randrange(10), *"took the same time as all other lines before it did".split())]
    for words in (["spam"] * 100_000, ["a", "b"] * 50_000, log):
        hashes = mix(np.array([hash(w) & 0xFFFFFFFF for w in words], dtype=np.uint64))
        assert sum(map(len, periodic_runs.openings(hashes, 24).values())) < len(words) / 20


def test_texts_without_their_repetitions(spark):
    phrase = "one two three four five six seven eight".split()
    rows = [(1, " ".join(["so", *phrase * 4, "end"])), (2, " ".join(phrase * 2)), (3, "\tno\n " * 24), (4, None)]
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(1, 32, 8)] and found[1]["n_words"] == 34
    assert found[1]["collapsed_text"] == " ".join(["so", *phrase, "end"])
    assert found[2]["runs"] == [] and found[2]["collapsed_text"] == rows[1][1]
    assert [tuple(r) for r in found[3]["runs"]] == [(0, 24, 1)] and found[3]["collapsed_text"] == "no"
    assert (found[4]["n_words"], found[4]["runs"], found[4]["collapsed_text"]) == (0, [], "")


def shingles(text: str, n: int) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def components(sets: dict[int, frozenset]) -> dict[int, int]:
    """Smallest id reachable over pairs with four fifths in common, by comparing all pairs."""
    component: dict[int, int] = {}
    for i in sorted(sets):
        if i in component:
            continue
        component[i], queue = i, [i]
        while queue:
            one = sets[queue.pop()]
            near = [j for j, s in sets.items() if j not in component and s and one and 100 * len(one & s) >= 80 * len(one | s)]
            component |= dict.fromkeys(near, i)
            queue += near
    return component


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_documents_match_all_pairs(spark, folder):
    sets = {i: shingles(t, 2) for i, t in texts_of(folder, "documents", "doc_id").items()}
    component = components(sets)
    want = {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert {r[0]: tuple(r)[1:] for r in jobs.group_similar_documents(spark, data_dir(folder)).collect()} == want


def test_groups_hold_together_when_cells_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 400)
    rng = random.Random(4)
    base = [[f"w{rng.randrange(500)}" for _ in range(70)] for _ in range(4)]
    rows = []
    for i in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(70)] = f"new{rng.randrange(99)}"
        rows.append((i, " ".join(words)))
    want = components({i: shingles(t, 3) for i, t in rows})
    found = minhash.near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=3)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == want
    assert 4 < len(set(want.values())) < 100


def test_links_span_groups_without_all_pairs():
    sets = [np.array([*range(100), 1000 + i], dtype=np.uint64) for i in range(50)] + [np.arange(500, 520, dtype=np.uint64)] * 2
    links = minhash.spanning_links(sets, 80)
    assert len(links) == 50 and {frozenset(x) for x in links} >= {frozenset((50, 51))}


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(2)
    both = minhash.CirculantMinHash()
    agreeing = []
    for _ in range(60):
        pool = rng.integers(0, 1 << 64, 120, dtype=np.uint64)
        agreeing.append(np.mean(both.signature(pool[:90]) == both.signature(pool[30:])))  # 60 of 120 in common
    assert abs(np.mean(agreeing) - 0.5) < 0.03


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_ngrams_are_those_of_the_word_list(longest):
    text = "  The quick--brown fox; it's 3 o'clock, É naïve \x7f the END"
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    want = [[zlib.crc32(" ".join(words[i : i + n]).encode()) % 977 for i in range(len(words) - n + 1)] for n in range(1, longest + 1)]
    assert [f.tolist() for f in importance.ngram_buckets(text.encode(), longest, 977)] == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_draw_matches_a_plain_computation(spark, folder):
    def buckets(text: str) -> list[int]:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return [zlib.crc32(w.encode()) % 10_000 for w in words]

    docs = {i: buckets(t) for i, t in texts_of(folder, "documents", "doc_id").items()}
    raw, target = [0] * 10_000, [0] * 10_000
    for b in itertools.chain.from_iterable(docs.values()):
        raw[b] += 1
    for text in texts_of(folder, "benchmark", "item_id").values():
        for b in buckets(text):
            target[b] += 1
    s, t = sum(raw), sum(target)
    gains = [math.floor(1000 * math.log((b + 1) * (s + 10_000) / ((a + 1) * (t + 10_000)))) for a, b in zip(raw, target, strict=True)]
    want = {}
    for i, found in docs.items():
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = [i for i in want if want[i][0] >= 20]
    for rank, i in enumerate(sorted(long_enough, key=lambda i: (-want[i][2], i))[: len(long_enough) // 10]):
        want[i][3] = rank + 1
    assert {r[0]: list(r)[1:] for r in jobs.draw_benchmark_like(spark, data_dir(folder)).collect()} == want


def test_draw_prefers_the_target(spark):
    rng = random.Random(6)
    words = {"law": "court judge appeal statute verdict clause".split(), "sea": "wave harbour anchor sail tide reef".split()}
    rows = [(i, " ".join(rng.choices(words["law" if i % 4 == 0 else "sea"], k=40))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(words["law"], k=200)),)], "text string")
    drawn = importance.resample(spark.createDataFrame(rows, DOCS), target, percent=20).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 81))
    assert sum(r["doc_id"] % 4 == 0 for r in drawn) > 60
