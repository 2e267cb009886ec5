"""The corpus jobs against plain Python over whole small tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash

from reviewlens.llm import byte_bpe, jobs
from tests.conftest import data_dir

SPACE = re.compile("[\x20\x09-\x0d]")
WORD = re.compile("[^\x20\x09-\x0d]+")
FOLDERS = ["sf0.001", "odd"]


def documents(folder: str) -> dict[int, str]:
    table = pq.read_table(os.path.join(data_dir(folder), "documents.parquet"), columns=["doc_id", "text"])
    return {i: t or "" for i, t in zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)}


def found(df, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    by_id = {r["doc_id"]: tuple(r)[1:] for r in rows}
    assert len(by_id) == len(rows)
    return by_id


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def span_digest(spans: dict[str, list[re.Match]]) -> str:
    order = list(spans)
    ranked = sorted((m.start(), order.index(kind), m.end(), kind) for kind, matches in spans.items() for m in matches)
    return sha(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in ranked))


@pytest.mark.parametrize("folder", FOLDERS)
def test_secrets(spark, folder):
    want = {}
    for i, text in documents(folder).items():
        assign = re.finditer(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text, re.ASCII)
        spans = {
            "assign": [m for m in assign if len(m[2]) >= 8],
            "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
            "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
        }
        want[i] = (*map(len, spans.values()), span_digest(spans))
    assert found(jobs.find_secrets(spark, data_dir(folder)), "n_assign", "n_access", "n_hex", "base_sha256") == want


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_personal_data(spark, folder):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    want = {}
    for i, text in documents(folder).items():
        spans = {
            "email": list(re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)),
            "ip": [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))],
            "card": [m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))],
            "phone": [m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15],
        }
        want[i] = (*map(len, spans.values()), span_digest(spans))
    assert found(jobs.find_personal_data(spark, data_dir(folder)), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_licenses(spark, folder):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    want = {}
    for i, text in documents(folder).items():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [
            (at, label) for phrase, label in phrases.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), labels)
    got = jobs.find_licenses(spark, data_dir(folder))
    assert found(got, "n_words", "n_base", "first_word", "last_word", "base_labels") == want
    assert all(set(base.split(",")) - {""} <= set(labels.split(",")) for base, labels in found(got, "base_labels", "labels").values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_ids(spark, folder):
    ranks = byte_bpe.read_ranks(jobs.vocabulary_path())
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in documents(folder).items():
        ids = library.encode_ordinary(text)
        want[i] = (len(ids), sha(" ".join(map(str, ids))), sha(text))
    assert found(jobs.encode_and_decode(spark, data_dir(folder)), "n_tokens", "ids_sha256", "decoded_sha256") == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_duplicates(spark, folder):
    docs = documents(folder)
    groups: dict[str, list[int]] = {}
    for i, text in docs.items():
        groups.setdefault(SPACE.sub("", text), []).append(i)
    want = {}
    for plain, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(docs[i]), i))
        want |= {i: (keep, len(ids), i == keep, sha(plain)) for i in ids}
    got = jobs.group_exact_duplicates(spark, data_dir(folder))
    assert found(got, "keep_id", "group_size", "kept", "text_sha256") == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicates(spark, folder):
    prints = {}
    for i, text in documents(folder).items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {}
    for i in sorted(prints):
        if i in component:
            continue
        component[i], queue = i, [i]
        while queue:
            at = queue.pop()
            near = [j for j in prints if j not in component and (prints[at] ^ prints[j]).bit_count() <= 4]
            component |= dict.fromkeys(near, i)
            queue += near
    want = {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert found(jobs.group_near_duplicates(spark, data_dir(folder)), "fingerprint", "component_id") == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeated_passages(spark, folder):
    docs = {i: WORD.findall(t) for i, t in sorted(documents(folder).items())}
    first: dict[tuple, int] = {}
    want = {}
    for i, words in docs.items():
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        want[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert found(jobs.remove_repeated_passages(spark, data_dir(folder)), "n_words", "n_removed", "kept_sha256") == want


def test_quality_is_right_on_held_out_labels(spark):
    tables = data_dir("sf0.01")
    rows = found(jobs.score_quality(spark, tables), "held_out", "score", "predicted")
    assert set(rows) == set(documents("sf0.01"))
    labels = pq.read_table(os.path.join(tables, "labels.parquet")).to_pylist()
    held_out = [r for r in labels if r["quality"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert held_out and all(rows[r["doc_id"]][0] for r in held_out)
    assert sum(rows[r["doc_id"]][2] == r["quality"] for r in held_out) > 0.95 * len(held_out)
