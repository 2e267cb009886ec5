"""Secrets in texts: fixed shapes, and values in credential context that are hard to guess.

The guess cost of a value is the least number of guesses with which an attacker
who knows words, dates, repeats and keyboard walks would reach it. A dynamic
programme over the value's positions finds the cheapest way to cut it into such
spans and brute-force spans.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.byte_bpe import read_ranks

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Wider context than the fixed shapes have: other names of credentials, "is" as
# a sign of assignment, and values with any characters but white space and quotes.
# Whatever ``_ASSIGN`` takes for a value is part of one here.
_CONTEXT = re.compile(
    r"(?:password|passwd|secret|token|api_?key"
    r"|(?<![a-z])(?:pass(?:phrase|code)?|pwd|credentials?|api[ -]key|private[_ -]?key|login|pin))"
    r"[\"']?\x20*(?:[:=]|(?<=\x20)is\x20)\x20*[\"'`]?([^\s\"'`<>]{6,})",
    re.ASCII | re.IGNORECASE,
)
_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "api", "private", "login", "pin")

#: Cost from which a value counts as a secret: as many guesses, as a power of ten.
MIN_GUESSES = 9.0

# Words found most often in passwords and placeholders, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "secret", "changeme", "example", "test", "user", "root", "letmein",
    "master", "dragon", "monkey", "shadow", "sunshine", "princess", "football", "baseball", "superman", "batman",
    "hello", "freedom", "whatever", "trustno", "qwerty", "access", "love", "pass", "token", "key", "api", "your",
    "here", "placeholder", "redacted", "hidden", "none", "null", "undefined", "default", "guest", "sample", "demo",
    "summer", "winter", "spring", "autumn", "flower", "computer", "internet", "company", "server", "database",
)
_LONGEST = 24
_LEET = str.maketrans("4@301!5$7", "aaeoiisst")
_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_NEAR = {
    (a, b)
    for r, row in enumerate(_ROWS)
    for c, a in enumerate(row)
    for other in _ROWS[max(0, r - 1) : r + 2]
    for b in other[max(0, c - 1) : c + 2]
    if a != b
}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_COSTS = {"letter": math.log10(26), "digit": 1.0, "separator": 0.5, "other": math.log10(60)}


def ranked_words(vocabulary: dict[bytes, int] | None = None) -> dict[str, int]:
    """Words and their order in an attacker's list: COMMON_WORDS, then those of a tokenizer's vocabulary by rank."""
    words = dict.fromkeys(COMMON_WORDS)
    for token in sorted(vocabulary or {}, key=(vocabulary or {}).get):
        word = token.strip().lower()
        if 3 <= len(word) <= _LONGEST and word.isalpha() and word.isascii():
            words.setdefault(word.decode())
    return {w: i + 1 for i, w in enumerate(words)}


def _brute_force(char: str) -> float:
    """Cost of one character that nothing explains."""
    if char in "-_.":
        return _COSTS["separator"]
    return _COSTS["digit" if char.isdigit() else "letter" if char.isascii() and char.isalpha() else "other"]


def _reach(best: list[float], run: tuple[int, int, float], start: int, cost: float, step: int, least: int) -> tuple[int, int, float]:
    """Offer every end of a run, from ``least`` characters after ``start``, at ``cost`` and the logarithm of the steps to it.

    ``run`` is (end, earlier start, its cost). The logarithms of two starts draw
    closer with every step, so from where the earlier one is cheaper it stays
    cheaper, and the rest can be left to it. Returns the run with the start that later ones have to beat.
    """
    end, other, other_cost = run
    for j in range(start + least, end + 1, step):
        now = cost + math.log10((j - start) // step)
        if other_cost + math.log10(max(1, (j - other) // step)) <= now:
            break
        best[j] = min(best[j], now)
    return run if other_cost <= cost else (end, start, cost)


def guess_cost(value: str, words: dict[str, int]) -> float:
    """The least number of guesses that lead to ``value``, as a power of ten; 0 for an empty value.

    Cheapest segmentation of each prefix, from the left. A span that begins
    at a position may be a common word (its rank, doubled for capitals or
    digits in place of letters), a date (days of a century), a repeat of an earlier
    block of the same span, a walk over neighbouring keys, or one character of
    brute force. Each further span also costs the choice of its kind.
    """
    n, low = len(value), "".join(c.lower()[0] for c in value)  # as long as the value, whatever its characters
    plain = low.translate(_LEET)
    best = [0.0] + [math.inf] * n
    kind_cost = math.log10(5)
    walk = (0, 0, math.inf)
    repeats: dict[tuple[int, int], tuple[int, int, float]] = {}

    for i in range(n):
        here = best[i]
        best[i + 1] = min(best[i + 1], here + _brute_force(value[i]))
        here += kind_cost if i else 0.0
        for j in range(i + 3, min(n, i + _LONGEST) + 1):
            rank = words.get(plain[i:j])
            if rank:
                changed = (value[i:j] != low[i:j]) + (low[i:j] != plain[i:j])
                best[j] = min(best[j], here + math.log10(rank + 1) + changed * math.log10(2))
        date = _DATE.match(value, i)
        if date:
            best[date.end()] = min(best[date.end()], here + math.log10(36525 if date.end() - i > 7 else 1200))
        if walk[0] <= i:
            j = i + 1
            while j < n and (low[j - 1], low[j]) in _NEAR:
                j += 1
            walk = (j, i, math.inf)
        walk = _reach(best, walk, i, here + math.log10(48 * 3), 1, 3)
        for size in range(1, min(8, (n - i) // 2) + 1):
            if low[i : i + size] != low[i + size : i + 2 * size]:
                continue
            run = repeats.get((size, i % size), (0, 0, math.inf))
            if run[0] <= i:
                j = i + 2 * size
                while low[j : j + size] == low[i : i + size]:
                    j += size
                run = (j, i, math.inf)
            block = sum(map(_brute_force, value[i : i + size]))
            repeats[size, i % size] = _reach(best, run, i, here + block, size, 2 * size)
    return best[n]


def credential_values(text: str | None, words: dict[str, int]) -> list[tuple[int, int, float]]:
    """(start, end, guess cost) of every value in credential context, in order; characters, end exclusive."""
    low = (text or "").lower()
    if not any(w in low for w in _CONTEXT_WORDS):
        return []
    return [(*m.span(1), guess_cost(m[1], words)) for m in _CONTEXT.finditer(text)]


def _spans(text: str | None, values: list[tuple[int, int, float]]) -> list[tuple[str, int, int]]:
    text = text or ""
    found: list[tuple[int, int, int, str]] = []
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in _HEX.finditer(text)]
    fixed, at, reach = sorted(found), 0, 0
    for start, end, cost in values:
        while at < len(fixed) and fixed[at][0] <= start:
            reach = max(reach, fixed[at][2])
            at += 1
        if cost >= MIN_GUESSES and end > reach:
            found.append((start, 3, end, "guess"))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def find_secrets(text: str | None, words: dict[str, int]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in the whole text, by start, then kind; characters, end exclusive.

    Kinds ``assign``, ``access`` and ``hex`` are fixed shapes; ``guess`` is a
    value in credential context whose guess cost reaches MIN_GUESSES and that
    no single fixed shape holds whole.
    """
    return _spans(text, credential_values(text, words))


def secrets(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, secrets, credentials`` for every row of ``docs`` (``doc_id``, ``text``).

    ``secrets`` is an array of (kind, start, end); ``credentials`` holds every
    value in credential context as (start, end, cost), secret or easy to guess.
    ``ranks_path`` names a tokenizer's ``.tiktoken`` file, whose order of tokens
    ranks the words that are easy to guess. Null and empty texts have no
    secrets. Repeated rows come back as often as given;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranked_words(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        scored = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.float64())]))
        for batch in batches:
            texts = batch["text"].to_pylist()
            values = [credential_values(t, words) for t in texts]
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in _spans(t, v)] for t, v in zip(texts, values, strict=True)]
            costs = [[dict(zip(("start", "end", "cost"), v, strict=True)) for v in row] for row in values]
            yield pa.record_batch([batch["doc_id"], pa.array(spans, span), pa.array(costs, scored)], ["doc_id", "secrets", "credentials"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run,
        "doc_id bigint, secrets array<struct<kind: string, start: int, end: int>>, credentials array<struct<start: int, end: int, cost: double>>",
    )
