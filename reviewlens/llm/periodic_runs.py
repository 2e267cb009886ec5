"""Periodic runs inside texts: stretches that say the same words again and again.

A text is read once, word by word. For every lag at which a repetition is under
way the number of words equal to those one lag before is kept and grows with
each match; when a lag's match ends, the run is reported if it is long enough.
In a grid of all word pairs these matches are diagonals, and only those that
can still become a run are followed.

Which ones can is known beforehand. A run of period ``q`` that is said three times
or more begins with a long stretch that comes again ``q`` words later, and of all places where that
stretch comes again only one can belong to a run: the nearest one for short
periods, the farthest one within the stretch's own length for longer ones. So
each word has one earlier word to look at for each doubling of the period,
however often it occurs, and a text of one word said a million times takes no longer than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.word_arrays import Words, mix, runs_hash, text_slices

#: Times that a run says its period at least; with fewer, more than one lag could belong to a run.
MIN_REPEATS = 3

_RUN_BASE = 0xB5297A4D3F84D5B5


def seed_words(min_words: int) -> int:
    """Words that come again one period later in every run, whatever its period."""
    return min(max(min_words - q, (MIN_REPEATS - 1) * q) for q in range(1, min_words + 1))


def with_seeds(words: Words, hashes: np.ndarray, seed: int) -> np.ndarray:
    """For each text whether ``seed`` consecutive words of it come twice; other texts have no runs."""
    found = np.zeros(len(words.first) - 1, dtype=bool)
    grams = runs_hash(hashes, seed, _RUN_BASE)
    text = words.text_of()
    at = np.flatnonzero(text[: len(grams)] == text[seed - 1 :]) if len(grams) else np.zeros(0, dtype=np.int64)
    keys = mix(grams[at] + text[at].astype(np.uint64))
    order = np.argsort(keys)
    twice = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    found[text[at[order[twice]]]] = True
    return found


def openings(hashes: np.ndarray, min_words: int) -> dict[int, list[int]]:
    """Lags of the diagonals that may become runs, by the word at which their match begins."""
    n, found = len(hashes), {}
    seed = seed_words(min_words)

    def add(starts: np.ndarray, lags: np.ndarray) -> None:
        before = np.maximum(starts - 1, 0)
        new = (starts == 0) | (hashes[before] != hashes[before + lags])
        for start, lag in zip(starts[new].tolist(), lags[new].tolist(), strict=True):
            found.setdefault(start + lag, []).append(lag)

    size = seed
    while size < 2 * n and (size <= seed or MIN_REPEATS * size // 2 <= n):
        grams = runs_hash(hashes, size, _RUN_BASE)
        if len(grams) < 2:
            break
        _, names = np.unique(grams, return_inverse=True)
        starts = np.arange(len(grams))
        keys = names * (2 * n + 1) + starts  # places of equal stretches side by side, in order
        order = np.sort(keys)
        if size == seed:
            following = np.searchsorted(order, keys) + 1
            near = order[np.minimum(following, len(order) - 1)] - keys
            take = (following < len(order)) & (near <= size // 2)
            add(starts[take], near[take])
        far = order[np.searchsorted(order, keys + size, side="right") - 1] - keys
        take = far > size // 2
        add(starts[take], far[take])
        size *= 2
    return found


def find_runs(words: Sequence, opening: dict[int, list[int]], min_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period.

    ``opening`` lists the lags whose match begins at a word. A stretch also
    repeats with each multiple of its period; the smallest one counts.
    """
    active: dict[int, int] = {}
    periods: dict[tuple[int, int], int] = {}
    n = len(words)
    for i in range(min(opening, default=n), n + 1):
        ended = []
        for lag in active:
            if i < n and words[i] == words[i - lag]:
                active[lag] += 1
            else:
                ended.append(lag)
        for lag in ended:
            length = active.pop(lag) + lag
            if length >= max(min_words, MIN_REPEATS * lag):
                stretch = (i - length, length)
                periods[stretch] = min(lag, periods.get(stretch, lag))
        for lag in opening.get(i, ()):
            active.setdefault(lag, 1)
    return sorted((start, length, period) for (start, length), period in periods.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by one space, that no run says again after its first period."""
    said = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        said[start + period] += 1
        said[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(said[:-1]) == 0)])


def periodic_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """``doc_id, n_words, runs, collapsed_text`` for every row of ``docs`` (``doc_id``, ``text``).

    A run is a stretch of at least ``min_words`` words that says its smallest
    period MIN_REPEATS times or more and that no neighbouring word extends.
    Words are separated by ASCII white space and compared unchanged. ``runs``
    holds (start, length, period) in words, counted from 0, by start, then
    period; ``collapsed_text`` keeps each run's first period only. Null and
    empty texts have no words. Every row comes back, repeated ones too; other columns are not read.
    """
    seed = seed_words(min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for at, data, offsets in text_slices(batch["text"]):
                words = Words(data, offsets)
                hashes = words.hashes()
                likely = with_seeds(words, hashes, seed)
                found, kept = [], []
                for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    own = data[low:high].tobytes().split()
                    runs = []
                    if likely[i]:
                        runs = find_runs(own, openings(hashes[words.first[i] : words.first[i + 1]], min_words), min_words)
                    found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
                    kept.append(without_repeats(own, runs) if runs else b" ".join(own))
                yield pa.record_batch(
                    [
                        batch["doc_id"].slice(at, len(kept)), pa.array(np.diff(words.first), pa.int64()),
                        pa.array(found, kind), pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed_text"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"
    )
