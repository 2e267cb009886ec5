"""Importance resampling: documents that read like a target corpus are drawn more often.

Texts are reduced to counts of hashed word n-grams. A bucket's gain says how
much more frequent it is in the target than in the raw documents, a document's
weight is the mean gain of its n-grams, and Gumbel noise on top of the weights
turns "take the highest scores" into a weighted draw without replacement.

The n-grams are found by overlapped regular expression scans: separators are
collapsed to single spaces first, so every match is an n-gram as it is hashed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.word_arrays import ALPHANUMERIC, LOWER
from reviewlens.session import shared_dir

#: Lower-cases A-Z and makes a space of each byte that belongs to no word.
_SPACED = np.where(ALPHANUMERIC, LOWER, 0x20).astype(np.uint8).tobytes()
#: Bits of a partition's own row numbers in ``monotonically_increasing_id``.
_ROW_BITS = 33


def _ngrams(n: int) -> regex.Pattern:
    """``n`` whole words; the lookarounds keep overlapped matches from starting or ending inside a word."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def ngram_buckets(text: bytes | None, longest: int, n_buckets: int) -> list[np.ndarray]:
    """For each length from 1 to ``longest`` the buckets of all word n-grams of a UTF-8 text, repeats included."""
    flat = b" ".join((text or b"").translate(_SPACED).split())
    return [
        np.fromiter((crc32(m[0]) for m in _ngrams(n).finditer(flat, overlapped=True)), np.uint32).astype(np.int64) % n_buckets
        for n in range(1, longest + 1)
    ]


def bucket_counts(texts: DataFrame, longest: int, n_buckets: int) -> np.ndarray:
    """How many n-grams of the whole ``text`` column fall into each bucket.

    Every task adds up its own texts, so at most ``n_buckets`` rows leave it,
    and as many reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for found in ngram_buckets(text.as_py(), longest, n_buckets):
                    total += np.bincount(found, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(n_buckets, dtype=np.int64)
    found = texts.select(F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    summed = found.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's share of the target and of the raw n-grams, floored.

    Both shares are smoothed by one n-gram in every bucket.
    """
    n = len(raw)
    s, t = float(raw.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(raw.tolist(), target.tolist(), strict=True)])


def _weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = ngram_buckets(text.as_py(), longest, len(gains))
                n = sum(map(len, found))
                rows.append((len(found[0]), n, sum(int(gains[f].sum()) for f in found) // n if n else 0))
            words, features, weight = (pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ((), (), ())))
            yield pa.record_batch([batch["doc_id"], words, features, weight], ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 2,
    n_buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` % of ``docs`` (``doc_id``, ``text``) so that they resemble ``target`` (``text``).

    Words are runs of ASCII digits, letters (A-Z lower-cased) and characters
    beyond ASCII; features are all runs of 1 to ``longest`` words. Documents
    with fewer than ``min_words`` words are never drawn. The noise of a document depends on
    ``seed`` and its doc_id alone, so a draw can be repeated.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` for every row:
    ``rank`` counts drawn documents from 1, highest score first, ties by the
    smaller doc_id; it is null for the others. Null and empty texts have no features and weight 0. A null doc_id
    has the noise of an empty id and comes last among ties; repeated rows are
    ranked one by one. Other columns are not read; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, n_buckets), bucket_counts(target, longest, n_buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    # Stored, because a sort reads its input twice.
    weights = _weights(docs, gains, longest).checkpoint()
    scored = weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # One distributed sort; the numbers that rows get in their partition become ranks once the partitions before are counted.
    long_enough = F.col("n_words") >= min_words
    ordered = (
        scored.orderBy(long_enough.desc(), F.desc("score"), F.col("doc_id").asc_nulls_last())
        .withColumn("at", F.monotonically_increasing_id())
        .withColumns({"part": F.shiftright("at", _ROW_BITS), "at": F.col("at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))})
        .checkpoint()
    )
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"), F.count_if(long_enough).alias("n_long"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    everything = Window.partitionBy(F.lit(0))
    places = parts.select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.floor(F.sum("n_long").over(everything) * percent / 100).alias("drawn"),
    )
    rank = F.col("before") + F.col("at") + 1
    return ordered.join(places, "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(long_enough & (rank <= F.col("drawn")), rank).alias("rank")
    )
