"""Benchmark passages inside training documents, found with spaced seeds.

A seed mask looks at some of the words in a short span and ignores the others,
so a replaced word hides a passage only from the masks that look at it. The
hashes of all masks at all places of the benchmark and of the documents are
joined; around each place where they meet, the aligned words are compared and
substitutions are tolerated up to a limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.word_arrays import ALPHANUMERIC, LOWER, Words, mix, powers, text_slices
from reviewlens.session import run_dir

#: Positions of a span that each mask looks at. Any SPAN_WORDS aligned words of
#: which at most two differ hold a place where one of the masks sees only equal words.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: Aligned words that must agree well enough to count as a copied passage.
SPAN_WORDS = 13
#: Share of them that must be equal.
MIN_EQUAL = 0.8
#: Slots of the filter that spares most of the corpus from the join; it takes 2 MB at any data size.
FILTER_SLOTS = 1 << 24

_SEED_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def short_masks(length: int) -> list[tuple[int, ...]]:
    """Masks for an item of fewer than SPAN_WORDS words, laid at its first word.

    The words are cut into three more groups than words may differ, and every
    mask looks at three groups. Wherever the differing words are, three groups
    are free of them, so one mask sees only equal words.
    """
    differ = max(n for n in range(length) if (length - n) / length >= MIN_EQUAL)
    groups = np.array_split(np.arange(length), differ + 3)
    return [tuple(np.concatenate(seen).tolist()) for seen in combinations(groups, 3)]


#: Every mask with the length of the items that it is for; None stands for SPAN_WORDS and more.
_ALL_MASKS = [(None, mask) for mask in MASKS] + [(n, mask) for n in range(1, SPAN_WORDS) for mask in short_masks(n)]


def seed_hashes(hashes: np.ndarray, mask: tuple[int, ...], number: int) -> np.ndarray:
    """The mask's hash at every place where its whole span fits."""
    places = len(hashes) - max(mask)
    if places <= 0:
        return hashes[:0]
    total = np.full(places, number, dtype=np.uint64)
    for factor, at in zip(powers(_SEED_BASE, len(mask) + 1)[1:], mask, strict=True):
        total += hashes[at : at + places] * factor
    return mix(total)


def _fold(column: pa.Array) -> Iterator[tuple[int, Words]]:
    for at, data, offsets in text_slices(column):
        yield at, Words(LOWER[data], offsets, ALPHANUMERIC)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (item_id, place, seed, mask) of the seeds by which each item can be found."""
    for batch in batches:
        for at, words in _fold(batch["text"]):
            hashes, text, n_words = words.hashes(), words.text_of(), np.diff(words.first)
            for number, (length, mask) in enumerate(_ALL_MASKS):
                seeds = seed_hashes(hashes, mask, number)
                if not len(seeds):
                    continue
                if length is None:
                    fits = (text[: len(seeds)] == text[max(mask) :]) & (n_words[text[: len(seeds)]] >= SPAN_WORDS)
                    found = np.flatnonzero(fits)
                else:
                    found = words.first[:-1][n_words == length]
                yield pa.record_batch(
                    [
                        batch["item_id"].take(pa.array(text[found] + at)),
                        pa.array(found - words.first[text[found]], pa.int32()),
                        pa.array(seeds[found].view(np.int64)),
                        pa.array(np.full(len(found), number), pa.int32()),
                    ],
                    ["item_id", "place", "seed", "mask"],
                )


def _document_seeds(slots: np.ndarray, numbers: list[int]):
    """Rows (doc_id, place, seed) of the seeds of some masks whose slot is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in _fold(batch["text"]):
                hashes, text = words.hashes(), words.text_of()
                for number in numbers:
                    mask = _ALL_MASKS[number][1]
                    seeds = seed_hashes(hashes, mask, number)
                    chosen = text[: len(seeds)] == text[max(mask) :] if len(seeds) else np.zeros(0, dtype=bool)
                    slot = (seeds & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)
                    chosen &= (slots[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                    found = np.flatnonzero(chosen)
                    yield pa.record_batch(
                        [
                            batch["doc_id"].take(pa.array(text[found] + at)),
                            pa.array(found - words.first[text[found]], pa.int32()),
                            pa.array(seeds[found].view(np.int64)),
                        ],
                        ["doc_id", "place", "seed"],
                    )

    return run


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[float, int]:
    """(largest share of equal words in a span, where it starts in the document) with the item laid at ``shift``."""
    low, high = max(0, shift), min(len(doc), shift + len(item))
    span = min(SPAN_WORDS, len(item))
    if high - low < span:
        return 0.0, low
    equal = np.cumsum(np.concatenate([[0], doc[low:high] == item[low - shift : high - shift]]))
    shares = (equal[span:] - equal[:-span]) / span
    return float(shares.max()), low + int(shares.argmax())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole aligned texts at each shift at which seeds met."""
    for batch in batches:
        items = {}
        docs = [words.hashes()[a:b] for _, words in _fold(batch["text"]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        out = []
        for i, (item_id, item, shifts) in enumerate(zip(*[batch[c].to_pylist() for c in ("item_id", "item", "shifts")], strict=True)):
            if (item_id, item) not in items:
                items[item_id, item] = next(_fold(pa.array([item])))[1].hashes()
            share, at = max((best_overlap(docs[i], items[item_id, item], s) for s in shifts), key=lambda x: (x[0], -x[1]))
            if share >= MIN_EQUAL:
                out.append((i, item_id, share, at))
        row, item, share, at = zip(*out, strict=True) if out else ((), (), (), ())
        yield pa.record_batch(
            [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(share, pa.float64()), pa.array(at, pa.int32())],
            ["doc_id", "item_id", "equal_share", "first_word"],
        )


def _filter_bits(seeds: DataFrame) -> np.ndarray:
    """One bit for each slot that a benchmark seed falls into; at most FILTER_SLOTS values reach the driver."""
    slots = seeds.select(F.col("seed").bitwiseAND(F.lit(FILTER_SLOTS - 1)).cast("int").alias("slot")).distinct()
    bits = np.zeros(FILTER_SLOTS, dtype=bool)
    bits[slots.toArrow()["slot"].to_numpy()] = True
    return np.packbits(bits, bitorder="little")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents of ``docs`` (``doc_id``, ``text``) that hold a passage of ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and characters beyond ASCII, A-Z
    lower-cased. A document holds a passage of an item if, at some alignment,
    at least MIN_EQUAL of SPAN_WORDS consecutive words (of all words, if the
    item has fewer) are equal. So an item of fewer than five words has to be there
    word for word. An item without words is never found.

    Returns ``doc_id, item_id, equal_share, first_word``: one row per document
    and item, with the best span's share and its first word in the document.
    Null texts hold nothing; rows without an id are left out; rows that share an
    id are taken together. Other columns are not read. An empty table on
    either side gives no rows.

    A fixed-size filter of the benchmark's hashes keeps other documents' places
    out of the join. However large the benchmark, it only lets more through.
    The places where hashes meet are written first, so Spark knows how many
    documents they are in and shuffles texts only if those are many.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("item"))
    items = items.where("item_id is not null and item is not null").distinct()
    known = items.withColumnRenamed("item", "text").mapInArrow(_item_seeds, "item_id bigint, place int, seed bigint, mask int")
    bits = spark.sparkContext.broadcast(_filter_bits(known))
    numbers = sorted(r["mask"] for r in known.select("mask").distinct().collect())  # at most one row for each mask

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _document_seeds(bits.value, numbers)(batches)

    path = f"{run_dir(spark, 'benchmark-hits')}/hits"
    (
        docs.mapInArrow(run, "doc_id bigint, place int, seed bigint")
        .join(known.select("item_id", F.col("place").alias("item_place"), "seed"), "seed")
        .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
        .write.parquet(path)
    )
    met = spark.read.parquet(path)
    few = docs.join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    aligned = met.groupBy("doc_id", "item_id").agg(F.collect_list("shift").alias("shifts"))
    found = few.join(aligned, "doc_id").join(items, "item_id").select("doc_id", "text", "item_id", "item", "shifts")
    return (
        found.mapInArrow(_verify, "doc_id bigint, item_id bigint, equal_share double, first_word int")
        .groupBy("doc_id", "item_id")
        .agg(F.max("equal_share").alias("equal_share"), F.min("first_word").alias("first_word"))
    )
