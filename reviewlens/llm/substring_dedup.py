"""Passages that an earlier document already holds, found with super-k-mers.

A window is ``window_words`` consecutive words of one document. Its minimiser
is the smallest hash among its runs of ``MINIMISER_WORDS`` words. Neighbouring
windows mostly share a minimiser, so they form one super-k-mer: a stretch of
words that holds all of them. Equal windows have equal minimisers, so

1. every document sends its minimisers (no words) to find those that several
   documents share;
2. super-k-mers of shared minimisers travel as one packed string of word
   hashes to their minimiser's bucket, where sorting their windows shows the
   first document of each;
3. the stretches to remove go back to their documents.

A passage that very many documents hold makes a hot minimiser. Its windows
travel singly, by their own hash, so no task meets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.word_arrays import Words, runs_hash, text_slices
from reviewlens.session import shared_dir

#: Words in the runs from which a window's minimiser is chosen.
MINIMISER_WORDS = 8
#: Super-k-mers that one minimiser's bucket may hold; above it, windows travel singly.
BUCKET_LIMIT = 2000

# Odd numbers that pick independent rolling hashes.
_RUN_BASE = 0xA24BAED4963EE407
_WINDOW_BASES = (0x9FB21C651E98DF25, 0xC13FA9A902A6328F)


def smallest_of_each(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` consecutive values."""
    if len(values) < n:
        return values[:0]
    width, least = 1, values
    while 2 * width <= n:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = n - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def super_kmers(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text index, first window, number of windows, minimiser) of each super-k-mer, windows counted in the text."""
    run = min(MINIMISER_WORDS, window)
    least = smallest_of_each(runs_hash(hashes, run, _RUN_BASE), window - run + 1)
    text = words.text_of()[: len(least)]
    at = np.flatnonzero(np.arange(len(least)) + window <= words.first[1:][text])
    if not len(at):
        return at, at, at, least[:0]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (text[at[1:]] != text[at[:-1]]) | (least[at[1:]] != least[at[:-1]])
    begin = np.flatnonzero(new)
    first = at[begin]
    return text[first], first - words.first[text[first]], np.diff(np.append(begin, len(at))), least[first]


def _minimisers(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for at, data, offsets in text_slices(batch["text"]):
                words = Words(data, offsets)
                text, first, n, least = super_kmers(words, words.hashes(), window)
                yield pa.record_batch(
                    [ids.take(pa.array(text + at)), pa.array(first, pa.int32()), pa.array(n, pa.int32()), pa.array(least.view(np.int64))],
                    ["doc_id", "first", "n", "minimiser"],
                )

    return run


def _packed(window: int):
    """Cut the listed super-k-mers out of each document as strings of 8-byte word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "first", "minimiser", "words"]
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for at, data, offsets in text_slices(batch["text"]):
                words = Words(data, offsets)
                hashes = words.hashes()
                rows = []
                for i, begin in enumerate(words.first[:-1].tolist()):
                    for k in batch["kmers"][at + i].as_py():
                        low = begin + k["first"]
                        packed = hashes[low : low + k["n"] + window - 1].tobytes()
                        rows.append((ids[at + i], k["first"], k["minimiser"], packed))
                if rows:
                    doc, first, minimiser, packed = zip(*rows, strict=True)
                    yield pa.record_batch(
                        [pa.array(doc, pa.int64()), pa.array(first, pa.int32()), pa.array(minimiser, pa.int64()), pa.array(packed, pa.binary())],
                        names,
                    )

    return run


def _windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """(row, word where it starts, two hashes) of every window of a batch of packed strings."""
    lengths = np.array([len(x) // 8 for x in batch["words"].to_pylist()], dtype=np.int64)
    flat = np.frombuffer(b"".join(batch["words"].to_pylist()), dtype=np.uint64)
    begins = np.cumsum(lengths) - lengths
    counts = lengths - window + 1
    row = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[row] + within
    one, two = (runs_hash(flat, window, base)[at] for base in _WINDOW_BASES)
    return row, batch["first"].to_numpy()[row] + within, one, two


def _stretches(doc: np.ndarray, start: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge windows, given in order, that start at consecutive words of one document."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first, len(doc))[1:] - 1
    return pa.record_batch(
        [pa.array(doc[first]), pa.array(start[first], pa.int32()), pa.array(start[last] + window, pa.int32())],
        ["doc_id", "start", "stop"],
    )


def _sorted_buckets(window: int):
    """Find, bucket by bucket, the windows that start in an earlier document too."""

    def solve(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, start, one, two = _windows(batch, window)
        doc = batch["doc_id"].to_numpy()[row]
        order = np.lexsort((doc, two, one))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
        firsts = doc[order[np.flatnonzero(new)]]
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order] = doc[order] > firsts[np.cumsum(new) - 1]
        return _stretches(doc[repeated], start[repeated], window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last bucket may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            keys = batch["minimiser"].to_numpy()
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            if held and (cut or held[-1]["minimiser"][0].as_py() != keys[-1]):
                yield solve(pa.concat_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield solve(batch.slice(0, cut))
            held.append(batch.slice(cut))
        if held:
            yield solve(pa.concat_batches(held))

    return run


def _single_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, one, two = _windows(batch, window)
            doc = batch["doc_id"].to_numpy()[row]
            yield pa.record_batch(
                [pa.array(doc), pa.array(start, pa.int32()), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                ["doc_id", "start", "one", "two"],
            )

    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def repeated_stretches(docs: DataFrame, window_words: int = 50, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``doc_id, start, stop``: stretches of words (``stop`` exclusive) covered by windows of earlier documents.

    Stretches of one document may overlap. ``bucket_limit`` moves work between
    buckets and single windows and never changes the words covered.
    """
    texts = _texts(docs).where("doc_id is not null")
    kmers = texts.mapInArrow(_minimisers(window_words), "doc_id bigint, first int, n int, minimiser bigint")
    shared = (
        kmers.groupBy("minimiser")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("size"))
        .where("low < high")
    )
    wanted = kmers.join(shared, "minimiser").select("doc_id", "first", "n", "minimiser", "size").checkpoint()

    def packed(which: str) -> DataFrame:
        of_doc = wanted.where(which).groupBy("doc_id").agg(F.collect_set(F.struct("first", "n", "minimiser")).alias("kmers"))
        return texts.join(of_doc, "doc_id").mapInArrow(
            _packed(window_words), "doc_id bigint, first int, minimiser bigint, words binary"
        )

    bucketed = (
        packed(f"size <= {bucket_limit}")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(_sorted_buckets(window_words), "doc_id bigint, start int, stop int")
    )
    single = packed(f"size > {bucket_limit}").mapInArrow(
        _single_windows(window_words), "doc_id bigint, start int, one bigint, two bigint"
    )
    firsts = single.groupBy("one", "two").agg(F.min("doc_id").alias("first_id"))
    # With a key that the aggregate does not have, both sides are shuffled for the join, and Spark can split a window that very many documents hold.
    spread = F.xxhash64("one", "two").alias("spread")
    late = single.select("*", spread).join(firsts.select("*", spread), ["spread", "one", "two"]).where("doc_id > first_id")
    return bucketed.unionByName(late.select("doc_id", "start", (F.col("start") + window_words).alias("stop")))


def kept_words(text: str | None, starts: list[int], stops: list[int]) -> tuple[int, int, bytes]:
    """(number of words, how many the stretches remove, the others joined by one space)."""
    words = (text or "").encode().split()
    if not starts:
        return len(words), 0, b" ".join(words)
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops, -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])


def without_repeats(docs: DataFrame, window_words: int = 50, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Every document of ``docs`` (``doc_id``, ``text``) without the passages that an earlier one holds.

    A word goes if a window of ``window_words`` words that covers it also
    starts in a document with a smaller doc_id. Words are separated by ASCII
    white space and compared unchanged. All windows are judged on the input.

    Returns ``doc_id, n_words, n_removed, kept_text`` (kept words joined by
    one space), one row per input row. A null text has no words; a text
    shorter than a window keeps all of them; a row with a null doc_id keeps
    all its words and takes none from others. Rows with the same doc_id and
    text are one document given several times; doc_id must not stand for
    different texts. Other columns are not read; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    gone = (
        repeated_stretches(docs, window_words, bucket_limit)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "stop")).alias("gone"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["gone"].to_pylist(), strict=True):
                spans = spans or []
                out.append(kept_words(text.as_py(), [s["start"] for s in spans], [s["stop"] for s in spans]))
            n, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    named = _texts(docs).where("doc_id is not null").join(gone, "doc_id", "left")
    unnamed = _texts(docs).where("doc_id is null").withColumn("gone", F.lit(None).cast(gone.schema["gone"].dataType))
    # In this order the texts are read just as above, so that Spark shuffles them once for all joins.
    return unnamed.unionByName(named).mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
