"""MinHash near-duplicates with circulant permutations.

A text is the set of its word shingles. One permutation scatters the shingles over
a circle of places; a second one gives every place a value. Turning the second
permutation by one place after the other yields all coordinates of the
signature: coordinate ``k`` is the smallest value found ``k`` places on from the set's
places. Runs of coordinates are the keys of buckets in which similar sets meet,
and every link is confirmed on the whole sets.

All sets that share a bucket with the same first document meet in one cell
around it. A cell of many or long sets is cut into blocks that meet two by two, and
returns just the links that hold its groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.word_arrays import LOWER, Words, mix, powers, runs_hash, text_slices
from reviewlens.session import shared_dir

#: Buckets of each set, and signature coordinates that make one bucket's key. Sets with
#: four fifths of their shingles in common miss each other in all buckets once in 1.6 million times.
BANDS, BAND_WIDTH = 36, 5
#: Places on the circle; a power of two.
PLACES = 1 << 20
#: Shingles of the sets in one block of a cell, about 8 bytes each.
BLOCK_SHINGLES = 1 << 20

_COORDINATES = BANDS * BAND_WIDTH
_CHUNK = 4096
_DEALT_BYTES = 1 << 23
_SHINGLE_BASE = 0xD1342543DE82EF95
_BAND_BASE = np.uint64(0xAF251AF3B0F025B5)


class CirculantMinHash:
    """The two permutations and the signatures that they give."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(PLACES).astype(np.int32)
        values = rng.permutation(PLACES).astype(np.uint32)
        circle = np.concatenate([values, values[: _COORDINATES - 1]])
        self.turned = np.lib.stride_tricks.sliding_window_view(circle, _COORDINATES)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The coordinates of a set of 64-bit shingle hashes that is not empty."""
        places = self.scatter[(shingles & np.uint64(PLACES - 1)).astype(np.int64)]
        least = [self.turned[places[at : at + _CHUNK]].min(axis=0) for at in range(0, len(places), _CHUNK)]
        return np.minimum.reduce(least)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band of the signature."""
        bands = self.signature(shingles).astype(np.uint64).reshape(BANDS, BAND_WIDTH)
        return mix((mix(bands + np.uint64(1)) * powers(_BAND_BASE, BAND_WIDTH)).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; one of fewer words is a single shingle, one without words has none."""
    for _, data, offsets in text_slices(texts):
        words = Words(LOWER[data], offsets)
        hashes = words.hashes()
        grams = runs_hash(hashes, shingle_words, _SHINGLE_BASE)
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            if high - low >= shingle_words:
                yield np.unique(grams[low : high - shingle_words + 1])
            else:
                yield runs_hash(hashes[low:high], high - low, _SHINGLE_BASE) + np.uint64(high - low) if high > low else hashes[:0]


def _described(shingle_words: int):
    """Size, digest and bucket keys of every text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash()
        for batch in batches:
            sizes, one, two, keys = [], [], [], []
            for shingles in shingle_sets(batch["text"], shingle_words):
                sizes.append(len(shingles))
                one.append(int(shingles.sum(dtype=np.uint64)))
                two.append(int(mix(shingles).sum(dtype=np.uint64)))
                keys.append(minhash.keys(shingles).view(np.int64) if len(shingles) else None)
            digests = [pa.array(np.array(c, dtype=np.uint64).view(np.int64)) for c in (one, two)]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), *digests, pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "one", "two", "keys"],
            )

    return run


def _dealt_sets(shingle_words: int):
    """Each text's set, once for every cell that it belongs to."""

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["hub", "low", "high", "node", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for node, cells, shingles in zip(batch["doc_id"].to_pylist(), batch["cells"], shingle_sets(batch["text"], shingle_words), strict=True):
                content = shingles.tobytes()
                for hub in cells.as_py():
                    for met in hub["met"]:
                        rows.append((hub["hub"], met["low"], met["high"], node, content))
                        held += len(content)
                        if held > _DEALT_BYTES:
                            yield packed(rows)
                            rows, held = [], 0
        yield packed(rows)

    return run


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (as positions) that join the sets whose common part is at least ``percent`` % of their union.

    Walks from set to set and compares each with all that nothing has reached
    yet, so there is at most one link less than there are sets.
    """
    sizes = np.array([len(s) for s in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(names, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(names), dtype=bool)
    links, rest = [], np.arange(len(sets))
    flat, starts = names, np.cumsum(sizes) - sizes
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        flat, starts = flat[sizes[queue[0]] :], starts[1:] - sizes[queue[0]]
        while queue and len(rest):
            at = queue.pop()
            marked[own[at]] = True
            common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[own[at]] = False
            near = 100 * common >= percent * (sizes[rest] + sizes[at] - common)
            if near.any():
                links += [(at, other) for other in rest[near]]
                queue += list(rest[near])
                flat, rest = flat[np.repeat(~near, sizes[rest])], rest[~near]
                starts = np.cumsum(sizes[rest]) - sizes[rest]
    return links


def _cell_links(percent: int):
    """Links of every cell; its rows come one after the other."""

    def solve(rows: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
        by_node = dict(rows)
        nodes = list(by_node)
        found = spanning_links([np.frombuffer(s, dtype=np.uint64) for s in by_node.values()], percent)
        return [(nodes[a], nodes[b]) for a, b in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []

        def links(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            found = []
            keys = zip(*[batch[c].to_pylist() for c in ("hub", "low", "high")], strict=True)
            for key, node, shingles in zip(keys, batch["node"].to_pylist(), batch["shingles"].to_pylist(), strict=True):
                if key != cell:
                    found += solve(held) if len(held) > 1 else []
                    cell, held = key, []
                held.append((node, shingles))
            yield links(found)
        yield links(solve(held) if len(held) > 1 else [])

    return run


def similar_links(texts: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all similar pairs that share a bucket.

    ``nodes`` has one ``node`` (a doc_id of ``texts``) for each distinct set, with its
    ``n_shingles`` and ``keys``.
    """
    keyed = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    members = keyed.join(hubs, "key").select("hub", "node", "n_shingles").distinct().checkpoint()
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    met = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, own).alias("low"), F.greatest(x, own).alias("high"))
    )
    cells = (
        members.join(members.groupBy("hub").agg(blocks), "hub")
        .groupBy(F.col("node").alias("doc_id"))  # a node has a cell for each band at most
        .agg(F.collect_list(F.struct("hub", met.alias("met"))).alias("cells"))
    )
    return (
        texts.join(cells, "doc_id")
        .mapInArrow(_dealt_sets(shingle_words), "hub bigint, low int, high int, node bigint, shingles binary")
        .repartition("hub", "low", "high")
        .sortWithinPartitions("hub", "low", "high")
        .mapInArrow(_cell_links(percent), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space, A-Z lower-cased; a text's set
    holds its distinct runs of ``shingle_words`` words, or all its words as one if it
    has fewer. Rows link if the common part of their sets is at least ``percent`` % of
    their union; ``component_id`` is the smallest doc_id reachable over links,
    the row's own included. ``percent`` must be 80 or more: below, too many similar sets would share no bucket.

    Null texts and texts without words link with nothing, not even each other.
    Repeated rows come back as often as given; doc_id must not stand for
    different texts. A row without a doc_id names no component but gets its set's (null if no other row has it).
    Other columns are not read; an empty table gives no rows.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = texts.mapInArrow(
        _described(shingle_words), "doc_id bigint, n_shingles bigint, one bigint, two bigint, keys array<bigint>"
    ).checkpoint()
    same = ["n_shingles", "one", "two"]
    firsts = sets.where("doc_id is not null and n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")).checkpoint()
    nodes = sets.withColumnRenamed("doc_id", "node").join(firsts, ["node", *same], "left_semi").select("node", "n_shingles", "keys")
    found = connected_components(similar_links(texts, nodes, shingle_words, percent))
    merged = firsts.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return sets.join(merged, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
