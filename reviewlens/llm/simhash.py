"""SimHash near-duplicates, found with the pigeonring principle.

A 64-bit fingerprint is cut into five segments placed on a ring. If two
fingerprints differ in at most ``d`` bits, some segment starts a chain in which
every first ``l`` segments together differ in at most ``l * d / 5`` bits. For
``d`` up to 4 this says that the first segment of the chain is equal and the
next differs in one bit at most, so one half of that next segment is equal
too. Fingerprints meet in a bucket for each such (segment, half) value; the
chain's longer prefixes and at last the whole distance are then checked on the
few that meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.session import shared_dir

#: Width in bits of each segment, from the lowest bit on.
SEGMENTS = (13, 13, 13, 13, 12)
#: Largest distance that the buckets serve: below it a chain's first segment is equal.
MOST_BITS = len(SEGMENTS) - 1
#: Fingerprints compared with each other at one time; larger buckets are cut into blocks of this size.
BLOCK = 2048

_XXH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    Words are lower-cased (A-Z) and separated by ASCII white space. Each
    shingle, repeats included, votes with the bits of its XXH64; a text with
    fewer words is one shingle. A bit is 1 if set in over half the votes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, _XXH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    votes = np.fromiter(
        (digest(joined[a:b], _XXH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)),
        np.uint64,
        len(starts),
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(votes), 1 << 15):
        ones += np.unpackbits(votes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(votes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a bigint) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def bucket_keys(fingerprint: Column) -> Column:
    """The ten keys under which a fingerprint meets every other within MOST_BITS bits."""
    keys = []
    starts = [sum(SEGMENTS[:i]) for i in range(len(SEGMENTS))]
    for i, (start, width) in enumerate(zip(starts, SEGMENTS, strict=True)):
        after = (i + 1) % len(SEGMENTS)
        low = SEGMENTS[after] // 2
        for half, (shift, bits) in enumerate(((0, low), (low, SEGMENTS[after] - low))):
            mask = ((1 << width) - 1) << start | ((1 << bits) - 1) << starts[after] + shift
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(2 * i + half).alias("part"), fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def near(one: np.ndarray, others: np.ndarray, part: int, max_bits: int) -> np.ndarray:
    """Which of ``others`` are within ``max_bits`` of ``one``, by growing chains from the bucket's segment.

    The chain's budget for its first ``l`` segments is ``l * max_bits / 5``;
    the last prefix is the whole fingerprint, the full Hamming check.
    """
    left = np.arange(len(others))
    differing = others ^ one
    spent = np.zeros(len(others), dtype=np.int64)
    for length in range(1, len(SEGMENTS) + 1):
        at = (part // 2 + length - 1) % len(SEGMENTS)
        segment = (differing >> np.uint64(sum(SEGMENTS[:at]))) & np.uint64((1 << SEGMENTS[at]) - 1)
        spent = spent + np.bitwise_count(segment)
        kept = spent * len(SEGMENTS) <= length * max_bits
        left, differing, spent = left[kept], differing[kept], spent[kept]
    return left


def spanning_links(prints: np.ndarray, part: int, max_bits: int) -> list[tuple[int, int]]:
    """Links (as positions) that join what this bucket proves near; at most one less than there are fingerprints."""
    links = []
    rest = np.arange(len(prints))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            found = near(prints[at], prints[rest], part, max_bits)
            links += [(at, other) for other in rest[found]]
            queue += list(rest[found])
            rest = np.delete(rest, found)
    return links


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between node ids whose components are those of all pairs within ``max_bits``.

    ``prints`` has distinct ``fingerprint`` values and their ``node``. Buckets
    hold few fingerprints unless a large group of near copies shares them; a
    bucket of over BLOCK is cut into blocks that meet two by two, each meeting
    in a cell of its own. A cell returns a spanning forest, never all pairs.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")
    keyed = prints.select("node", "fingerprint", F.explode(bucket_keys(F.col("fingerprint"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    met = F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.struct(F.least(x, own), F.greatest(x, own)))
    cells = (
        keyed.join(sizes, "key")
        .select("key", "node", "fingerprint", F.explode(met).alias("cell"))
        .groupBy("key", "cell")
        .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("prints"))
        .where(F.size("nodes") > 1)
        .select("key.part", "nodes", "prints")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for part, nodes, values in zip(batch["part"].to_pylist(), batch["nodes"], batch["prints"], strict=True):
                nodes = nodes.values.to_numpy()
                for x, y in spanning_links(values.values.to_numpy().view(np.uint64), part, max_bits):
                    a.append(nodes[x])
                    b.append(nodes[y])
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Rows link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included. Null and empty texts have fingerprint 0 and link like any other.
    Repeated rows come back as often as given; a null doc_id names no
    component but gets its fingerprint's (null if it has no other row). Other
    columns are not read. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(near_links(nodes, max_bits))
    merged = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(merged, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
