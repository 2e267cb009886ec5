"""Byte-level BPE by tree reduction.

Encodings form a monoid: two neighbouring pieces of text, each encoded alone,
join into the encoding of both by encoding again only a window around their
border. A text is halved down to leaves, leaves are encoded, and neighbours
are joined up the tree. Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The vocabulary's split pattern: each of its matches is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a leaf, encoded in one piece.
LEAF_CHARS = 2048
#: Characters on each side of a border that are first encoded again.
WINDOW_CHARS = 16

# A match of the split pattern never goes on from a character that is not white
# space to a space, so every match ends at such a place, whatever surrounds it.
_STABLE = re.compile(r"(?<=\S) ")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class TreeCodec:
    """Encodes and decodes texts with the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self.leaf_chars = leaf_chars
        self.library = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = {rank: len(token) for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, stop: int) -> list[int]:
        if stop - start <= self.leaf_chars:
            return self.library.encode_ordinary(text[start:stop])
        middle = (start + stop) // 2
        return self._join(text, start, middle, stop, self._encode(text, start, middle), self._encode(text, middle, stop))

    def _join(self, text: str, start: int, middle: int, stop: int, left: list[int], right: list[int]) -> list[int]:
        """Encode a window around ``middle`` again, grown until it begins and ends where every encoding splits."""
        low, width = None, WINDOW_CHARS
        while low is None:
            begin = max(start, middle - width)
            found = _STABLE.search(text, begin, middle)
            low = found.start() if found else start if begin == start else None
            width *= 2
        high, width = None, WINDOW_CHARS
        while high is None:
            end = min(stop, middle + width)
            found = _STABLE.search(text, middle + 1, end) if middle + 1 < end else None
            high = found.start() if found else stop if end == stop else None
            width *= 2
        keep = self._tokens(reversed(left), len(text[low:middle].encode()))
        skip = self._tokens(right, len(text[middle:high].encode()))
        left[len(left) - keep :] = self.library.encode_ordinary(text[low:high])
        left += right[skip:]
        return left

    def _tokens(self, ids: Iterable[int], n_bytes: int) -> int:
        """How many of the first ids make up ``n_bytes``."""
        n = 0
        for token in ids:
            if n_bytes <= 0:
                break
            n_bytes -= self.lengths[token]
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.library.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_codecs: dict[str, TreeCodec] = {}


def _codec(shared: Broadcast) -> TreeCodec:
    """The worker's codec, built once for each vocabulary that it is sent."""
    path, ranks = shared.value
    if path not in _codecs:
        _codecs[path] = TreeCodec(ranks)
    return _codecs[path]


def _share(spark: SparkSession, ranks_path: str) -> Broadcast:
    return spark.sparkContext.broadcast((ranks_path, read_ranks(ranks_path)))


def with_token_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of each whole ``text``, without special tokens.

    Null and empty texts have no ids. A column called ``token_ids`` is
    replaced; other columns and repeated rows stay as they are.
    """
    shared = _share(docs.sparkSession, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(shared)
        ids = [np.array(codec.encode(t.as_py() or ""), dtype=np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return docs.withColumn("token_ids", encode(F.col("text").cast("string")))


def with_decoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``decoded``: the bytes that each row's ``token_ids`` stand for; null ids give no bytes."""
    shared = _share(docs.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(shared)
        return pa.array([codec.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in ids], pa.binary())

    return docs.withColumn("decoded", decode(F.col("token_ids")))
