"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is
encoded; a gated attention layer, learned from the document labels, weighs the
encodings; their weighted sum is scored. So a stretch of junk can decide about
a long document, and the weights tell which passage did.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.word_arrays import Words, text_slices

#: Words of a passage; the last one of a document may be shorter.
PASSAGE_WORDS = 48
#: Labelled documents that the model is fitted on at most, picked by a hash of their id. All their
#: passages take part, about 100 bytes each on the driver.
TRAIN_DOCUMENTS = 4000


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


_CLASSES = (
    _byte_class((0x41, 0x5A)),  # capitals
    _byte_class((0x30, 0x39)),  # digits
    _byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),  # punctuation and symbols
    _byte_class((0x23, 0x26), (0x2A, 0x2A), (0x7C, 0x7C), (0x3C, 0x3E), (0x5E, 0x5E), (0x7E, 0x7E)),  # symbols rare in prose
    _byte_class((0x80, 0xFF)),  # parts of characters beyond ASCII
)
N_FEATURES = len(_CLASSES) + 7


def passage_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(features of each passage, index of each text's first passage); a text without words is one passage of zeros."""
    n_words = np.diff(words.first)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(n_passages)])
    features = np.zeros((first[-1], N_FEATURES))
    if not len(words):
        return features, first
    text = words.text_of()
    passage = first[text] + (np.arange(len(words)) - words.first[text]) // PASSAGE_WORDS
    count = np.bincount(passage, minlength=first[-1]).astype(float)
    size = np.maximum(count, 1)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage, weights=values, minlength=first[-1])

    lengths = (words.stops - words.starts).astype(float)
    chars = np.maximum(total(lengths), 1)
    for k, table in enumerate(_CLASSES):
        sums = np.concatenate([[0], np.cumsum(table[words.data], dtype=np.int64)])
        features[:, k] = total(sums[words.stops] - sums[words.starts]) / chars
    hashes = words.hashes()
    order = np.lexsort((hashes, passage))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (hashes[order[1:]] == hashes[order[:-1]]) & (passage[order[1:]] == passage[order[:-1]])
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    k = len(_CLASSES)
    mean = total(lengths) / size
    features[:, k] = np.bincount(passage[order], weights=again, minlength=first[-1]) / size
    features[:, k + 1] = total(same) / size
    features[:, k + 2] = np.log1p(mean)
    features[:, k + 3] = np.sqrt(np.maximum(total(lengths**2) / size - mean**2, 0)) / 8
    features[:, k + 4] = total(_CLASSES[2][words.data[words.stops - 1]]) / size
    features[:, k + 5] = total(lengths == 1) / size
    features[:, k + 6] = np.minimum(count, PASSAGE_WORDS) / PASSAGE_WORDS
    return features, first


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the bag's score."""

    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for the bags whose passages start at ``first`` (the last value is the total)."""
        w = self.weights
        x = (features - w["mean"]) / w["scale"]
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (t * g) @ w["attend"]
        sizes = np.diff(first)
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first[:-1]), sizes))
        attention = e / np.repeat(np.add.reduceat(e, first[:-1]), sizes)
        bag = np.add.reduceat(attention[:, None] * h, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["score_bias"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "attention": attention, "bag": bag, "score": score}

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by back-propagation."""
        w, f, sizes = self.weights, self.forward(features, first), np.diff(first)
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(np.outer(error, w["score"]), sizes, axis=0)
        by_attention = (to_bag * f["h"]).sum(1)
        mean = np.add.reduceat(f["attention"] * by_attention, first[:-1])
        to_raw = f["attention"] * (by_attention - np.repeat(mean, sizes))
        to_t = np.outer(to_raw, w["attend"]) * f["g"] * (1 - f["t"] ** 2)
        to_g = np.outer(to_raw, w["attend"]) * f["t"] * f["g"] * (1 - f["g"])
        to_h = f["attention"][:, None] * to_bag + to_t @ w["tanh"].T + to_g @ w["gate"].T
        to_x = to_h * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ to_x,
            "encode_bias": to_x.sum(0),
            "tanh": f["h"].T @ to_t,
            "gate": f["h"].T @ to_g,
            "attend": (f["t"] * f["g"]).T @ to_raw,
            "score": f["bag"].T @ error,
            "score_bias": error.sum(),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60, hidden: int = 16, seed: int = 0) -> AttentionModel:
    """Fit on bags of passage features with Adam; repeatable for the same bags in the same order."""
    rng = np.random.default_rng(seed)
    stacked = np.concatenate(bags) if bags else np.zeros((1, N_FEATURES))
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = {
        "mean": stacked.mean(0),
        "scale": stacked.std(0) + 1e-3,
        "encode": rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, hidden)),
        "encode_bias": np.zeros(hidden),
        "tanh": rng.normal(0, hidden**-0.5, (hidden, hidden)),
        "gate": rng.normal(0, hidden**-0.5, (hidden, hidden)),
        "attend": rng.normal(0, hidden**-0.5, hidden),
        "score": np.zeros(hidden),
        "score_bias": np.array(np.log(share / (1 - share))),
    }
    model = AttentionModel(weights)
    if len(set(labels.tolist())) < 2:
        return model
    momentum = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        order = rng.permutation(len(bags))
        for part in np.array_split(order, max(1, len(bags) // 128)):
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in part])])
            step += 1
            for k, slope in model.gradients(np.concatenate([bags[i] for i in part]), first, labels[part]).items():
                one, two = momentum[k]
                one += 0.1 * (slope - one)
                two += 0.001 * (slope**2 - two)
                weights[k] = weights[k] - rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.999**step)) + 1e-8)
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, data, offsets in text_slices(batch["text"]):
            features, first = passage_features(Words(data, offsets))
            rows += [features[low:high].ravel() for low, high in zip(first[:-1], first[1:], strict=True)]
        yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "quality", "bag"])


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS) -> AttentionModel:
    """Fit on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    At most ``max_documents`` labels are used, each with the whole text. Rows with a null id or label are
    left out. With no usable label of one of the classes, every document gets
    the share of label 1 (one half without labels).
    """
    chosen = (
        labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "doc_id")  # at most max_documents short rows
        .select("doc_id", "text", "quality")
        .mapInArrow(_bags, "doc_id bigint, quality int, bag array<double>")
        .toArrow()
        .sort_by("doc_id")
    )
    bags = [np.array(b.values).reshape(-1, N_FEATURES) for b in rows["bag"]]
    return fit(bags, np.array(rows["quality"].to_pylist(), dtype=float))


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score, main_passage``: how likely each whole document is good, and which passage weighed most.

    ``main_passage`` counts passages of PASSAGE_WORDS words from 0. Null and
    empty texts are scored as one empty passage. Every row comes back,
    repeated ones too; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch["text"]):
                features, first = passage_features(Words(data, offsets))
                found = model.forward(features, first)
                top = [int(found["attention"][a:b].argmax()) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch(
                    [batch["doc_id"].slice(at, len(offsets) - 1), pa.array(found["score"]), pa.array(top, pa.int32())],
                    ["doc_id", "score", "main_passage"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, score double, main_passage int"
    )


def scorer(model: AttentionModel) -> Callable[[Column], Column]:
    """The score as a function of a text column, to filter or extend a table in one pass."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = [model.forward(*passage_features(Words(data, offsets)))["score"] for _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return scored
