"""Quality scores from document statistics, by histogram gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.llm.arrays import lowered, slices, span_hashes, text_bytes, word_spans
from seasoncast.llm.labelled import SAMPLE_ROWS, labelled_sample

#: Classes of bytes whose share of a text is a statistic.
CLASSES = {
    "upper": range(65, 91), "digit": range(48, 58), "stop": b".!?", "comma": b",;:", "bracket": b"()[]{}<>|/\\",
    "symbol": b"#$%&*+=@^_~`", "quote": b"\"'-", "line": b"\n", "accent": range(128, 256),
}
STATISTICS = ["log_bytes", "log_words", *CLASSES, "word_length", "long_words", "short_words", "repeats", "distinct", "line_words", "stop_words"]


def document_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, taken over the whole text; zeros for an empty one."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    out = np.zeros((len(size), len(STATISTICS)), np.float32)
    if not len(data):
        return out
    kind = np.zeros(256, np.uint8)
    for i, chars in enumerate(CLASSES.values()):
        kind[list(chars)] = i + 1
    kinds = kind[data]
    special = np.flatnonzero(kinds)
    text = np.searchsorted(offsets, special, "right") - 1
    table = np.bincount(text * (len(CLASSES) + 1) + kinds[special], minlength=len(size) * (len(CLASSES) + 1)).reshape(len(size), -1)[:, 1:]
    starts, lengths, bounds = word_spans(data, offsets)
    words = np.diff(bounds)
    hashes = span_hashes(lowered(data), starts, lengths)
    owner = np.repeat(np.arange(len(size)), words)

    def per_word(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=flags, minlength=len(size)) / np.maximum(words, 1)

    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((hashes, owner))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[1:] != owner[:-1])
    lines = table[:, list(CLASSES).index("line")]
    out[:, 0], out[:, 1] = np.log1p(size), np.log1p(words)
    out[:, 2:2 + len(CLASSES)] = table / np.maximum(size, 1)[:, None]
    rest = (per_word(lengths), per_word(lengths > 12), per_word(lengths < 4), per_word(again),
            np.bincount(owner[new], minlength=len(size)) / np.maximum(words, 1), np.log1p(words / (lines + 1)),
            table[:, list(CLASSES).index("stop")] / np.maximum(words, 1))
    out[:, 2 + len(CLASSES):] = np.stack(rest, axis=1)
    return out


@dataclass
class Forest:
    """Complete trees as arrays: row t holds tree t in breadth-first order."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows walk down a tree together."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, label: np.ndarray, weight: np.ndarray, trees: int = 120, depth: int = 4,
               rate: float = 0.1, bins: int = 48, penalty: float = 1.0) -> Forest:
    """Boost trees on the logistic loss; splits are sought over ``bins`` quantiles of each statistic."""
    weight = weight / weight.mean() if len(weight) else weight
    share = (weight @ label + 1) / (weight.sum() + 2)
    start = float(np.log(share / (1 - share)))
    count, width = len(rows), rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if count else np.zeros((width, bins - 1))
    binned = np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, rows.T, strict=True)])
    inner = 2**depth - 1
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    total = np.full(count, start)
    for tree in range(trees if count else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = weight * (label - chance), weight * chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            nodes, base = 2**level, 2**level - 1
            sums = np.stack([[np.bincount((node - base) * bins + b, weights=w, minlength=nodes * bins).reshape(nodes, bins)
                              for b in binned] for w in (slope, bend)]).cumsum(axis=3)
            left, whole = sums[..., :-1], sums[..., -1:]
            gain = sum(g**2 / (h + penalty) for g, h in (left, whole - left)) - whole[0]**2 / (whole[1] + penalty)
            gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            worth = gain[np.arange(nodes), best] > 1e-9
            forest.feature[tree, base:base + nodes] = feature
            forest.threshold[tree, base:base + nodes] = np.where(worth, edges[feature, cut], np.inf)
            right = (binned[feature[node - base], np.arange(count)] > cut[node - base]) & worth[node - base]
            node = 2 * node + 1 + right
        g, h = (np.bincount(node - inner, weights=w, minlength=inner + 1) for w in (slope, bend))
        forest.leaf[tree] = rate * g / (h + penalty)
        total += forest.leaf[tree][node - inner]
    return forest


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Forest:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = document_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.tolist(), pa.list_(pa.float32())), batch.column("label"), batch.column("weight")], ["row", "label", "weight"])

    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(statistics, "row array<float>, label int, weight double").toPandas()
    found = np.array(sample["row"].tolist(), np.float32).reshape(-1, len(STATISTICS))
    order = np.lexsort(found.T)
    return fit_forest(found[order], sample["label"].to_numpy(float)[order], sample["weight"].to_numpy()[order])


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every row; empty texts too."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.predict(document_statistics(batch.column("text"))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
