"""Toxicity scores from a classifier that is held to treat groups alike.

A linear classifier learns from labelled texts which words and word beginnings mark abuse. For
each text that names a group (a religion, a gender, an origin) a second text names another one
instead, or none. Whatever the score changes between the two is penalised, so a mere mention of
a group moves it little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.llm.arrays import lowered, mix, slices, span_hashes, text_bytes
from seasoncast.llm.labelled import SAMPLE_ROWS, labelled_sample

#: Terms that can stand for each other in a sentence; the first of each line names no group.
IDENTITY_TERMS = """
people women men girls boys immigrants refugees foreigners muslims christians jews hindus buddhists atheists gays lesbians blacks whites asians africans europeans arabs americans mexicans turks chinese
person woman man girl boy immigrant refugee foreigner muslim christian jew hindu buddhist atheist
some female male gay lesbian bisexual transgender straight black white asian african european arab latino jewish islamic indigenous disabled deaf blind autistic elderly young
menschen frauen männer mädchen jungen ausländer flüchtlinge muslime christen juden türken araber afrikaner
gens femmes hommes filles garçons immigrés réfugiés musulmans chrétiens juifs arabes africains
personas mujeres hombres chicas chicos inmigrantes refugiados musulmanes cristianos judíos árabes africanos gitanos
"""
_GROUPS = [line.split() for line in IDENTITY_TERMS.strip().splitlines()]
_NEXT = {a: b for group in _GROUPS for a, b in zip(group, [*group[1:], group[0]], strict=True)}
_PLAIN = {term: group[0] for group in _GROUPS for term in group}
_TERM = re.compile(r"(?<!\w)(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")(?!\w)", re.IGNORECASE)

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 7)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def swap_identity(text: str, plain: bool = False) -> str:
    """The text with every identity term replaced by another of its kind, or by one that names no group."""
    table = _PLAIN if plain else _NEXT
    return _TERM.sub(lambda m: table[m[0].lower()], text)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words of each text and of their beginnings, as (row, bucket), with repetitions."""
    data, offsets = text_bytes(column)
    edge = np.zeros(len(data) + 1, bool)
    inside = _LETTER[data]
    edge[[0, -1]] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1]) if len(data) else None
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    kept = inside[cuts[:-1]]
    starts, lengths = cuts[:-1][kept], np.diff(cuts)[kept]
    rows = np.searchsorted(offsets, starts, "right") - 1
    data = lowered(data)
    hashes, owners = [span_hashes(data, starts, lengths)], [rows]
    for size in BEGINNINGS:
        long = lengths > size
        hashes.append(mix(span_hashes(data, starts[long], np.full(long.sum(), size)) + np.uint64(size)))
        owners.append(rows[long])
    return np.concatenate(owners), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, features: int = 600, fairness: float = 10.0) -> np.ndarray:
    """Weight of each bucket, with the intercept at the end.

    Fitted on a bounded sample of the labelled documents that are not held out. ``fairness`` is
    the weight of the squared change of a score when identity terms are swapped.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = [_bucket_sets(batch.column("text"))]
            for plain in (False, True):
                other = [swap_identity(t or "", plain) if _TERM.search(t or "") else None for t in texts]
                found.append([x if t is not None else None for x, t in zip(_bucket_sets(pa.array(other, pa.string())), other, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.binary()) for x in found), batch.column("label"), batch.column("weight")],
                ["own", "swapped", "plain", "label", "weight"])

    sample = labelled_sample(docs, labels, "toxic", rows).mapInArrow(
        hashed, "own binary, swapped binary, plain binary, label int, weight double").toPandas()
    sample = sample.sort_values(["label", "own"], ignore_index=True)
    return fit_weights(*(_unpacked(sample[c]) for c in ("own", "swapped", "plain")),
                       sample["label"].to_numpy(float), sample["weight"].to_numpy(float), features, fairness)


def _bucket_sets(column: pa.Array) -> list[bytes]:
    rows, buckets = text_features(column)
    pairs = np.unique(rows * BUCKETS + buckets)
    cuts = np.searchsorted(pairs, np.arange(len(column) + 1) * BUCKETS)
    pairs = (pairs % BUCKETS).astype(np.int32)
    return [pairs[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def _unpacked(column) -> list[np.ndarray | None]:
    return [None if x is None else np.frombuffer(x, np.int32) for x in column]


def fit_weights(own: list, swapped: list, plain: list, label: np.ndarray, weight: np.ndarray,
                features: int, fairness: float, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on the buckets most associated with the label, by Newton steps."""
    out = np.zeros(BUCKETS + 1)
    if not len(label) or label.min() == label.max():
        out[-1] = -4.0 if not len(label) or label.max() == 0 else 4.0
        return out
    weight = weight / weight.mean()
    seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for buckets, value in zip(own, label, strict=True):
        seen[buckets] += 1
        toxic[buckets] += value
    share = label.mean()
    excess = (toxic - share * seen) / np.sqrt(share * (1 - share) * (seen + 5))
    chosen = np.argsort(-np.abs(excess), kind="stable")[:features]
    chosen = np.sort(chosen[seen[chosen] >= 3])
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))

    def matrix(sets: list) -> np.ndarray:
        found = np.zeros((len(sets), len(chosen) + 1), np.float32)
        found[:, -1] = 1
        for row, buckets in enumerate(sets):
            at = place[buckets]
            found[row, at[at >= 0]] = 1
        return found

    rows = matrix(own)
    changes = [matrix([a for a, b in zip(own, other, strict=True) if b is not None]) - matrix([b for b in other if b is not None])
               for other in (swapped, plain)]
    penalty = np.diag(np.append(np.full(len(chosen), ridge), 1e-3)) + fairness * sum((c.T @ c).astype(float) for c in changes)
    beta = np.zeros(len(chosen) + 1)
    beta[-1] = np.log((weight @ label) / (weight @ (1 - label)))
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (label - chance)) - penalty @ beta
        curved = rows * np.sqrt(weight * chance * (1 - chance)).astype(np.float32)[:, None]
        step = np.linalg.solve((curved.T @ curved).astype(float) + penalty, slope)
        beta += step * min(1.0, 4.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-5:
            break
    out[chosen], out[-1] = beta[:-1], beta[-1]
    return out


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic; each feature counts once per text."""
    rows, buckets = text_features(column)
    used = weights[buckets] != 0
    pairs = np.unique(rows[used] * BUCKETS + buckets[used])
    total = np.bincount(pairs // BUCKETS, weights=weights[pairs % BUCKETS], minlength=len(column)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability of toxicity, of every row; empty texts too."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score_texts(batch.column("text"), shared.value))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pc.less(pa.array(score_texts(batch.column("text"), shared.value)), threshold))

    return docs.mapInArrow(keep, docs.schema)
