"""Scoring documents by the difference of two language models' cross-entropies.

Two bigram models share one vocabulary and one smoothing. One is counted on target documents, the
other on all the rest. A document that the target model finds easier per token than the
background model does is like the target.

Every word and every bigram counts, so the counts grow with the corpus and never leave Spark.
Documents are dealt into buckets and keys into parts. Each bucket sends its distinct keys with its
own counts to the parts that own them, and each part answers with the counts of the whole corpus.
A frequent key is thus sent once by each bucket, however often it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.llm.arrays import PLACES, mix, text_bytes, word_hashes

BUCKET_BYTES = 2 << 20
BUCKETS_PER_PART = 4
_WORD = np.uint64(1)


@dataclass
class BucketKeys:
    """The distinct keys of a bucket of texts, and where each token's keys are among them."""

    keys: np.ndarray
    """Sorted hashes; those of words are odd, those of bigrams even."""
    word: np.ndarray
    pair: np.ndarray
    """The bigram of each token and the next one, or the end of the text."""
    end: np.ndarray
    """The bigram of each token and the end of a text, whether or not it stands there."""
    bounds: np.ndarray
    """Each text's offset into the tokens."""


def _bucket_keys(texts: pa.ChunkedArray) -> BucketKeys:
    hashes, bounds = word_hashes(*text_bytes(pa.concat_arrays([x.cast(pa.large_string()) for x in texts.chunks])))
    following = np.roll(hashes, -1)
    following[bounds[1:][np.diff(bounds) > 0] - 1] = 0
    words, at = np.unique(hashes, return_inverse=True)
    pairs, ends = mix(hashes * PLACES[1] + following * PLACES[2]), mix(words * PLACES[1])
    keys, found = np.unique(np.concatenate([words | _WORD, ends & ~_WORD, pairs & ~_WORD]), return_inverse=True)
    return BucketKeys(keys, found[:len(words)][at], found[2 * len(words):], found[len(words):2 * len(words)][at], bounds)


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed with equal places of all values side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    coded = [x.as_py() for x in column]
    planes = [pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in coded]
    return [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for x in planes]


def score_documents(docs: DataFrame, pair_weight: float = 0.7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Cross-entropy of each document under both models, in bits per token.

    ``docs`` has ``doc_id``, ``text`` and a boolean ``target``; both models are counted on all of
    its rows. Returns one row per input row: ``doc_id``, ``n_tokens``, ``target_entropy``,
    ``background_entropy`` and ``score``, the first minus the second: the lower, the more like
    the target. Null and empty texts have no tokens and a score of 0.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    parts = 1 + buckets // BUCKETS_PER_PART
    # A row's bucket follows from its content, so it is the same whenever the row is read.
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("target", F.lit(False)).alias("target")).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)))
    asked = dealt.groupBy("bucket").applyInArrow(lambda rows: _ask(rows, parts), "bucket long, part long, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(
        _answer, "bucket long, part long, counts binary, words long, target long, background long")
    return dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        lambda rows, counts: _score(rows, counts, pair_weight),
        "doc_id long, n_tokens long, target_entropy double, background_entropy double, score double")


def _ask(rows: pa.Table, parts: int) -> pa.Table:
    """One message to every part: the bucket's keys that it owns, and their target and background counts here."""
    found = _bucket_keys(rows["text"])
    target = np.repeat(rows["target"].to_numpy(), np.diff(found.bounds))
    counts = np.stack([np.bincount(np.concatenate([found.word[x], found.pair[x]]), minlength=len(found.keys)) for x in (target, ~target)])
    owners = ((found.keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = np.searchsorted(owners, np.arange(parts + 1, dtype=np.uint64))
    spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({
        "bucket": pa.array([rows["bucket"][0].as_py()] * parts, pa.int64()), "part": pa.array(range(parts), pa.int64()),
        "keys": pa.array([_packed(np.diff(found.keys[x], prepend=np.uint64(0))) for x in spans], pa.binary()),
        "counts": pa.array([_packed(counts[:, x]) for x in spans], pa.binary())})


def _counts(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([x.reshape(2, -1) for x in _unpacked(column, np.int64)], axis=1)


def _answer(asked: pa.Table) -> pa.Table:
    """The corpus's counts of the keys in each message, in their order, with the part's distinct words and tokens.

    Every bucket hears from every part, so it can add these up to the size of the corpus.
    """
    keys = [np.cumsum(x, dtype=np.uint64) for x in _unpacked(asked["keys"], np.uint64)]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.stack([np.bincount(at, x, len(known)) for x in _counts(asked["counts"])]).astype(np.int64)
    words = known & _WORD == _WORD
    target, background = totals[:, words].sum(axis=1)
    stops = np.cumsum([len(x) for x in keys])
    rest = {"words": int(words.sum()), "target": int(target), "background": int(background)}
    return pa.table({
        "bucket": asked["bucket"], "part": asked["part"],
        "counts": pa.array([_packed(totals[:, at[stop - len(x):stop]]) for x, stop in zip(keys, stops)], pa.binary()),
        **{name: pa.array([value] * len(keys), pa.int64()) for name, value in rest.items()}})


def _score(rows: pa.Table, answers: pa.Table, pair_weight: float) -> pa.Table:
    found, answers = _bucket_keys(rows["text"]), answers.sort_by("part")
    counts = _counts(answers["counts"])
    tokens = np.array([[pc.sum(answers[x]).as_py()] for x in ("target", "background")])
    word = counts[:, found.word]
    # One more than the distinct words, for words that the corpus doesn't have.
    chance = (word + 1) / (tokens + pc.sum(answers["words"]).as_py() + 1)
    share = pair_weight / np.maximum(word, 1)
    joint, left = share * counts[:, found.pair], 1 - share * (word - counts[:, found.end])
    later = np.ones(len(found.word), bool)
    later[found.bounds[:-1][np.diff(found.bounds) > 0]] = False
    later = np.flatnonzero(later)
    chance[:, later] = joint[:, later - 1] + left[:, later - 1] * chance[:, later]
    sums = np.cumsum(np.pad(-np.log2(chance), ((0, 0), (1, 0))), axis=1)
    n_tokens = np.diff(found.bounds)
    target, background = (sums[:, found.bounds[1:]] - sums[:, found.bounds[:-1]]) / np.maximum(n_tokens, 1)
    return pa.table({"doc_id": rows["doc_id"], "n_tokens": n_tokens, "target_entropy": target,
                     "background_entropy": background, "score": target - background})
