"""Finding stretches of a text that repeat with a period, such as a phrase written over and over.

A run of period q agrees with itself shifted by q words, over at least as many words as its length
exceeds q. Seeds are k-grams that occur twice in a document, k being the overlap that the shortest
run of a band of lags guarantees. In a run, a gram at least as long as the period recurs exactly one
period later, so each occurrence needs to be paired with the next one only, never with all others.
For each lag a seed inside what earlier seeds cover extends the covered stretch and starts no new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from seasoncast.llm.arrays import PLACES, mix, slices, span_hashes, text_bytes, word_spans

REPEATS = 4
LEAST_WORDS = 6
_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def find_runs(words: np.ndarray, bounds: np.ndarray, repeats: int = REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs in texts given as word hashes end to end, text i being ``words[bounds[i]:bounds[i + 1]]``.

    Rows are (start, length, period), ordered by start and then period. A run has at least ``least``
    words and ``repeats`` times its smallest period, three at least, and can't be made longer.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[1:][text]
    found = [np.zeros((0, 3), np.int64)]
    alive = np.arange(len(words))
    grams, width = mix(words + text.astype(np.uint64) * PLACES[3]), 1
    low = 1
    while True:
        size = max((repeats - 1) * low, least - low)
        if low == 1:
            # The overlap is shortest at the largest lag that the minimum length still governs.
            size = min(max((repeats - 1) * lag, least - lag) for lag in range(1, least + 1))
        alive = alive[alive + size <= ends[alive]]
        if not len(alive):
            break
        while width * 2 <= size:
            grams = mix(grams * PLACES[1] + np.append(grams[width:], np.zeros(min(width, len(grams)), np.uint64)) * PLACES[2])
            width *= 2
        keys = mix(grams[alive] * PLACES[1] + grams[alive + size - width] * PLACES[2])
        order = np.argsort(keys, kind="stable")
        twice = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        first, second = alive[order[twice]], alive[order[twice + 1]]
        lag = second - first
        inside = (lag >= low) & (lag <= size)
        found.append(_stretches(first[inside], lag[inside], size))
        alive = np.union1d(first, second)
        low = size + 1
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least, repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _stretches(first: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
    """Join seeds of one lag at neighbouring words into (start, length, period)."""
    order = np.lexsort((first, lag))
    first, lag = first[order], lag[order]
    new = np.ones(len(first), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (first[1:] != first[:-1] + 1)
    at = np.flatnonzero(new)
    seeds = np.diff(np.append(at, len(first)))
    return np.stack([first[at], seeds - 1 + size + lag[at], lag[at]], axis=1)


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    Words lie between white space (space, tab and U+000A to U+000D) and are compared to the letter,
    by 64-bit hashes. Returns per row ``doc_id``, ``n_words``, ``runs`` (array of start word, length
    and period, by start and period) and ``collapsed``, the kept words joined by single spaces. A
    word goes if any run holds it after that run's first period. Null and empty texts have no words
    and an empty ``collapsed``. Rows may repeat; other columns are ignored.
    """
    schema = StructType([docs.schema["doc_id"], StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(lambda batches: _scan(batches, repeats, least), schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, counted exactly; the first by start and period among equals, null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def _scan(batches: Iterator[pa.RecordBatch], repeats: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, lengths, bounds = word_spans(data, offsets) if len(data) else (*[np.zeros(0, np.int64)] * 2, np.zeros(len(offsets), np.int64))
        runs = find_runs(span_hashes(data, starts, lengths) if len(data) else np.zeros(0, np.uint64), bounds, repeats, least)
        dropped = np.zeros(len(starts) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(dropped[:-1]) == 0
        at = np.searchsorted(runs[:, 0], bounds)
        text = np.searchsorted(bounds, runs[:, 0], "right") - 1
        columns = [pa.array(runs[:, 0] - bounds[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(bounds)),
            "runs": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays(columns, names=["start", "length", "period"])),
            "collapsed": _joined(data, starts, lengths, bounds, kept)})


def _joined(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[kept]
    starts, lengths = starts[kept], lengths[kept]
    # The byte after a word is white space unless the text ends there; it becomes the space.
    spaced = np.append(text[1:] == text[:-1], False)[:len(text)]
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts] += 1
    edges[starts + lengths + spaced] -= 1
    out = np.append(data, np.uint8(32))
    out[(starts + lengths)[spaced]] = 32
    sizes = np.bincount(text, lengths + spaced, len(bounds) - 1).astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(out[:len(data)][np.cumsum(edges[:len(data)], dtype=np.int8) > 0])).cast(pa.string())
