"""Finding benchmark passages in training documents, also with some words replaced.

Spaced seeds are masks over consecutive words that compare some positions and ignore others. A
seed's hash is equal in both texts although an ignored word differs, so several masks together
meet passages that no run of equal words would. Each hit fixes an alignment of document and
benchmark item; it counts if most words around it agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.llm.arrays import PLACES, mix, slices, text_bytes, word_hashes

#: Positions that each seed compares: five words each. Together they meet every 13 words of which two differ.
SPACED = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 4, 6), (0, 2, 3, 5, 7), (0, 1, 4, 6, 7))
#: Seeds for pieces of items that are shorter than the window.
PIECES = tuple(tuple(range(size)) for size in range(1, 6))
SEEDS = SPACED + PIECES
WINDOW = 13
AGREEMENT = 0.8
BLOCK_WORDS = 500_000
_FILTER_BITS = 22


@dataclass
class Passages:
    """A block of benchmark items with the index of their seeds."""

    items: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    present: np.ndarray
    used: list[int]
    """The seeds that some item has."""


def seed_hashes(words: np.ndarray, seed: int) -> np.ndarray:
    """Hash of the seed at each word where it fits."""
    span = SEEDS[seed][-1] + 1
    count = max(0, len(words) - span + 1)
    total = np.full(count, (PLACES[20:21] * np.uint64(seed))[0], np.uint64)
    for place, offset in enumerate(SEEDS[seed]):
        total += words[offset:offset + count] * PLACES[place]
    return mix(total)


def _index(items: list[int], texts: list[str]) -> Passages:
    words, bounds = word_hashes(*text_bytes(pa.array(texts, pa.string())))
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(items)), sizes)
    wanted: list[list[np.ndarray]] = [[] for _ in SEEDS]
    for seed, offsets in enumerate(SPACED):
        count = max(0, len(words) - offsets[-1])
        wanted[seed].append(np.flatnonzero((owner[:count] == owner[offsets[-1]:]) & (sizes[owner[:count]] >= WINDOW)))
    for size in range(1, WINDOW):
        # Of one piece more than there are words that may differ, one is whole.
        cuts = np.linspace(0, size, size - _needed(size) + 2).astype(int)
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            wanted[len(SPACED) + stop - start - 1].append(bounds[:-1][sizes == size] + start)
    places = [np.concatenate(x or [np.zeros(0, np.int64)]) for x in wanted]
    seeds = np.concatenate([seed_hashes(words, seed)[at] for seed, at in enumerate(places)])
    used, places = [seed for seed, at in enumerate(places) if len(at)], np.concatenate(places)
    order = np.argsort(seeds, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[(seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return Passages(np.array(items, np.int64), words, bounds, seeds[order], places[order], present, used)


def _needed(size: int) -> int:
    """Words that must agree in a window of ``size``."""
    return math.ceil(AGREEMENT * size - 1e-9)


def passage_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size; items without an id or text are left out.

    An item of more than ``block_words`` words makes a block of its own.
    """
    items, texts, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        held += row[1].count(" ") + row[1].count("\n") + 1
        if held >= block_words:
            yield _index(items, texts)
            items, texts, held = [], [], 0
    if items:
        yield _index(items, texts)


def _overlaps(words: np.ndarray, bounds: np.ndarray, known: Passages) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of agreeing words: text, item, start and passage start in words, length, equal words."""
    found: dict[tuple[int, int], list[tuple]] = {}
    at_doc, at_item = [], []
    for seed in known.used:
        hashes = seed_hashes(words, seed)
        maybe = np.flatnonzero(known.present[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(known.seeds, hashes[maybe], side) for side in ("left", "right"))
        count = high - low
        at_doc.append(np.repeat(maybe, count))
        at_item.append(known.places[np.repeat(low - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())]
                       if count.sum() else np.zeros(0, np.int64))
    if not sum(map(len, at_doc)):
        return []
    at_doc, at_item = np.concatenate(at_doc), np.concatenate(at_item)
    text = np.searchsorted(bounds, at_doc, "right") - 1
    item = np.searchsorted(known.bounds, at_item, "right") - 1
    for row, passage, shift in np.unique(np.stack([text, item, at_doc - at_item]), axis=1).T:
        start = max(bounds[row], known.bounds[passage] + shift)
        stop = min(bounds[row + 1], known.bounds[passage + 1] + shift)
        size = min(WINDOW, int(known.bounds[passage + 1] - known.bounds[passage]))
        if stop - start < size:
            continue
        equal = np.append(0, np.cumsum(words[start:stop] == known.words[start - shift:stop - shift]))
        good = np.flatnonzero(equal[size:] - equal[:-size] >= _needed(size))
        if not len(good):
            continue
        same = np.flatnonzero(np.diff(equal))
        for windows in np.split(good, np.flatnonzero(np.diff(good) > size) + 1):
            # A run starts and ends with a word that agrees.
            first = int(same[np.searchsorted(same, windows[0])])
            last = int(same[np.searchsorted(same, windows[-1] + size) - 1]) + 1
            found.setdefault((int(row), int(passage)), []).append(
                (int(start - bounds[row] + first), int(start - shift - known.bounds[passage] + first), last - first, int(equal[last] - equal[first])))
    return [(row, int(known.items[passage]), *run) for (row, passage), runs in found.items() for run in _separate(runs)]


def _separate(runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Runs in the order of the text, without those that lie for more than half in runs with more equal words."""
    kept, low = [], min(r[0] for r in runs)
    covered = np.zeros(max(r[0] + r[2] for r in runs) - low, bool)
    for run in sorted(runs, key=lambda r: (-r[3], r)):
        words = covered[run[0] - low:run[0] - low + run[2]]
        if 2 * np.count_nonzero(words) <= len(words):
            words[:] = True
            kept.append(run)
    return sorted(kept)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where documents hold passages of a benchmark.

    A document overlaps an item if, in one alignment, at least 80 % of 13 consecutive words (of
    all words, for a shorter item) agree; case and white space don't count. The benchmark is indexed in blocks of at most about
    ``block_words`` words, and all documents are read against each.

    Returns a row for every separate run of such words: ``doc_id``, ``item_id``, ``doc_start`` and
    ``item_start`` (in words), ``n_words`` and ``n_equal``. A passage that stands in a document
    twice, or in two halves around an inserted word, gives two rows. Of runs that overlap by more
    than half, the one with more equal words counts. Rows and items may repeat, and each counts.
    """
    schema = "doc_id long, item_id long, doc_start long, item_start long, n_words long, n_equal long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in passage_blocks(benchmark, block_words):
        found = found.union(docs.mapInArrow(_per_slice(docs, block, _rows), schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows that overlap no benchmark item, with all their columns."""
    for block in passage_blocks(benchmark, block_words):
        docs = docs.mapInArrow(_per_slice(docs, block, _clean), docs.schema)
    return docs


def _per_slice(docs: DataFrame, block: Passages, result: Callable) -> Callable:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield result(batch, _overlaps(*word_hashes(*text_bytes(batch.column("text"))), shared.value))

    return run


def _rows(batch: pa.RecordBatch, hits: list[tuple]) -> pa.RecordBatch:
    rows = batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
    rest = [pa.array([h[i] for h in hits], pa.int64()) for i in range(1, 6)]
    return pa.RecordBatch.from_arrays([rows, *rest], ["doc_id", "item_id", "doc_start", "item_start", "n_words", "n_equal"])


def _clean(batch: pa.RecordBatch, hits: list[tuple]) -> pa.RecordBatch:
    keep = np.ones(batch.num_rows, bool)
    keep[[h[0] for h in hits]] = False
    return batch.filter(pa.array(keep))
