"""Word hashing over whole Arrow batches: the numpy core the text operators share.

Words are runs of characters other than space, tab and the line breaks U+000A to U+000D; A-Z
count as a-z. A word becomes a 64-bit hash of its bytes, so a batch of documents is a flat
array of word hashes with one offset per document, and shingles, seeds and n-grams are sums
over shifted copies of that array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
#: Masks that keep the first n bytes of a little-endian 8-byte load.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
#: One odd multiplier for each position of a shingle, seed or n-gram.
PLACES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so it adds no collisions)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and each row's offset; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    if buffer is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and length of every word of every text, and each text's offset into them."""
    inside = (data != 32) & ((data - np.uint8(9)) > 4)
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    kept = inside[cuts[:-1]]
    starts = cuts[:-1][kept]
    return starts, np.diff(cuts)[kept], np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    loads = np.ndarray((len(data) + 1,), np.uint64, padded, strides=(1,))
    hashes = mix((loads[starts] & _KEEP[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * PLACES[0])
    rest, done = np.flatnonzero(lengths > 8), 8
    while len(rest):
        left = lengths[rest] - done
        hashes[rest] = mix(hashes[rest] * PLACES[1] + (loads[starts[rest] + done] & _KEEP[np.minimum(left, 8)]))
        rest, done = rest[left > 8], done + 8
    return hashes


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text: the hashes, and each text's offset into them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, lengths, bounds = word_spans(data, offsets)
    return span_hashes(lowered(data), starts, lengths), bounds


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of ``size`` words of each text, end to end, with offsets.

    A text with fewer words has its whole word sequence as its one shingle; one without words
    has none.
    """
    counts = np.diff(bounds)
    runs = np.zeros(len(words), np.uint64)
    for i in range(min(size, len(words))):
        runs[:len(words) - i] += words[i:] * PLACES[i]
    runs = mix(runs)
    sets, sizes = [], np.zeros(len(counts), np.int64)
    for row in np.flatnonzero(counts):
        start, stop = bounds[row], bounds[row + 1]
        if stop - start >= size:
            found = np.sort(runs[start:stop - size + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            found = found[keep]
        else:
            n = int(stop - start)
            found = mix(np.array([(words[start:stop] * PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)], np.uint64))
        sets.append(found)
        sizes[row] = len(found)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.append(0, np.cumsum(sizes))
