"""Packing tokenised documents into fixed-length training sequences.

Documents are turned into token ids and laid into rows of a fixed length by best fit in order of
decreasing length: each goes where it leaves the least room. Longer documents are split, and no
token is lost.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.llm.arrays import slices

#: How the rank files' tokenizer cuts text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE = 4096
WINDOW_TOKENS = 1_000_000
CACHED_WORDS = 250_000
SCHEMA = """sequence_id long, input_ids binary, n_tokens int, cu_seqlens array<int>, position_ids binary,
    doc_ids array<long>, doc_offsets array<long>"""


class Encoder:
    """Token ids of texts from a byte-pair rank file, remembering the words met.

    A piece never crosses from one character into a space, so a text may be encoded word by
    word, each with the space before it, unless white space follows white space around a space.
    """

    _spaces = re.compile(r"\s (?:\s|$)")
    #: Runs of white space, as the tokenizer's pattern understands it, that are too long for its look-ahead.
    _long_runs = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.single_piece = tiktoken.Encoding("piece", pat_str="(?s).+", mergeable_ranks=table, special_tokens={})
        self.end = len(table)
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> np.ndarray:
        parts, done = [], 0
        for run in self._long_runs.finditer(text):
            # The run is one piece, but for its last character if something follows.
            stop = run.end() - (run.end() < len(text))
            parts += [self._encode_part(text[done:run.start()]), np.array(self.single_piece.encode_ordinary(text[run.start():stop]), np.int32)]
            done = stop
        return np.concatenate([*parts, self._encode_part(text[done:])])

    def _encode_part(self, text: str) -> np.ndarray:
        if self._spaces.search(text):
            return np.array(self.encoding.encode_ordinary(text), np.int32)
        first, *words = text.split(" ")
        ids = self.encoding.encode_ordinary(first)
        known, encode = self.known, self.encoding.encode_ordinary
        for word in words:
            found = known.get(word)
            if found is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                found = known[word] = encode(" " + word)
            ids += found
        return np.array(ids, np.int32)


class BestFit:
    """Open rows by the room they have left, in a segment tree over room from 0 to ``length``.

    A node counts the rows in its range, so the least room that suffices is found by walking
    down the tree.
    """

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room >= ``need``, and its room."""
        node, count = need + self.size, self.count
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return self.rows[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def pack(lengths: list[int], length: int) -> list[list[int]]:
    """Rows of indices of segments, none longer than ``length``, by best fit decreasing."""
    rows, tree = [], BestFit(length)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        row, room = found or (len(rows), length)
        if found is None:
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            tree.add(row, room - lengths[i])
    return rows


def pack_documents(docs: DataFrame, rank_file: str, length: int = SEQUENCE, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Token sequences of ``length`` ids, ready for training.

    ``rank_file`` is a byte-pair rank file on the driver. Every document ends with an end-of-text
    id, one above the ranks; null and empty texts are that id alone. Packing works on windows of
    ``window_tokens`` tokens within a task. Each row has ``input_ids`` (little-endian int32,
    filled up with the end-of-text id), ``n_tokens`` before filling, ``cu_seqlens`` (0 and
    each segment's end), ``position_ids`` (int32, from 0 in each segment and in the filling), and
    for each segment its ``doc_ids`` entry and its place in the document's ids, ``doc_offsets``.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = Encoder(ranks.value)
        parts: list[tuple[int | None, int, np.ndarray]] = []
        held, first = 0, TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encoder.encode(text or ""), np.int32(encoder.end))
                parts += [(key, start, ids[start:start + length]) for start in range(0, len(ids), length)]
                held += len(ids)
            if held >= window_tokens:
                rows = _rows(parts, length, encoder.end, first)
                first += rows.num_rows
                yield rows
                parts, held = [], 0
        if parts:
            yield _rows(parts, length, encoder.end, first)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def _rows(parts: list[tuple[int | None, int, np.ndarray]], length: int, end: int, first: int) -> pa.RecordBatch:
    rows = pack([len(ids) for _, _, ids in parts], length)
    places = np.arange(length, dtype=np.int32)
    matrix, positions, ends = np.full((len(rows), length), end, np.int32), np.empty((len(rows), length), np.int32), []
    for row, members in enumerate(rows):
        bounds = np.append(0, np.cumsum([len(parts[i][2]) for i in members])).astype(np.int32)
        matrix[row, :bounds[-1]] = np.concatenate([parts[i][2] for i in members])
        starts = np.repeat(bounds, np.diff(np.append(bounds, length)))
        positions[row] = places - starts
        ends.append(bounds)
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(first, first + len(rows))), pa.array([x.tobytes() for x in matrix], pa.binary()),
        pa.array([int(x[-1]) for x in ends], pa.int32()), pa.array([x.tolist() for x in ends], pa.list_(pa.int32())),
        pa.array([x.tobytes() for x in positions], pa.binary()),
        pa.array([[parts[i][0] for i in members] for members in rows], pa.list_(pa.int64())),
        pa.array([[parts[i][1] for i in members] for members in rows], pa.list_(pa.int64()))],
        ["sequence_id", "input_ids", "n_tokens", "cu_seqlens", "position_ids", "doc_ids", "doc_offsets"])


def default_rank_file() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
