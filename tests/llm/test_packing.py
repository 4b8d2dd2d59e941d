"""Packing: exact round trips from sequences back to texts, and best fit against a plain search."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from seasoncast.llm.packing import Encoder, default_rank_file, pack, pack_documents


@pytest.fixture(scope="module")
def encoder():
    with open(default_rank_file(), "rb") as file:
        return Encoder(file.read())


def test_words_encode_like_whole_texts(encoder):
    rng = random.Random(1)
    pieces = ["a", "Été", "don't", "x1,", "…", "\n", "\t", " ", "  ", "\r\n", "12", "<|endoftext|>", "🙂", " "]
    for _ in range(3000):
        text = "".join(rng.choices([*pieces, " ", " "], k=rng.randrange(12)))
        assert encoder.encode(text).tolist() == encoder.encoding.encode_ordinary(text), repr(text)


def test_very_long_texts(encoder):
    for text in (" " * 2_000_000, "\n" * 2_000_000, "x" * 2_000_000, "a" + " \n" * 400_000 + "b c", "\t" * 3000 + " word" + "\u3000" * 1500 + "\x1c."):
        assert encoder.encoding.decode(encoder.encode(text).tolist()) == text
    for run in (" ", "\n", "\r\n", " \xa0"):
        for text in ("a b" + run * 1000 + "c d", run * 1200, run * 999 + "\n.", "x  " + run * 1001 + " y"):
            assert encoder.encode(text).tolist() == encoder.encoding.encode_ordinary(text)


def test_pack_takes_the_tightest_row():
    rng = random.Random(2)
    lengths = [rng.randrange(1, 101) for _ in range(500)]
    rows, rooms = [], []
    for size in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= size]
        if fits:
            rooms[rooms.index(min(fits))] -= size
        else:
            rooms.append(100 - size)
    rows = pack(lengths, 100)
    assert sorted(i for row in rows for i in row) == list(range(500))
    assert sorted(100 - sum(lengths[i] for i in row) for row in rows) == sorted(rooms)


def test_round_trip(spark, encoder):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices(["one", "Zwei", "trois,", "\n", "cuatro"], k=rng.choice([0, 3, 40, 900]))) for i in range(120)}
    rows = [*texts.items(), (500, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    packed = pack_documents(docs, default_rank_file(), length=256, window_tokens=5000).collect()
    parts = defaultdict(dict)
    for row in packed:
        ids, places = np.frombuffer(row.input_ids, np.int32), np.frombuffer(row.position_ids, np.int32)
        assert len(ids) == 256 and row.cu_seqlens[-1] == row.n_tokens
        assert (ids[row.n_tokens:] == encoder.end).all()
        assert np.flatnonzero(places == 0).tolist() == [x for x in row.cu_seqlens if x < 256]
        for key, offset, start, stop in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens[:-1], row.cu_seqlens[1:], strict=True):
            parts[key][offset] = ids[start:stop]
    assert len({r.sequence_id for r in packed}) == len(packed)
    for key, text in rows:
        ids = np.concatenate([parts[key][k] for k in sorted(parts[key])])
        assert ids[-1] == encoder.end
        assert encoder.encoding.decode(ids[:-1].tolist()) == (text or "")
    assert pack_documents(docs.limit(0), default_rank_file()).count() == 0
