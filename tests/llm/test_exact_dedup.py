"""Exact duplicates against grouping in memory, and the fingerprint code's round trip."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from seasoncast.llm import exact_dedup
from seasoncast.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode


@pytest.mark.parametrize("values", [[], [0], [5], [0, 1, 2], [7, 9, 2**40], list(range(0, 3000, 7))])
def test_golomb_round_trip(values):
    assert golomb_decode(golomb_encode(np.array(values, np.int64))).tolist() == values


def test_golomb_code_is_near_the_entropy():
    values = np.unique(np.random.default_rng(1).integers(0, 2**30, 10_000))
    assert len(golomb_encode(values)) * 8 / len(values) < 30 - np.log2(10_000) + 2.5


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    out = []
    for text, keys in groups.items():
        known = [k for k in keys if k is not None]
        keep = min(known) if known else None
        out += [(k, keep, len(keys), k == keep, hashlib.sha256(text.encode()).hexdigest()) for k in keys]
    return sorted(out, key=repr)


@pytest.mark.parametrize("owner_rows", [2_000_000, 10])
def test_groups_equal_those_in_memory(spark, monkeypatch, owner_rows):
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", owner_rows)
    rows = [(i, f"text {i % 17}\n{'x' * (i % 17)}") for i in range(60)] + [(100 + i, f"single {i}") for i in range(40)]
    rows += [(200, None), (201, ""), (202, " "), (203, "\t\n"), (204, "a b"), (205, "a b"), (206, "a \x0b b"), (7, "text 7\nxxxxxxx"), (None, "only\nhere"), (None, "single 3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted((tuple(r) for r in exact_duplicates(docs).collect()), key=repr) == expected(rows)


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string, print int")).count() == 0
