"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seasoncast.llm.periodic_runs import find_runs, periodic_runs, strongest_run


def brute(words, repeats=4, least=6):
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(least, repeats * period):
                runs.setdefault((start, length), period)
            start = stop + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def texts():
    draw = random.Random(3)
    rows = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "a b c d " * 3 + "a b c", "a b c d " * 4, "a\x0bb  a\nb\ta b a b",
            "x " * 9 + "y " * 9, ("a a b " * 5 + "c ") * 4, "é ü é ü é ü é ü é", "one\xa0word " * 7]
    for _ in range(300):
        words = [draw.choice("ab") for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            at, period = draw.randrange(len(words) + 1), draw.randrange(1, 30)
            words[at:at] = (draw.choices("abcde", k=period) * 6)[:draw.randrange(2, 6) * period + draw.randrange(3)]
        rows.append(" ".join(words))
    return rows


@pytest.mark.parametrize(("repeats", "least"), [(4, 6), (3, 6), (5, 12)])
def test_runs_equal_brute_force(repeats, least):
    rows = [(x or "").split() for x in texts()]
    codes = {w: i for i, w in enumerate(sorted({w for r in rows for w in r}))}
    flat = np.array([codes[w] for r in rows for w in r], np.uint64)
    bounds = np.append(0, np.cumsum([len(r) for r in rows]))
    found = find_runs(flat, bounds, repeats, least)
    expected = [(s + bounds[i], n, q) for i, r in enumerate(rows) for s, n, q in brute(r, repeats, least)]
    assert [tuple(x) for x in found.tolist()] == sorted(expected)


def test_table_of_texts(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(rows)] + [(0, "a b " * 5, 2), (None, "b " * 7, 3)], "doc_id long, text string, runs int").repartition(3)
    got = periodic_runs(docs).withColumn("best", strongest_run(F.col("runs"))).collect()
    assert len(got) == len(rows) + 2
    by_id = {r.doc_id: r for r in got if r.doc_id}
    for key, text in enumerate(rows[1:], 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = brute(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        row = by_id[key]
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.best == (max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2])) if runs else None)


def test_very_long_texts_and_no_rows(spark):
    rows = [(1, "lorem " * 400_000), (2, " " * 2_000_000), (3, "x" * 2_000_000), (4, " ".join(map(str, range(200_000))) + " again" * 8)]
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(r) for r in got[1].runs] == [(0, 400_000, 1)] and got[1].collapsed == "lorem"
    assert got[2].n_words == 0 and got[3].collapsed == rows[2][1]
    assert [tuple(r) for r in got[4].runs] == [(200_000, 8, 1)]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
