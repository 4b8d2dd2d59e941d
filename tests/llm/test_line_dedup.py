"""Line deduplication against a plain count over all lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from seasoncast.llm.line_dedup import LineRuns, drop_repeated_lines, line_hashes


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))


def expected(rows, min_length, min_documents):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= min_length:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < min_documents or max(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("batches", [1, 7])
def test_lines_equal_a_plain_count(spark, batches):
    rng = random.Random(batches)
    pool = [f"line number {i} " + "y" * rng.randrange(12) for i in range(30)] + ["", " ", "É " * 12]
    rows = []
    for doc in range(80):
        lines = [rng.choice([str, str.upper, lambda x: f" \t{x}\r"])(rng.choice(pool)) for _ in range(rng.randrange(1, 7))]
        rows.append((doc * 3, "\n".join(lines)))
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, pool[0]), (3, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((tuple(r) for r in drop_repeated_lines(docs, 14, 5, batches).collect()), key=repr) == expected(rows, 14, 5)


def test_runs_are_compacted_and_settled_lines_not_rewritten(spark):
    runs = LineRuns(spark, min_documents=2, fanout=3)
    for last in (9, 8, 7, 6, 5):
        rows = [(last * 10 + i, "shared by all of them\nonly in %d" % last) for i in (1, 2)]
        runs.add(line_hashes(spark.createDataFrame(rows, "doc_id long, text string"), 5))
    assert [len(level) for level in runs.levels] == [2, 1]
    assert spark.table(runs.levels[0][0]).count() == 1
    assert {r.last for r in runs.frequent().collect()} == {92, 82, 72, 62, 52}
    runs.close()


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string, lines int, h1 int")).count() == 0
