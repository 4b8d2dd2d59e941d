"""Budgets against a plain recursion, and the documents drawn against the budgets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from seasoncast.llm.mixing import leaf_budgets, mix_sources

LEVELS = ["domain", "lang", "source"]
WEIGHTS = {"domain": {"web": 3, "books": 2, "none": 0}, "source": {"a": 2.5}}


def fill(budget, rooms, weights):
    """Share a budget by weight, again and again, until no child is over its room."""
    given = dict.fromkeys(rooms, 0.0)
    open_ = {k for k in rooms if weights[k] > 0}
    while open_:
        rate = (budget - sum(given[k] for k in rooms if k not in open_)) / sum(weights[k] for k in open_)
        full = {k for k in open_ if rooms[k] <= rate * weights[k]}
        if not full:
            return given | {k: rate * weights[k] for k in open_}
        given |= {k: rooms[k] for k in full}
        open_ -= full
    return given


def recursion(leaves, budget, epochs, depth=0, path=()):
    if depth == len(LEVELS):
        return {path: budget}
    room = defaultdict(float)
    for leaf, words in leaves.items():
        if leaf[:depth] == path:
            usable = all(WEIGHTS.get(level, {}).get(v, 1) for level, v in zip(LEVELS, leaf, strict=True))
            room[leaf[depth]] += words * epochs * usable
    weights = {k: WEIGHTS.get(LEVELS[depth], {}).get(k, 1) for k in room}
    out = {}
    for child, share in fill(budget, room, weights).items():
        out |= recursion(leaves, share, epochs, depth + 1, (*path, child))
    return out


@pytest.mark.parametrize("share", [0.1, 0.7, 1.0, 2.5, 9.0])
def test_budgets_equal_a_plain_recursion(spark, share):
    rng = random.Random(5)
    leaves = {(d, g, s): rng.choice([3, 40, 500, 6000]) for d in ("web", "books", "none", None) for g in ("en", "de") for s in ("a", "b", "c")}
    table = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, words long")
    budget = share * sum(leaves.values())
    found = {(r.domain, r.lang, r.source): r.budget for r in leaf_budgets(table, LEVELS, WEIGHTS, budget, 2).collect()}
    assert found == pytest.approx(recursion(leaves, budget, 2))


def test_documents_drawn(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 30)), rng.choice(["en", None]), "big" if i < 900 else "small", i) for i in range(1000)]
    rows += [(2000, None, "en", "big", 0), (2001, "", "fr", "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words int")
    drawn = mix_sources(docs, ["lang", "source"], {}, share=0.5, max_epochs=3, seed=4)
    assert drawn.columns == [*docs.columns, "epoch"]
    found = drawn.collect()
    held, taken = Counter(), Counter()
    for r in rows:
        held[r[2], r[3]] += len((r[1] or "").split())
    for r in found:
        taken[r.lang, r.source] += len((r.text or "").split())
    budgets = {(lang, source): 0.25 * sum(held.values()) / 2 for lang in ("en", None) for source in ("big", "small")}
    small = {k: min(3 * held[k], v) for k, v in budgets.items()}
    for lang in ("en", None):
        small[lang, "big"] += budgets[lang, "small"] - small[lang, "small"]
        for source in ("big", "small"):
            assert 0 <= small[lang, source] - taken[lang, source] < 30
    copies = Counter(r.doc_id for r in found)
    assert all(sorted(r.epoch for r in found if r.doc_id == k) == list(range(n)) for k, n in list(copies.items())[:50])
    again = mix_sources(docs.repartition(7), ["lang", "source"], {}, share=0.5, max_epochs=3, seed=4)
    assert Counter(r.doc_id for r in again.collect()) == copies


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, lang string"), ["lang"], {}).count() == 0
