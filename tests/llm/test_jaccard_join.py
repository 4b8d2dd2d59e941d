"""The similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from seasoncast.llm.jaccard_join import jaccard_components, keep_one_per_component, link_sets


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute(rows, size, percent):
    """Smallest doc_id reachable through links, by comparing every pair."""
    sets = {}
    for key, text in rows:
        sets.setdefault(key, []).append(shingles(text, size))
    label = {key: key for key in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and any(
        x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def corpus(seed=1, bases=12, copies=14):
    """Made-up texts: random words, near copies at many distances, a shared passage and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=25)
    rows = []
    for _ in range(bases):
        base = rng.choices(vocabulary, k=rng.choice([2, 4, 9, 12, 30, 80, 250]))
        if rng.random() < 0.5:
            base += passage
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5, 9])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                text = text[: max(1, len(text) - rng.randrange(4))]
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(text).upper() if rng.random() < 0.2 else " ".join(text)))
    return rows + [(len(rows) + i, t) for i, t in enumerate([None, "", " \n ", "one", "One", "a b", "a b"])]


@pytest.mark.parametrize(("size", "percent", "region"), [(3, 90, 10**7), (5, 80, 10**7), (3, 90, 300), (3, 60, 2000)])
def test_components_equal_brute_force(spark, size, percent, region):
    rows = corpus(seed=size + percent)
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), size, percent, region).collect()
    expected = brute(rows, size, percent)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(shingles(t, size)) for k, t in rows}


def test_link_sets_with_two_clusters_and_strays():
    rng = np.random.default_rng(3)
    sets = []
    for cluster in range(2):
        base = rng.integers(0, 2**40, 120, dtype=np.uint64)
        for _ in range(60):
            sets.append(np.unique(np.concatenate([base[rng.random(120) > 0.06], rng.integers(0, 2**40, rng.integers(0, 9), dtype=np.uint64)])))
    labels = link_sets(sets, 90)
    plain = brute([(i, " ".join(map(str, x))) for i, x in enumerate(sets)], 1, 90)
    assert labels.tolist() == [plain[i] for i in range(len(sets))]


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(30))
    rows = [(None, text, 1), (5, text, 2), (5, text, 2), (5, "other words entirely here", 3), (7, text + " more", 4), (9, "other words entirely here", 5), (8, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = {(r.doc_id, r.n_shingles): r.component_id for r in jaccard_components(docs, 3, 90).collect()}
    assert found == {(None, 28): None, (5, 28): 5, (5, 2): 5, (7, 29): 5, (9, 2): 5, (8, 0): 8}
    kept = keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 5, 5, 5, 8]
    assert jaccard_components(docs.limit(0)).count() == 0
