"""Benchmark passages planted in made-up texts, with words replaced, and clean texts."""

from __future__ import annotations

import random

from seasoncast.llm.decontamination import benchmark_overlaps, drop_contaminated


def tables(spark, seed=3):
    rng = random.Random(seed)
    vocabulary = [f"v{i}" for i in range(800)] + ["the", "of", "and"] * 60
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([8, 13, 20, 60])))) for i in range(40)]
    rows, planted = [], set()
    for doc in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(0, 400))
        if doc % 3 == 0:
            item, text = rng.choice(items)
            passage = text.split()
            for at in rng.sample(range(len(passage)), len(passage) // 8):
                passage[at] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() for w in passage]
            planted.add((doc, item))
        rows.append((doc, "\n".join(words), "x"))
    rows += [(None, items[5][1], "y"), (900, None, "z"), (901, "", "z")]
    return (spark.createDataFrame(rows, "doc_id long, text string, item_id string"),
            spark.createDataFrame([*items, (None, "a b c d e f"), (77, None), (78, "one two"), (79, "")], "item_id long, text string"), planted)


def test_planted_passages_are_found_and_clean_texts_left(spark):
    docs, benchmark, planted = tables(spark)
    for block_words in (500_000, 100):
        found = benchmark_overlaps(docs, benchmark, block_words).collect()
        assert {(r.doc_id, r.item_id) for r in found if r.doc_id is not None} == planted
        assert [r.item_id for r in found if r.doc_id is None] == [5]
        assert all(r.n_equal >= 0.8 * min(13, r.n_words) for r in found)
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d in range(300) if d not in {p[0] for p in planted}} | {900, 901}


def brute(text, item):
    """Document starts of windows in which enough words agree, over every alignment."""
    a, b = text.lower().split(), item.lower().split()
    size = min(13, len(b))
    return {(shift + at, at) for shift in range(-len(b) + 1, len(a)) for at in range(max(0, -shift), min(len(b), len(a) - shift) - size + 1)
            if b and sum(a[shift + at + i] == b[at + i] for i in range(size)) >= 0.8 * size}


def test_all_alignments_are_found(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=i % 16 + 1))) for i in range(64)] + [(100, " ".join(rng.choices(vocabulary, k=40)))]
    rows = []
    for doc in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(30))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(items)[1].split()
            for at in rng.sample(range(len(passage)), len(passage) // 5):
                passage[at] = "other"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((doc, " ".join(words)))
    long = items[-1][1].split()
    rows += [(500, " ".join([*long, "between", *long])), (501, " ".join([*long[:20], "inserted", *long[20:]])), (502, "word " * 300_000 + items[-1][1])]
    found = {}
    for r in benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect():
        found.setdefault((r.doc_id, r.item_id), []).append((r.doc_start, r.item_start, r.n_words, r.n_equal))
    expected = {(doc, item): brute(text, passage) for doc, text in rows[:-1] for item, passage in items}
    assert {k for k, v in expected.items() if v} == {k for k in found if k[0] != 502}
    assert sorted(found[500, 100]) == [(0, 0, 40, 40), (41, 0, 40, 40)]
    assert [r[:2] for r in sorted(found[501, 100])] == [(0, 0), (21, 20)]
    assert found[502, 100] == [(300_000, 0, 40, 40)]


def test_empty_tables(spark):
    docs, benchmark, _ = tables(spark)
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0
