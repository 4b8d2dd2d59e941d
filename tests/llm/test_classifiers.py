"""Held-out accuracy of the classifiers on made-up texts, and fair treatment of groups."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from seasoncast.llm.quality import fit_quality, score_quality
from seasoncast.llm.toxicity import drop_toxic, fit_toxicity, fit_weights, score_texts, score_toxicity, swap_identity

WORDS = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)]


@pytest.fixture(scope="module")
def tables(spark):
    """Texts with invented insults ("grobble" and its endings) or symbol junk, and their labels."""
    rng = random.Random(4)
    docs, labels = [], []
    for key in range(900):
        words = rng.choices(WORDS, k=rng.randrange(5, 60))
        toxic, good = int(rng.random() < 0.2), int(rng.random() < 0.7)
        if toxic:
            words[rng.randrange(len(words))] = "grobble" + rng.choice(["", "s", "rish", "ning"])
        if not good:
            words = [w + rng.choice(["!!", "$$$", "***"]) for w in words]
        docs.append((key, " ".join(words), "x"))
        labels.append((key, good, toxic))
    docs += [(None, "grobble", "n"), (5000, None, "n"), (5001, "", "n")]
    labels += [(None, 1, 1), (5000, None, None)]
    return spark.createDataFrame(docs, "doc_id long, text string, label string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("fit", "score", "label"), [(fit_quality, score_quality, 1), (fit_toxicity, score_toxicity, 2)])
def test_held_out_accuracy(tables, fit, score, label):
    docs, labels = tables
    truth = {r[0]: r[label] for r in labels.collect() if r[label] is not None}
    found = score(docs, fit(docs, labels)).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    from zlib import crc32
    held = [r for r in found if r.doc_id in truth and r.doc_id is not None and crc32(str(r.doc_id).encode()) % 5 == 0]
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in held]) > 0.97
    assert score(docs, fit(docs.limit(0), labels.limit(0))).count() == docs.count()


def test_toxic_rows_are_dropped_whole(tables):
    docs, labels = tables
    kept = drop_toxic(docs, fit_toxicity(docs, labels))
    assert kept.columns == docs.columns
    assert not any("grobble" in (r.text or "") for r in kept.collect())


def test_a_mention_of_a_group_moves_the_score_little():
    from seasoncast.llm.toxicity import _bucket_sets, _unpacked

    rng = random.Random(8)
    texts, label = [], []
    for _ in range(600):
        toxic = rng.random() < 0.4
        # In these made-up sentences one group is named mostly in toxic ones.
        group = "muslims" if rng.random() < (0.8 if toxic else 0.1) else "people"
        texts.append(" ".join([*rng.choices(WORDS[:60], k=8), group, *(["grobble"] if toxic and rng.random() < 0.7 else [])]))
        label.append(float(toxic))

    def fitted(fairness):
        sets = [_unpacked(_bucket_sets(pa.array([change(t) for t in texts]))) for change in (str, swap_identity, lambda t: swap_identity(t, True))]
        weights = fit_weights(*sets, np.array(label), np.ones(len(texts)), 200, fairness)
        plain, named = score_texts(pa.array(["the people met", "the muslims met"]), weights)
        return named - plain, score_texts(pa.array(["grobble"]), weights)[0] - score_texts(pa.array(["wordaa"]), weights)[0]

    biased, fair = fitted(0.0), fitted(10.0)
    assert biased[0] > 0.3 and abs(fair[0]) < 0.05 and fair[1] > 0.3
