"""Model probabilities against plain counting, and scores that tell two made-up topics apart."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from seasoncast.llm.lm_scoring import score_documents


def plain_entropy(texts, text, size):
    """Bits per token of an interpolated bigram model with add-one single probabilities."""
    single, pairs = Counter(), Counter()
    for words in map(str.split, texts):
        single.update(words)
        pairs.update(zip(words, words[1:]))
    bits, before = 0.0, None
    for word in text.split():
        chance = (single[word] + 1) / (sum(single.values()) + size)
        if before is not None:
            follow = sum(n for (a, _), n in pairs.items() if a == before)
            base = max(single[before], 1)
            chance = 0.7 * pairs[before, word] / base + (1 - 0.7 * follow / base) * chance
        bits -= math.log2(chance)
        before = word
    return bits / max(1, len(text.split()))


@pytest.mark.parametrize("bucket_bytes", [1 << 23, 300])
def test_entropies_equal_plain_counts(spark, bucket_bytes):
    rng = random.Random(6)
    topics = [[f"{t}{i}" for i in range(12)] + ["and", "the"] for t in "ab"]
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=rng.randrange(1, 15))), i % 2 == 0) for i in range(60)]
    docs = spark.createDataFrame([*rows, (98, None, None), (99, "", False)], "doc_id long, text string, target boolean")
    found = {r.doc_id: r for r in score_documents(docs, bucket_bytes=bucket_bytes).collect()}
    assert len(found) == len(rows) + 2
    size = len({w for _, t, _ in rows for w in t.split()}) + 1
    for key, text, _ in rows[:20]:
        assert found[key].target_entropy == pytest.approx(plain_entropy([t for _, t, x in rows if x], text, size))
        assert found[key].background_entropy == pytest.approx(plain_entropy([t for _, t, x in rows if not x], text, size))
    assert found[98].score == found[99].score == 0
    assert all((found[key].score < 0) == target for key, text, target in rows if len(text.split()) > 4)
    assert score_documents(docs.limit(0)).count() == 0


def test_rare_words_count_in_a_large_corpus(spark):
    common = " ".join(["the"] * 1000)
    rows = [(i, common, False) for i in range(300)] + [(1000, "rare pair", True), (1001, "rare pair", True), (1002, "other words", False)]
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, target boolean")).collect()}
    for key, text, _ in rows[-3:]:
        assert found[key].target_entropy == pytest.approx(plain_entropy([t for _, t, x in rows if x], text, 6))
        assert found[key].background_entropy == pytest.approx(plain_entropy([t for _, t, x in rows if not x], text, 6))
