"""Components against union in memory."""

from __future__ import annotations

import random

from seasoncast.llm.components import components


def test_components_equal_union_in_memory(spark):
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(60)] + [(500, 500 + i) for i in range(1, 200)] + [(499, 650), (900, 900), (5, None)]
    edges += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)]
    label = {}
    for a, b in edges:
        if b is not None and a != b:
            label.setdefault(a, a), label.setdefault(b, b)
    for _ in range(400):
        for a, b in edges:
            if b is not None and a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(label)
    assert {r.id: r.component for r in found} == label
