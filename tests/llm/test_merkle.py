"""Merkle manifests against trees built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from seasoncast.llm import merkle
from seasoncast.llm.merkle import fold_proof, leaf_hash, merkle_manifest, proof_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(hashes, fanout):
    """The root, and for each leaf its siblings from the bottom up."""
    siblings, groups = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + fanout, len(hashes))) for i in range(0, len(hashes), fanout)]
        for run in runs:
            for at in run:
                for leaf in groups[at]:
                    siblings[leaf] += [hashes[i] for i in run if i != at]
        hashes, groups = [digest(*(hashes[i] for i in run)) for run in runs], [[x for i in run for x in groups[i]] for run in runs]
    return hashes[0], siblings


def expected(rows, fanout):
    """Rows are (doc_id, lang, text)."""
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf for _, _, leaf in sorted(by_lang[lang])], fanout) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs], fanout)
    return sorted(
        (known, key, leaf, trees[lang][0], root, digest(*own, *up))
        for lang, up in zip(langs, above, strict=True)
        for (known, key, leaf), own in zip(sorted(by_lang[lang]), trees[lang][1], strict=True))


def documents():
    rows = [(i, "en", f"text {i}") for i in range(0, 150, 2)] + [(i, "de", "same") for i in range(33)] + [(i, "fr", None) for i in range(4)]
    return [*rows, (7, None, "no language"), (8, "", "empty language"), (9, "é", "x" * 500_000), (None, "en", ""), (None, "en", "b"), (2, "en", "text 2"), (2, "en", "other")]


@pytest.mark.parametrize(("fanout", "block"), [(2, 1024), (2, 16), (3, 10)])
def test_manifest_equals_trees_in_memory(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_ROWS", block)
    rows = documents()
    docs = spark.createDataFrame([(*r, i, 5) for i, r in enumerate(rows)], "doc_id long, lang string, text string, hash long, root int").repartition(5)
    found = merkle_manifest(docs, ["doc_id", "lang", "text"], carry=["hash"], fanout=fanout)
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), fold_proof(F.col("leaf"), F.col("proof")).alias("folded"), "hash").collect()
    assert sorted((r[0] is not None, r[0] or 0, *r[1:5]) for r in got) == expected(rows, fanout)
    assert all(r.folded == r.root for r in got)
    assert all(r.leaf == leaf_of(rows[r.hash]) for r in got)


def test_a_changed_row_fails_its_proof(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}") for i in range(9)], "doc_id long, lang string, text string")
    changed = leaf_hash([F.col("doc_id"), F.col("lang"), F.when(F.col("doc_id") == 4, "new").otherwise(F.col("text"))])
    found = merkle_manifest(docs.withColumn("now", changed), ["doc_id", "lang", "text"], carry=["now"])
    assert [r[0] for r in found.where(fold_proof(F.col("now"), F.col("proof")) != F.col("root")).collect()] == [4]


def test_single_row_and_no_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    one = merkle_manifest(spark.createDataFrame([(1, None, None, 3, "abc")], schema)).first()
    assert one.leaf == one.subroot == one.root == digest("1:1--1:33:abc") and one.proof == []
    assert merkle_manifest(spark.createDataFrame([], schema)).count() == 0
