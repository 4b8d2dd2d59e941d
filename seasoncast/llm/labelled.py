"""A bounded, labelled sample of documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.llm.tables import held_out

SAMPLE_ROWS = 12_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts with their label: at most ``rows``, half of each class, drawn by a hash of doc_id.

    ``weight`` makes up for the classes' different shares. Held-out documents, and those with a
    null doc_id or label, are never drawn.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = max(1, sum(counts.values()))
    drawn = None
    for value in (0, 1):
        taken = min(rows // 2, counts.get(value, 0))
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2).withColumn(
            "weight", F.lit(counts.get(value, 0) / total / max(1, taken)))
        drawn = part if drawn is None else drawn.union(part)
    # At most `rows` rows of three numbers.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label", "weight")
