"""Line deduplication with levelled sorted runs of line hashes.

What is known about lines lives in *runs*: tables of line hashes, bucketed and sorted by hash, so
that a new batch merges with them without moving them. A batch keeps the lines that no run has
settled, and they become a run of their own. When a level holds ``fanout`` runs they are merged
into one run of the next level, so each hash is rewritten only as often as there are levels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm.tables import SPACES, lower_ascii, scratch
from seasoncast.session import cut_lineage

KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    # Not "$", which also matches before a final U+0085, U+2028 or U+2029.
    return lower_ascii(F.regexp_replace(line, rf"^{SPACES}|{SPACES}\z", ""))


def line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """``doc_id`` and 96-bit hash of each document's distinct lines whose key is long enough."""
    keys = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), line_key)
    line = F.explode(F.array_distinct(F.filter(keys, lambda k: F.char_length(k) >= min_length)))
    return docs.select("doc_id", line.alias("line")).select("doc_id", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"))


class LineRuns:
    """Counts of documents per line hash, in levelled runs under the shared checkpoint folder.

    Batches must come in descending order of doc_id, each document in one batch: the first
    document that brings a line is then the one that may keep it. A line is settled once a
    single run has it in ``min_documents`` documents; later batches need not write it again.
    """

    def __init__(self, spark: SparkSession, min_documents: int, fanout: int = 4, buckets: int | None = None):
        self.spark, self.min_documents, self.fanout = spark, min_documents, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder, self.name = scratch(spark, "line-runs"), f"line_runs_{uuid.uuid4().hex}"
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``doc_id`` and line hash, each pair once or more."""
        counts = lines.distinct().groupBy(KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
        for run in self._runs():
            settled = self.spark.table(run).where(F.col("documents") >= self.min_documents).select(KEY)
            counts = counts.join(settled.hint("merge"), KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._merge(merged), level + 1)
            for run in merged:
                self.spark.sql(f"DROP TABLE {run}")
            level += 1

    def frequent(self) -> DataFrame:
        """Hashes found in at least ``min_documents`` documents, with the largest doc_id of each."""
        return self._merge(self._runs()).where(F.col("documents") >= self.min_documents).select(*KEY, "last")

    def close(self) -> None:
        """Forget the runs. Their files stay in the checkpoint folder until it is cleaned."""
        for run in self._runs():
            self.spark.sql(f"DROP TABLE {run}")
        self.levels = [[]]

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _merge(self, runs: list[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of tables with equal buckets for bucketed
        # itself and would return one sum per run.
        rows = self.spark.read.schema("h1 long, h2 int, documents long, last long").parquet(*(f"{self.folder}/{run}" for run in runs))
        return rows.groupBy(KEY).agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))

    def _write(self, counts: DataFrame, level: int) -> None:
        self.written += 1
        run = f"{self.name}_{self.written}"
        (counts.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{run}").saveAsTable(run))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4) -> DataFrame:
    """Drop long lines that many documents hold, except in the document with the largest doc_id.

    Lines are cut at line feeds; a null or empty text is one empty line. Lines are equal when
    their keys are (see ``line_key``). A line whose key has ``min_length`` code points and
    occurs in ``min_documents`` documents stays only in the largest doc_id that holds it, there
    with all its repetitions. Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the
    remaining lines joined by line feeds. Rows without a doc_id neither count nor lose lines;
    rows that share a doc_id count as one document.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    runs = LineRuns(docs.sparkSession, min_documents)
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is not None:
        step = (high - low) // batches + 1
        for batch in reversed(range(batches)):
            start = low + batch * step
            rows = docs.where((F.col("doc_id") >= start) & (F.col("doc_id") < start + step))
            runs.add(line_hashes(rows, min_length))
    else:
        runs.add(line_hashes(docs.where("doc_id IS NOT NULL"), min_length))
    frequent = cut_lineage(runs.frequent())
    runs.close()
    dropped = (line_hashes(docs.where("doc_id IS NOT NULL"), min_length).join(frequent, KEY).where("doc_id <> last")
               .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("dropped")))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.filter("lines", lambda line: ~F.array_contains("dropped", F.struct(
        F.xxhash64(line_key(line)).alias("h1"), F.hash(line_key(line)).alias("h2"))))
    return (docs.withColumn("lines", lines).join(dropped, "doc_id", "left")
            .withColumn("left", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept))
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"), F.array_join("left", "\n").alias("kept")))
