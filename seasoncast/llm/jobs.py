"""One function per job over a folder of landed tables: ``job(spark, root) -> DataFrame``.

``root`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text) as Parquet, and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasoncast.llm import decontamination, exact_dedup, jaccard_join, licences, line_dedup, lm_scoring, main_text, mixing, packing, quality, toxicity
from seasoncast.llm.tables import held_out, small_or_shuffled

#: Domains of the mix and the sources that make them up; other sources are "web".
DOMAINS = {"news": ["src1", "src2", "src3", "src4", "src5", "src6"], "reference": ["src7", "src8", "src9", "src10", "src11", "src12", "src13"]}
#: Target weight of each branch among its siblings; sources weigh the same.
TARGET_WEIGHTS = {
    "domain": {"web": 4, "news": 3, "reference": 3},
    "lang": {"en": 6, "de": 1.5, "fr": 1.5, "es": 1},
}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before, lines dropped because five documents share them, and the SHA-256 of what stays."""
    found = line_dedup.drop_repeated_lines(_table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy difference of every document between models of good-quality documents and of the rest."""
    good = _table(spark, root, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return lm_scoring.score_documents(docs.join(small_or_shuffled(good), "doc_id", "left"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality of every document; 0.3 and more counts as good."""
    docs = _table(spark, root, "documents")
    scores = quality.score_quality(docs, quality.fit_quality(docs, _table(spark, root, "labels")))
    return _decided(scores, 0.3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of toxicity of every document; 0.5 and more counts as toxic."""
    docs = _table(spark, root, "documents")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, root, "labels")))
    return _decided(scores, 0.5)


def _decided(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place."""
    return decontamination.benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text up to white space."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def domain_of(source: Column) -> Column:
    """The domain that a source belongs to."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(source.isin(sources), name).otherwise(domain)
    return domain


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a mix of domains, languages and sources by target weights, one row per copy."""
    docs = _table(spark, root, "documents").withColumn("domain", domain_of(F.col("source")))
    return mixing.mix_sources(docs, ["domain", "lang", "source"], TARGET_WEIGHTS).select("doc_id", "domain", "lang", "source", "epoch")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed token sequences."""
    return packing.pack_documents(_table(spark, root, "documents"), packing.default_rank_file())


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 90 % alike."""
    return jaccard_join.jaccard_components(_table(spark, root, "documents"), words=3, percent=90)


def licence_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of all documents."""
    return licences.find_licences(_table(spark, root, "documents"), licences.fit_licences(spark))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text, with its length in code points."""
    return main_text.extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
