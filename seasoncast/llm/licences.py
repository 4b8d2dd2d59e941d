"""Finding licence statements in documents with a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of a paragraph, or none.
A threshold calibrated on sentences it was not fitted on decides when "none" wins, and the named
family counts only if the paragraph holds most words of one of that family's templates.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each family's names as they appear in statements.
NAMES = {
    "mit": ["MIT License", "MIT licence", "Expat License"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "gpl-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3"],
    "gpl-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2"],
    "lgpl": ["GNU Lesser General Public License", "LGPL-2.1", "LGPL v3"],
    "agpl-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPL v3"],
    "mpl-2.0": ["Mozilla Public License, Version 2.0", "MPL-2.0", "Mozilla Public License 2.0"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD license", "BSD-3-Clause"],
    "isc": ["ISC License", "ISC licence"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC BY 3.0"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 3.0"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 3.0"],
    "cc-by-nd": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc0": ["CC0 1.0 Universal", "Creative Commons Zero", "CC0"],
}
#: Openings of well-known licence notices that don't name the licence.
NOTICES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
}
STATEMENTS = [
    "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
    "This work is licensed under a {}.", "This program is distributed under the terms of the {}.",
    "The source code is available under the {}; see the file LICENSE.", "SPDX-License-Identifier: {}",
    "This file is subject to the terms and conditions of the {}.", "Copyright the authors. Published under {}.",
    "You may use, copy and modify it under the {}.", "License: {}",
]
#: Things that such sentences name without being a known licence, made up for training.
OTHERS = [
    "driving license", "fishing licence", "terms of service", "licence fee", "new permission", "license key", "house rules", "agreement above",
    "copyright act", "ministry's permission", "usual warranty", "company licence", "previous contract", "software license of the vendor",
]
OTHER_SENTENCES = [
    "You need a license to drive a car.", "The pub lost its licence in spring.", "All rights reserved.", "Copyright infringement is a public matter.",
    "He asked for permission to copy the source of the river.", "The warranty lasts two years.", "Redistribution of wealth was the general topic.",
    "Creative people have much in common.", "Licensed teachers only.", "The general public was admitted without a licence.",
]
NONE = "none"
WORDS = "regexp_extract_all(lower({}), '[\\\\p{{L}}]+|[0-9]+(?:[.][0-9]+)*', 0)"
TEMPLATES = [t for family, names in NAMES.items() for t in names + NOTICES.get(family, [])]
#: Template words that everyday texts use too, in one language or another.
EVERYDAY = {"a", "and", "any", "are", "by", "for", "general", "in", "is", "mit", "nd", "of", "or", "person", "public", "sa", "source", "this", "to", "use", "v", "version", "with", "without"}
#: Each line with as many of the next words as the longest template has, up to a line without words.
_GAP = r"[^\p{L}0-9\n]*+"
WRAPPED = rf"(?dm)^(?=([^\n]*+(?:{_GAP}(?:\n{_GAP})?+[\p{{L}}0-9]++){{0,{max(len(t.split()) for t in TEMPLATES)}}}+[^\n]*+))"


@dataclass
class LicenceModel:
    pipeline: PipelineModel
    families: list[str]
    threshold: float


def _examples(statements: list[str]) -> list[tuple[str, str]]:
    rows = [(family, frame.format(name)) for family, names in NAMES.items() for name in names for frame in statements]
    rows += [(NONE, frame.format(name)) for name in OTHERS for frame in statements]
    return rows


def fit_licences(spark: SparkSession) -> LicenceModel:
    """Fit on two thirds of the statement forms and calibrate the threshold on the rest."""
    fitted = [s for i, s in enumerate(STATEMENTS) if i % 3 != 2]
    rows = _examples(fitted) + [(f, t) for f, texts in NOTICES.items() for t in texts for _ in range(6)] + [(NONE, t) for t in OTHER_SENTENCES for _ in range(3)]
    families = [*NAMES, NONE]

    def table(examples: list[tuple[str, str]]) -> DataFrame:
        return spark.createDataFrame([(float(families.index(f)), t) for f, t in examples], "label double, paragraph string").coalesce(1)

    examples = table(rows).cache()
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {WORDS.format('paragraph')} AS words FROM __THIS__"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 13, binary=True),
        LogisticRegression(family="multinomial", elasticNetParam=0.5, regParam=2e-4, maxIter=60),
    ]).fit(examples)
    examples.unpersist()
    scored = _with_family(pipeline.transform(table(_examples([s for s in STATEMENTS if s not in fitted]))), families)
    # The threshold halfway between the unknown sentences and the bulk of the right answers.
    right = F.col("family") == F.element_at(F.array(*map(F.lit, families)), F.col("label").cast("int") + 1)
    unknown = F.col("label") == float(len(families) - 1)
    low, high = scored.agg(F.percentile(F.when(unknown, F.col("probability")), 0.98),
                           F.percentile(F.when(~unknown & right, F.col("probability")), 0.02)).first()
    return LicenceModel(pipeline, families, (low + high) / 2)


def _with_family(scored: DataFrame, families: list[str]) -> DataFrame:
    """The likeliest family other than none, and its probability."""
    chances = F.slice(vector_to_array("probability"), 1, len(families) - 1)
    best = F.array_position(chances, F.array_max(chances)).cast("int")
    return scored.withColumns({"family": F.element_at(F.array(*map(F.lit, families)), best), "probability": F.array_max(chances)})


def _similarity(words: Column, family: Column) -> Column:
    """Largest share of a template's words that the paragraph holds, over the family's templates."""
    found = F.lit(0.0)
    for name, texts in NAMES.items():
        templates = F.array(*(F.expr(WORDS.format(repr(t))) for t in texts + NOTICES.get(name, [])))
        shares = F.transform(templates, lambda t: F.size(F.array_intersect(t, words)) / F.size(F.array_distinct(t)))
        found = F.when(family == name, F.array_max(shares)).otherwise(found)
    return found


def cue_words(min_similarity: float) -> list[str]:
    """Words of which every text with at least this share of some template's words has one.

    Such a text can lack a few of the template's words, so one more than these must include one it
    has. Words that many templates share come first, words of everyday language last.
    """
    words = [set(re.findall(r"[a-z]+|[0-9]+(?:[.][0-9]+)*", template.lower())) for template in TEMPLATES]
    shared = Counter(w for template in words for w in template)
    cues = set()
    for template in words:
        order = sorted(template, key=lambda w: (w[0].isdigit() or w in EVERYDAY, -shared[w], w))
        cues.update(order[:int((1 - min_similarity) * len(order) + 1e-9) + 1])
    return sorted(cues)


def _has_word(text: str, cues: list[str]) -> Column:
    """Whether a text of moderate length has one of the words whole."""
    return F.regexp_like(text, F.lit("(?iu)" + "|".join(f"(?<![a-z]){re.escape(w)}(?![a-z])" if w else "" for w in cues)))


def find_licences(docs: DataFrame, model: LicenceModel, min_similarity: float = 0.8) -> DataFrame:
    """Licence statements of documents, one row per paragraph that makes one.

    A paragraph is a line, or adjacent lines if a statement is wrapped over them. Returns
    ``doc_id``, ``paragraph_no`` (its first line, from 0), ``family``, ``probability``,
    ``similarity`` to the closest template and the ``paragraph``. A notice in very short lines
    can give a row for several of them. Null and empty texts have none; a row without a doc_id
    keeps its null.
    """
    cues = cue_words(min_similarity)
    # Most texts have no such word, not even within another: looking for bytes settles them quickly.
    possible = F.exists(F.array(F.lower("text")), lambda low: reduce(or_, (F.contains(low, F.lit(w)) for w in cues)))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(possible)
    starts = texts.select("doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(WRAPPED), F.lit(1))).alias("paragraph_no", "lines")).where(_has_word("lines", cues))
    paragraphs = starts.select("doc_id", "paragraph_no", F.explode(F.array_distinct(F.array(F.substring_index("lines", "\n", 1), "lines"))).alias("paragraph")).where(
        _has_word("paragraph", cues))
    scored = _with_family(model.pipeline.transform(paragraphs), model.families).where(F.col("probability") >= model.threshold)
    found = scored.withColumn("similarity", _similarity(F.col("words"), F.col("family"))).where(F.col("similarity") >= min_similarity)
    # Several lines count only if neither the first nor the others hold as much of the template alone.
    first, others = "substring_index(paragraph, '\\n', 1)", "substr(paragraph, instr(paragraph, '\\n') + 1)"
    alone = F.greatest(*(_similarity(F.expr(WORDS.format(x)), F.col("family")) for x in (first, others)))
    return found.where(~F.contains("paragraph", F.lit("\n")) | (alone < F.col("similarity"))).select(
        "doc_id", "paragraph_no", "family", "probability", "similarity", "paragraph")
