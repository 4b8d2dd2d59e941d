"""Licence statements in words the classifier was not fitted on, and sentences that only sound alike."""

from __future__ import annotations

import random
import re

from seasoncast.llm import licences
from seasoncast.llm.licences import NAMES, NOTICES, STATEMENTS, cue_words, find_licences, fit_licences

#: Made up for the test.
STATED = {
    "mit": "Our sample code is offered to everybody under the MIT License, as is.",
    "apache-2.0": "Distributed under the Apache License, Version 2.0 since 2019.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2.0": "It is free software under the GNU General Public License, version 2.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "All pictures are licensed under CC BY 4.0 unless noted.",
    "cc-by-sa": "Text: CC BY-SA 4.0 license.",
    "mpl-2.0": "Covered by the Mozilla Public License, Version 2.0.",
}
NOT_STATED = [
    "She renewed her driving license in May.", "No permission was given to copy the keys.", "Copyright law is taught on Mondays.",
    "The warranty is void.", "A plain sentence about the weather.", "He licensed the song to a film studio for a fee.",
]


def test_families_are_found_and_other_paragraphs_left(spark):
    rows = [(i, f"Some words before.\n{text}\nand after", 0) for i, text in enumerate(STATED.values())]
    rows += [(100 + i, text, 0) for i, text in enumerate(NOT_STATED)] + [(200, None, 0), (201, "", 0), (None, STATED["mit"], 0)]
    model = fit_licences(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int")
    found = find_licences(docs, model).collect()
    assert {(r.doc_id, r.paragraph_no, r.family) for r in found} == {(i, 1, f) for i, f in enumerate(STATED)} | {(None, 0, "mit")}
    assert find_licences(docs.limit(0), model).count() == 0


#: Openings of the usual notices, wrapped as in source files.
WRAPPED = {
    "gpl-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
}


def test_wrapped_notices_are_found_once(spark):
    rows = [(i, f"Some words before.\n\n{text}\n\nand after") for i, text in enumerate(WRAPPED.values())]
    rows += [(10 + i, re.sub("^", " * ", text, flags=re.M)) for i, text in enumerate(WRAPPED.values())]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), fit_licences(spark)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(n + i, f) for n in (0, 10) for i, f in enumerate(WRAPPED)]


def test_every_statement_passes_the_word_filter(spark):
    cue = "(?i)" + "|".join(cue_words(0.8))
    texts = [s.format(n) for names in NAMES.values() for n in names for s in [*STATEMENTS, "Lizenziert unter {}."]]
    assert all(re.search(cue, t) for t in texts + [t for notices in NOTICES.values() for t in notices])
    docs = spark.createDataFrame([(1, "Released under the Apache-2.0."), (2, "Released under the BSD-3-Clause."), (3, "Lizenziert unter Apache-2.0.")], "doc_id long, text string")
    assert {(r.doc_id, r.family) for r in find_licences(docs, fit_licences(spark)).collect()} == {(1, "apache-2.0"), (2, "bsd"), (3, "apache-2.0")}


def test_word_filter_changes_no_result(spark, monkeypatch):
    draw = random.Random(4)
    words = sorted({w for t in licences.TEMPLATES for w in t.split()})
    pool = [*STATED.values(), *NOT_STATED, *WRAPPED.values(), "mit", "nd", "In this version, the general public", ""]
    rows = [(i, "\n".join(draw.choice([draw.choice(pool), " ".join(draw.choices(words, k=6))]) for _ in range(6))) for i in range(60)]
    rows += [rows[0], rows[0], (99, "plain words " * 200_000 + STATED["cc-by"])]
    docs, model = spark.createDataFrame(rows, "doc_id long, text string"), fit_licences(spark)
    found = sorted(map(tuple, find_licences(docs, model).collect()))
    monkeypatch.setattr(licences, "cue_words", lambda _: [""])
    assert found and found == sorted(map(tuple, find_licences(docs, model).collect()))
