"""Preparing text corpora for language-model training: deduplication, scoring, filtering, mixing and packing.

Every operator takes DataFrames with a ``doc_id`` and a ``text`` column (further columns pass
through or are ignored) and returns a DataFrame. ``seasoncast.llm.jobs`` applies them to a folder
of landed tables.
"""
