"""Stacking tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack tables matching columns by name; a column absent from a table is NULL there.
    Duplicate rows are kept."""
    if not tables:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
