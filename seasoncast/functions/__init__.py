"""Column expressions shared by the operators: missing-value tests, names, dates, residuals."""

from seasoncast.functions.columns import (
    col_of,
    epoch_nanos,
    is_missing,
    name_parts,
    residual,
)

__all__ = ["col_of", "epoch_nanos", "is_missing", "name_parts", "residual"]
