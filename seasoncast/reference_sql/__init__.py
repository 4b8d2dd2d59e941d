"""Reference SQL: DuckDB statements stating what some jobs return, over the landed tables
registered as views under their table names. Tests compare the jobs with them."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, one ``<job>.sql`` file per job."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
