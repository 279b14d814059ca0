"""Reference SQL for the analyses, one ``.sql`` file per query.

Each file is a DuckDB statement over views named after the raw tables. It
states what the analysis returns in plain join-then-aggregate form, so that it
checks the Spark plans (pre-aggregated weights, two-level distinct counts)
independently. Tests compare both on the same tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this package."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return dict(sorted(out.items()))
