"""Reference SQL (DuckDB dialect) beside the plans: one file per query it can state exactly.

Each file computes a query's result over the landed tables registered as
views under their own names, written straight from the query's definition
rather than from the Spark plan, so the two can check each other.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL text of one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
