"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file computes the same result as the query of that name
with its default parameters, over views named after the tables. The tests
run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
