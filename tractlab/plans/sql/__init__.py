"""Reference SQL of the jobs, for DuckDB over the same tables.

Each file states, in plain SQL over views named after the tables, what one
job returns. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def sql_text(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
