"""Reference SQL of the report jobs, one DuckDB/ANSI file per query.

Each file states, over the raw tables registered as views under their own
names, what the matching job in ``daylake.plans`` returns.  The test suite runs
both and compares the results row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
