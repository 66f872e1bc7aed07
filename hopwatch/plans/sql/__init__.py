"""Reference SQL for some jobs, written for DuckDB over the same tables.

Each file states what one job returns, in plain SQL over views named after
the tables.  The tests run it and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
