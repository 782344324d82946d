"""Reference SQL (DuckDB dialect) stating what each plan returns.

Each file is named after the plan function it describes and reads the same
tables, registered as views under their table names. The test-suite runs the
plan on Spark and the SQL on DuckDB and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
