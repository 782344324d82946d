"""A table assertion for tests of Spark jobs.

``assert_tables_equal`` compares two DataFrames as sets of rows, ignoring row
order, column order and repeated rows, optionally after rounding
floating-point columns. On a difference it raises ``AssertionError`` with the
number of unexpected and missing rows and up to ``n`` examples of each. Only
the per-side report (at most two rows) is collected to the driver, so the
check works on tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.operators.reconcile import diff_report


def assert_tables_equal(
    actual: DataFrame, expected: DataFrame, scale: int | None = None, n: int = 20
) -> None:
    rows = {r.side: r for r in diff_report(actual, expected, n=n, scale=scale).collect()}
    if not rows:
        return
    parts = []
    for side, what in (("unexpected", "rows in actual but not in expected"), ("missing", "rows in expected but not in actual")):
        if side in rows:
            r = rows[side]
            shown = f" (first {n})" if r.n_rows > n else ""
            parts.append(f"{r.n_rows} {what}{shown}: {r.examples}")
    raise AssertionError("tables differ\n" + "\n".join(parts))
