"""Delivery audits on small line tables built here.

The rows, texts and files built here are made up for the tests.
"""

import datetime as dt

from tallyspark.operators.deliveries import missing_line_ranges

T0 = dt.datetime(2026, 1, 5, 10, 0)


def test_missing_lines_end_where_a_line_or_another_file_begins(spark):
    present = {None: [2], "/a": [0, 3, 3, 4, 9], "/b": [1, 2], "/c": [2**40], "/d": [-5]}
    df = spark.createDataFrame([(p, n) for p, ns in present.items() for n in ns], "path string, line_no long")
    got = {tuple(r) for r in missing_line_ranges(df).collect()}
    assert got == {(None, 1, 1, 1), ("/a", 1, 2, 2), ("/a", 5, 8, 4), ("/c", 1, 2**40 - 1, 2**40 - 1)}
