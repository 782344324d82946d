"""Reconciliation job: compare two Parquet tables and publish the findings.

    spark-submit --py-files tallyspark.zip tallyspark/jobs/__main__.py reconcile <actual> <expected> <output> [--scale 2] [--key row_id]

Publishes three tables under ``<output>``:

* ``summary``     - one row: ``n_unexpected, n_missing, is_equal``.
* ``differences`` - every distinct row found on one side only, with ``side``.
* ``report``      - per side, the number of differing rows and the 20
  smallest rendered rows.

With ``--key``, a fourth table ``by_key`` holds the keyed reconciliation
(added, missing, changed with the changed columns, ambiguous). With
``--scale``, floating-point columns are rounded first. Each table is
published on its own, complete or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.rounding import round_numeric
from tallyspark.operators import reconcile as rc
from tallyspark.sources.parquet import publish_parquet


def reconcile_tables(
    spark: SparkSession,
    actual: DataFrame,
    expected: DataFrame,
    output: str,
    scale: int | None = None,
    key: str | None = None,
    n_examples: int = 20,
) -> DataFrame:
    """Publish the findings and return the summary row read back."""
    if scale is not None:
        actual, expected = round_numeric(actual, scale), round_numeric(expected, scale)
    out = output.rstrip("/")
    publish_parquet(spark, rc.diff_counts(actual, expected), f"{out}/summary")
    publish_parquet(spark, rc.table_diff(actual, expected), f"{out}/differences")
    publish_parquet(spark, rc.diff_report(actual, expected, n=n_examples), f"{out}/report")
    if key is not None:
        publish_parquet(spark, rc.keyed_table_diff(actual, expected, key=key), f"{out}/by_key")
    return spark.read.parquet(f"{out}/summary")
