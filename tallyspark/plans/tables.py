"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
