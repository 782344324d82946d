"""Validated register ingest: accepted rows to one folder, quarantined rows
with their reason to another.

    spark-submit --py-files tallyspark.zip tallyspark/jobs/__main__.py ingest-register <register-csv> <output-root>

Rows are classified by ``validate_register`` and written in a single pass,
partitioned by outcome: ``<output-root>/outcome=accepted`` holds well-formed
rows and ``<output-root>/outcome=quarantined`` the others, each with the
name of the first rule it failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.register_checks import validate_register
from tallyspark.sources.parquet import publish_parquet

OUTPUT_COLUMNS = [
    "code_departement",
    "nom_departement",
    "code_region",
    "nom_region",
    "valid",
    "reason",
]


def ingest_register(spark: SparkSession, register: DataFrame, output_root: str) -> DataFrame:
    """Classify, write both folders, and return all rows read back.

    Both folders are written together into a staging folder and published by
    one rename, so they always come from the same run.
    """
    classified = validate_register(register).withColumn(
        "outcome", F.when(F.col("valid"), F.lit("accepted")).otherwise(F.lit("quarantined"))
    )
    publish_parquet(spark, classified, output_root, partition_by=["outcome"])
    return spark.read.parquet(output_root).select(*OUTPUT_COLUMNS)


def accepted_rows(spark: SparkSession, output_root: str) -> DataFrame:
    return spark.read.parquet(f"{output_root.rstrip('/')}/outcome=accepted")


def quarantined_rows(spark: SparkSession, output_root: str) -> DataFrame:
    return spark.read.parquet(f"{output_root.rstrip('/')}/outcome=quarantined")
