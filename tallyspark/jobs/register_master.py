"""Clean register: one row per department and one name per region.

    spark-submit --py-files tallyspark.zip tallyspark/jobs/__main__.py clean-register <input.csv> <output-folder> <set-aside-folder>

Values are repaired first. Rows that still have no department code can't be used
and are written, as they came, to a folder of their own. What the rows of a
department disagree on is settled by the most frequent value. Every count is
combined before it is shuffled, so a region with most of the rows costs no more
than a small one. Running the job on its own output changes nothing but ``n_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.codes import repaired_code, repaired_text
from tallyspark.sources.parquet import publish_parquet, read_parquet
from tallyspark.sources.register import read_register_csv


def most_frequent(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value)`` with each key's most frequent value; the smaller one of a tie, and never a null."""
    counts = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), value))[value].alias(value))


def master_register(register: DataFrame) -> DataFrame:
    """``code_departement, nom_departement, code_region, nom_region, n_rows`` per repaired department code.

    ``nom_region`` is the region's most frequent name among all rows, those
    without a department code included. A column without any value is null.
    """
    rows = register.select(
        repaired_code("code_departement").alias("code_departement"),
        repaired_text("nom_departement").alias("nom_departement"),
        repaired_code("code_region").alias("code_region"),
        repaired_text("nom_region").alias("nom_region"),
    )
    return (
        rows.where("code_departement IS NOT NULL")
        .groupBy("code_departement")
        .agg(F.count("*").alias("n_rows"))
        .join(most_frequent(rows, "code_departement", "nom_departement"), "code_departement", "left")
        .join(most_frequent(rows, "code_departement", "code_region"), "code_departement", "left")
        .join(most_frequent(rows, "code_region", "nom_region"), "code_region", "left")
        .select("code_departement", "nom_departement", "code_region", "nom_region", "n_rows")
    )


def register_master_job(spark: SparkSession, input_path: str, output_path: str, set_aside_path: str) -> DataFrame:
    """Run the job and return the published register read back.

    Both outputs must be new folders. The rows set aside are published first, so
    a published register never lacks them.
    """
    register = read_register_csv(spark, input_path)
    publish_parquet(spark, register.where(repaired_code("code_departement").isNull()), set_aside_path)
    publish_parquet(spark, master_register(register), output_path)
    return read_parquet(spark, output_path)
