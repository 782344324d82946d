"""Regional average job: CSV register in, mean department number per region out.

    spark-submit --py-files tallyspark.zip tallyspark/jobs/__main__.py region-average <input.csv> <output-folder>

Reads the register as comma-separated UTF-8 with a header and all-text
columns, computes one row per (code_region, nom_region) with the mean of the
all-digit department codes, and writes ``code_region, avg_dep, nom_region`` as
Parquet. The plan is scan -> partial mean -> one shuffle -> final mean ->
write. Malformed lines and wrong headers stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.register_checks import region_average
from tallyspark.sources.parquet import publish_parquet, read_parquet
from tallyspark.sources.register import read_register_csv


def region_average_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Run the job and return the published output read back.

    The result is written to a staging folder and renamed to ``output_path``
    when complete; an existing output is refused, never replaced.
    """
    register = read_register_csv(spark, input_path)
    publish_parquet(spark, region_average(register), output_path)
    return read_parquet(spark, output_path)
