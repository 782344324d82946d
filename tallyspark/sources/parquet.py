"""Parquet reads and writes.

Nothing here deletes or replaces existing data. ``write_parquet`` refuses an
existing folder, and ``publish_parquet`` writes a complete result into a fresh
staging folder and then renames it to the output path in one step, so a
reader sees either no output or a complete one. A failed attempt leaves only
its staging folder (``<output>.staging-<id>``), which is never published and
can be removed by an operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import is_remote


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema: names, order and types are kept."""
    return spark.read.parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` as a Parquet folder.

    The default mode refuses to write over an existing folder. Spark's commit
    protocol publishes task files only when the job commits and then writes
    ``_SUCCESS``.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_back(
    spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it."""
    write_parquet(df, path, mode=mode)
    return read_parquet(spark, path)


class OutputExistsError(FileExistsError):
    """The output folder already holds a published result."""


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def publish_parquet(
    spark: SparkSession,
    df: DataFrame,
    output: str,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` completely, then make it appear at ``output`` at once.

    The data goes to a new staging folder beside ``output`` (same file
    system, so the final step is a rename, which is atomic on HDFS and local
    disks; object stores copy file by file, so a reader there may see a part of
    the result for a moment). An existing ``output`` is never replaced: the call raises
    ``OutputExistsError`` before writing. A rerun after a failed attempt
    therefore leaves exactly one complete output.
    """
    output = output.rstrip("/")
    if is_remote():
        # A Spark Connect session has no JVM gateway: write in place, still
        # refusing an existing folder.
        write_parquet(df, output, partition_by=partition_by)
        return
    fs, target = hadoop_path(spark, output)
    if fs.exists(target):
        raise OutputExistsError(f"{output} already exists; choose a new output path")
    staging = f"{output}.staging-{uuid.uuid4().hex}"
    write_parquet(df, staging, partition_by=partition_by)
    _, staged = hadoop_path(spark, staging)
    if fs.exists(target) or not fs.rename(staged, target):
        raise OutputExistsError(
            f"could not move the finished result {staging} to {output}; it is complete and kept there"
        )
