"""Word count job: text files in, ``(word, count)`` Parquet out.

    spark-submit --py-files tallyspark.zip tallyspark/jobs/__main__.py word-count <input-path> <output-folder>

The input is any file-system path, folder or glob of UTF-8 text; each line is
a row. Words are runs of non-whitespace (ASCII whitespace only), kept as they
are. The result is written to a staging folder and renamed to the output path
when complete, so a rerun after a failed attempt leaves exactly one complete
result; an existing output is refused, never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.wordcount import word_count
from tallyspark.sources.parquet import publish_parquet, read_parquet
from tallyspark.sources.text import read_text_lines


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Run the job and return the published output read back."""
    publish_parquet(spark, word_count(read_text_lines(spark, input_path)), output_path)
    return read_parquet(spark, output_path)
