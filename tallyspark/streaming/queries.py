"""Streaming word counts and regional averages.

Each ``start_*`` function starts a query and returns its handle; the caller
picks the trigger (``available_now=True`` processes what has arrived and
stops, as a scheduled run would; ``every="1 minute"`` keeps it running).
Progress lives in ``checkpoint_dir``, so a stopped query restarted with the
same folders resumes where it left off.

State: word counts need none, as each micro-batch writes what it adds and readers
add that up. Regional averages, and hourly counts with a lateness bound, are kept
in Spark's state store, one entry per key (region, or window and word). For large key sets use the RocksDB
provider (``spark.sql.streaming.stateStore.providerClass``), which keeps
state on local disk instead of the JVM heap; ``tallyspark.session`` sets it
for the command-line jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.codes import department_number
from tallyspark.operators.wordcount import word_occurrences
from tallyspark.streaming.changelog import ChangelogSink, CountLog, has_running_totals, read_current, read_totals

WORD_KEYS, WORD_VALUES = ["word"], ["count"]
WINDOW_KEYS, WINDOW_VALUES = ["window_start", "word"], ["window_end", "count"]
REGION_KEYS, REGION_VALUES = ["code_region", "nom_region"], ["avg_dep"]


def _count_table(spark: SparkSession, output_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    if has_running_totals(spark, output_dir):
        return read_current(spark, output_dir, keys, values)
    return read_totals(spark, output_dir, [*keys, *(v for v in values if v != "count")])


def running_word_counts(lines: DataFrame) -> DataFrame:
    """``word, count`` over a stream of lines; every delivered line counts."""
    return word_occurrences(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def hourly_word_counts(lines: DataFrame) -> DataFrame:
    """``window_start, window_end, word, count`` per UTC hour of ``written_at``."""
    occ = word_occurrences(lines, keep=["written_at"])
    return (
        occ.groupBy(F.window("written_at", "1 hour").alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "word",
            "count",
        )
    )


def word_count_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return _count_table(spark, output_dir, WORD_KEYS, WORD_VALUES)


def windowed_word_count_table(spark: SparkSession, output_dir: str) -> DataFrame:
    table = _count_table(spark, output_dir, WINDOW_KEYS, WINDOW_VALUES)
    return table.select("window_start", "window_end", "word", "count")


def closed_hour_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The hours emitted so far by the watermarked query."""
    return spark.read.parquet(output_dir).select("window_start", "window_end", "word", "count")


def running_region_average(records: DataFrame) -> DataFrame:
    """``code_region, nom_region, avg_dep`` over a stream of register rows."""
    return records.groupBy("code_region", "nom_region").agg(
        F.avg(department_number("code_departement")).cast("double").alias("avg_dep")
    )


def region_average_table(spark: SparkSession, output_dir: str) -> DataFrame:
    table = read_current(spark, output_dir, REGION_KEYS, REGION_VALUES)
    return table.select("code_region", "avg_dep", "nom_region")
