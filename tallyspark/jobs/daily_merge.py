"""Daily word counts, merged into a cumulative table.

    spark-submit --py-files tallyspark.zip tallyspark/jobs/__main__.py daily-merge <lines-parquet> <table-root> [YYYY-MM-DD ...]

Every day the lines that arrived that day (UTC calendar day of ``loaded_at``)
are counted and merged into a cumulative ``word, count, last_day`` table.

Layout under ``table_root``:

* ``counts/run=<id>/day=<d>/`` - the words of arrival day d, as one run counted them.
* ``merged/``                  - one row per merge: ``day, version, folder``.

A day's merge costs only that day's words: its counts stay a set of their own,
and readers add up the current sets by word. The log says which set of a day is
current, namely the one with the highest version. It is the commit point: a set
is used only once the log names it. Merging a day again replaces its set, so a
rerun with the same lines changes nothing, and one with more lines counts the
late ones too. Nothing is ever overwritten or deleted; sets that the log doesn't
name, or no longer, can be removed by an operator.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tallyspark.functions.times import utc_day
from tallyspark.operators.wordcount import word_count_per_day

_TABLE_SCHEMA = "word string, count bigint, last_day date"
_LOG_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("folder", T.StringType(), True),
    ]
)


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/merged"


def _counts_root(root: str) -> str:
    return f"{root.rstrip('/')}/counts"


def merge_log(spark: SparkSession, root: str) -> DataFrame:
    """``day, version, folder`` for every merge (empty before the first)."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException:
        return spark.createDataFrame([], _LOG_SCHEMA)


def merged_days(spark: SparkSession, root: str) -> DataFrame:
    """``day, version, folder`` of the current counts of every merged day.

    ``folder`` is null for a day without words.
    """
    latest = F.max(F.struct("version", "folder")).alias("latest")
    return merge_log(spark, root).groupBy("day").agg(latest).select("day", "latest.*")


def land_daily_counts(
    lines: DataFrame, root: str, days: list[dt.date] | None = None, arrival: str = "loaded_at"
) -> str:
    """Count the words of each arrival day in one pass over ``lines``, into a
    new folder with a sub-folder per day. Returns the folder."""
    if days is not None:
        lines = lines.where(utc_day(arrival).isin(list(days)))
    counts = word_count_per_day(lines, arrival).withColumn("count", F.col("count").cast("long"))
    folder = f"{_counts_root(root)}/run={uuid.uuid4().hex}"
    # A file or a few per day; a day with very many words is split.
    counts.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    return folder


def landed_days(spark: SparkSession, landed: str) -> list[dt.date]:
    """The days in a landing folder, in order (one row per day)."""
    try:
        rows = spark.read.parquet(landed).select("day").distinct().orderBy("day").collect()
    except AnalysisException:
        return []
    return [r.day for r in rows]


def cumulative_table(spark: SparkSession, root: str) -> DataFrame:
    """The cumulative ``word, count, last_day`` table of all merged days."""
    folders = [r.folder for r in merged_days(spark, root).collect() if r.folder]
    if not folders:
        return spark.createDataFrame([], _TABLE_SCHEMA)
    counts = spark.read.schema("word string, count bigint, day date")
    return (
        counts.option("basePath", _counts_root(root))
        .parquet(*folders)
        .groupBy("word")
        .agg(F.sum("count").cast("long").alias("count"), F.max("day").alias("last_day"))
    )


def merge_days(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    days: list[dt.date] | None = None,
    arrival: str = "loaded_at",
) -> DataFrame:
    """Merge ``days`` (default: every arrival day in ``lines``) in day order
    and return the cumulative table.

    ``lines`` must hold all lines of these days so far, since a day's new
    counts replace its earlier ones. A given day without lines is recorded as
    merged with no words. All days are recorded together, so a run that fails
    before that merges none of them.
    """
    landed = land_daily_counts(lines, root, days, arrival)
    found = landed_days(spark, landed)
    version = merge_log(spark, root).agg(F.max("version")).first()[0] or 0
    entries = [
        (day, version + i, f"{landed}/day={day.isoformat()}" if day in found else None)
        for i, day in enumerate(sorted(set(found if days is None else days)), 1)
    ]
    if entries:
        spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(root))
    return cumulative_table(spark, root)
