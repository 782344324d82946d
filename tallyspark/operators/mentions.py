"""Mentions of listed names in lines of text.

Here a word is a run of letters, marks and digits, so punctuation may stand
between the words of a name. A stretch of a line is looked up by a 128-bit hash of
its words, but only if some name of that length may start with its first word. Most
words start no name, so few stretches are hashed and shuffled. Equal lines of a file
are handled as one line with a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import scratch_path

_WORD = r"[\p{L}\p{M}\p{Nd}]+"
_LINE = ["file", "line_1", "line_2"]
_STARTS = 65_536


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _hashes(value: Column, prefix: str) -> list[Column]:
    return [F.xxhash64(F.lit(seed), value).alias(f"{prefix}_{seed}") for seed in (1, 2)]


def _start(word: Column) -> Column:
    """One of ``_STARTS`` numbers for a first word, so that a list of them stays small."""
    return F.pmod(F.xxhash64(word), F.lit(_STARTS)).alias("start")


def name_mentions(lines: DataFrame, names: DataFrame, name_col: str, text: str = "value", file_col: str = "path") -> DataFrame:
    """``name, n_mentions, n_books`` for every name that a line holds word for word.

    Case and accents count. A mention inside a longer mention of another name is
    left out; mentions that only overlap all count. Null names and names without
    words are never mentioned.

    The distinct names are written to the shared scratch folder first. Spark then
    knows their size, and sends them to every task only if they are few.
    """
    spark = lines.sparkSession
    path = scratch_path(spark, "names")
    distinct = names.select(_words(name_col).alias("words")).where(F.size("words") > 0).distinct()
    distinct.select(
        F.array_join("words", " ").alias("name"),
        F.size("words").alias("n"),
        _start(F.get("words", F.lit(0))),
        *_hashes(F.col("words"), "name"),
    ).write.parquet(path)
    known = spark.read.parquet(path)
    starts = known.select("start", "n").distinct()

    split = lines.select(F.col(file_col).alias("file"), *_hashes(F.col(text), "line"), _words(text).alias("words"))
    # The plain posexplode would add a filter that splits every line a second time.
    placed = split.select("*", F.posexplode_outer("words").alias("first", "word"))
    stretches = (
        placed.withColumn("start", _start(F.col("word")))
        .join(F.broadcast(starts), "start")
        .where(F.col("first") + F.col("n") <= F.size("words"))
        .select(*_LINE, "n", "first", *_hashes(F.slice("words", F.col("first") + 1, F.col("n")), "name"))
    )
    found = (
        stretches.join(known.drop("start"), ["n", "name_1", "name_2"])
        .groupBy(*_LINE, "name", "first", (F.col("first") + F.col("n")).alias("after"))
        .agg(F.count("*").alias("copies"))
    )
    # Whatever covers a mention starts before it, or with it and ends later.
    before = Window.partitionBy(*_LINE).orderBy("first", F.desc("after")).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("after").over(before), F.lit(0))
    return (
        found.withColumn("reached", reached)
        .where("after > reached")
        .groupBy("name", "file")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("name")
        .agg(F.sum("copies").alias("n_mentions"), F.count("file").alias("n_books"))
    )
