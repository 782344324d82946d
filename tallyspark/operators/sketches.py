"""Approximate word statistics in bounded memory.

* ``approx_distinct_words``: a HyperLogLog sketch (Spark's built-in Apache
  DataSketches ``hll_sketch_agg``), whose per-task state is one fixed-size
  binary sketch, merged across tasks. With ``lg_config_k=14`` the relative
  standard error is about 0.8%.
* ``approx_top_words``: Misra-Gries frequent-item summaries, one per task
  (``mapInPandas``), added together. A summary with ``k`` counters
  under-counts any word by at most n/(k+1), where n is the number of words
  its task saw, so the sum of all summaries under-counts by at most N/(k+1)
  over the whole corpus of N words. Every task keeps at most ``k`` counters
  plus one Arrow batch, and the shuffle carries at most ``k`` rows per task.
  The result always has n rows when the text has n distinct words.
* ``approx_top_words_sketch``: Spark's built-in frequent-items sketch
  (``approx_top_k``, Apache DataSketches), which stays in the JVM and is
  faster, but reports only words it can vouch for: when the counts are flat
  compared with ``max_items`` it returns fewer than n rows.
* ``weekly_vocabulary``: Theta sketches, which can also be intersected, so that
  words common to two weeks are counted without comparing their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.times import utc_week
from tallyspark.operators.wordcount import top_words, word_occurrences


def approx_distinct_words(df: DataFrame, text: str = "value", lg_config_k: int = 14) -> DataFrame:
    """``n_words_approx`` (HyperLogLog with 2^lg_config_k buckets) and the
    exact ``n_occurrences``.

    The sketch is one binary value per task, so the partial aggregate stays
    small; Spark's ``approx_count_distinct`` would carry over a thousand
    buffer columns at a comparable accuracy. The tasks' sketches are united in
    two steps, so that the last task gets at most 256 of them.
    """
    occ = word_occurrences(df, text).withColumn("__bucket", F.spark_partition_id() % 256)
    parts = occ.groupBy("__bucket").agg(
        F.hll_sketch_agg("word", lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    return parts.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("long").alias("n_words_approx"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_occurrences"),
    )


def _misra_gries(k: int, spares: int):
    """The per-task summariser, self-contained so that it pickles by value and
    needs only pandas on the executors.

    Besides its at most ``k`` counters a task also emits up to ``spares``
    other words it saw, with estimate 0. A word missing from every summary
    occurs at most N/(k+1) times, so 0 is a valid estimate for it, and the
    spares let a top-n be filled even when fewer than n counters survive.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen: list[str] = []
        for batch in batches:
            counts = batch["word"].value_counts()
            if len(seen) < spares:
                seen.extend(counts.index[: spares - len(seen)].tolist())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                # Misra-Gries reduction: subtract the (k+1)-th largest counter
                # from every counter and drop those no longer positive.
                threshold = summary.nlargest(k + 1).iloc[-1]
                summary = summary - threshold
                summary = summary[summary > 0]
        extra = [w for w in seen if w not in summary.index]
        words = list(summary.index) + extra
        estimates = list(summary.values) + [0] * len(extra)
        yield pd.DataFrame({"word": pd.Series(words, dtype=object), "est_count": pd.Series(estimates, dtype="int64")})

    return summarise


def frequent_word_summary(
    df: DataFrame, text: str = "value", k: int = 2000, spares: int = 0
) -> DataFrame:
    """Per-word estimates from summed per-task Misra-Gries summaries.

    An estimate is never above the true count and at most N/(k+1) below it.
    """
    occ = word_occurrences(df, text)
    summaries = occ.mapInPandas(_misra_gries(k, spares), schema="word string, est_count long")
    return summaries.groupBy("word").agg(F.sum("est_count").cast("long").alias("count"))


def approx_top_words(df: DataFrame, text: str = "value", n: int = 20, k: int = 2000) -> DataFrame:
    """``word, est_count`` for the ``n`` words with the largest estimates.

    With ``k`` counters per task every estimate is within N/(k+1) of the true
    count, so any word whose count beats the n-th largest by more than
    2N/(k+1) is in the result. The result has n rows whenever the text has n
    distinct words.
    """
    ranked = top_words(frequent_word_summary(df, text, k, spares=n), n)
    return ranked.select("word", F.col("count").alias("est_count"))


def approx_top_words_sketch(
    df: DataFrame, text: str = "value", n: int = 20, max_items: int = 10_000
) -> DataFrame:
    """``word, est_count`` from Spark's built-in frequent-items sketch.

    Each task builds a sketch tracking at most ``max_items`` words (at least
    ``n``), merged in one final step, all in the JVM. Estimates are within a
    few N/``max_items`` of the true counts. Only words the sketch can vouch
    for are returned, so the result may have fewer than ``n`` rows when no
    word stands out.
    """
    occ = word_occurrences(df, text)
    top = occ.agg(
        F.call_function("approx_top_k", F.col("word"), F.lit(n), F.lit(max_items)).alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("est_count")
    )


def weekly_vocabulary(
    df: DataFrame, text: str = "value", written: str = "written_at", lg_entries: int = 14
) -> DataFrame:
    """``week_start, n_words_approx, n_shared_approx, n_occurrences`` per week with a word.

    Weeks begin on Monday in UTC. ``n_shared_approx`` estimates how many distinct
    words also occur in the calendar week before. With ``2**14`` entries a sketch
    takes 128 kB, and both estimates are off by about 1% (of the words of both
    weeks, for the shared ones). Occurrences are exact.
    """
    dated = df.select(utc_week(written).alias("week_start"), text)
    weeks = (
        word_occurrences(dated, text, keep=["week_start"])
        .groupBy("week_start")
        .agg(F.theta_sketch_agg("word", lg_entries).alias("words"), F.count("*").alias("n_occurrences"))
    )
    before = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.col("words").alias("words_before"))
    shared = F.theta_sketch_estimate(F.theta_intersection("words", "words_before"))
    return weeks.join(before, "week_start", "left").select(
        "week_start",
        F.theta_sketch_estimate("words").alias("n_words_approx"),
        F.coalesce(shared, F.lit(0)).alias("n_shared_approx"),
        "n_occurrences",
    )
