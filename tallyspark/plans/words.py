"""Word-count queries over a folder of tables.

Each function takes ``(spark, tables_dir)`` and reads ``book_lines`` (one row
per delivered text line: line_id, path, line_no, value, written_at,
loaded_at) from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs.daily_merge import merge_days
from tallyspark.operators import deliveries, sketches
from tallyspark.operators import wordcount as wc
from tallyspark.operators.deliveries import late_lines, missing_line_ranges, redelivered_lines
from tallyspark.operators.mentions import name_mentions
from tallyspark.plans.tables import table
from tallyspark.session import scratch_path


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "book_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, count`` over every delivered line."""
    return wc.word_count(_lines(spark, tables_dir))


def tokenized_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, position, word``: one row per word occurrence."""
    return wc.tokenize(_lines(spark, tables_dir))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, word, count``."""
    return wc.word_count_by(_lines(spark, tables_dir), ["path"])


def word_count_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, word, count`` per UTC day of arrival (loaded_at)."""
    return wc.word_count_per_day(_lines(spark, tables_dir))


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n_books, count``."""
    return wc.word_file_frequency(_lines(spark, tables_dir))


def text_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: n_lines, n_blank, n_words, n_distinct_words, n_chars."""
    return wc.text_file_stats(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, word, count`` for the twenty most frequent words."""
    return wc.top_words(wc.word_count(_lines(spark, tables_dir)), 20)


def word_count_first_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count that counts each (path, line_no) once, from its earliest
    delivery (smallest line_id on a tie)."""
    return wc.word_count(wc.first_delivery(_lines(spark, tables_dir)))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_words(_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_words(_lines(spark, tables_dir))


def daily_merged_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, count, last_day`` after merging every arrival day, one day at a
    time, into a cumulative table under the checkpoint root."""
    return merge_days(spark, _lines(spark, tables_dir), scratch_path(spark, "daily-merge"))


def late_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: lines, lines that arrived more than a day after they were
    written, and the largest delay in seconds."""
    return late_lines(table(spark, tables_dir, "book_lines"), allowance_seconds=86_400)


def redelivered_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths with line numbers delivered more than once."""
    return redelivered_lines(table(spark, tables_dir, "book_lines"))


def missing_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of line numbers that never arrived, so that no incomplete file is counted."""
    return missing_line_ranges(_lines(spark, tables_dir))


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most characteristic words of every file."""
    return wc.file_keywords(_lines(spark, tables_dir), n=10)


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two words stand side by side, and how far that exceeds chance."""
    return wc.word_pairs(_lines(spark, tables_dir))


def weekly_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct words each week has, and how many it shares with the week before."""
    return sketches.weekly_vocabulary(_lines(spark, tables_dir))


def delivery_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's deliveries: bursts of lines without a pause of an hour."""
    return deliveries.delivery_sessions(_lines(spark, tables_dir), pause_seconds=3600)


def department_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and in how many files, the text names each department of the register."""
    return name_mentions(_lines(spark, tables_dir), table(spark, tables_dir, "departements"), "nom_departement")
