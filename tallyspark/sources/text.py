"""Plain-text files read as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(
    spark: SparkSession, path: str, recursive: bool = True, line_end: str = "\n"
) -> DataFrame:
    """One row per line (``value STRING``) of every file under ``path``.

    Only ``line_end`` ends a line. By default that is the line feed, so carriage returns, form feeds and other
    whitespace inside a line are kept as text. With ``"\\r\\n"`` the two together
    end a line, and either alone is text. Empty lines are empty strings.
    Files are split across tasks, so a large file is read in parallel.
    ``path`` may be a local or distributed file-system path, folder or glob.
    """
    return (
        spark.read.option("lineSep", line_end)
        .option("recursiveFileLookup", "true" if recursive else "false")
        .option("encoding", "UTF-8")
        .text(path)
    )
