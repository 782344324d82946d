"""Delivery audits over tables of delivered text lines.

A delivered line carries the file it belongs to (``path``), its line number,
when it was written and when it arrived. These reports show how late lines
arrive, which files were delivered more than once and which lines never came.
The first two are per-file aggregations with a partial step before the shuffle,
so a file holding a large share of the lines costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ordering import with_positions


def late_lines(
    df: DataFrame,
    allowance_seconds: int = 86_400,
    file_col: str = "path",
    written: str = "written_at",
    arrived: str = "loaded_at",
) -> DataFrame:
    """Per file: ``n_lines``, ``n_late`` (lines that arrived more than
    ``allowance_seconds`` after they were written) and ``max_delay_seconds``
    (the largest arrival delay, in whole seconds, rounded down)."""
    delay = F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(written))
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if(delay > F.lit(allowance_seconds * 1_000_000)).cast("long").alias("n_late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def redelivered_lines(
    df: DataFrame, file_col: str = "path", line_col: str = "line_no"
) -> DataFrame:
    """Files with lines delivered more than once: ``n_lines`` (distinct line
    numbers), ``n_redelivered`` (line numbers delivered two or more times)
    and ``n_extra_rows`` (deliveries beyond the first)."""
    per_line = df.groupBy(file_col, line_col).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy(file_col)
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_lines"),
            F.count_if(F.col("n") > 1).cast("long").alias("n_redelivered"),
            F.sum(F.col("n") - 1).cast("long").alias("n_extra_rows"),
        )
        .where(F.col("n_redelivered") > 0)
    )


def missing_line_ranges(
    df: DataFrame, file_col: str = "path", line_col: str = "line_no"
) -> DataFrame:
    """Runs of line numbers that a file lacks below its largest one:
    ``first_missing``, ``last_missing`` and ``n_missing``.

    Lines are numbered from 1. Each line is compared with the one before it by
    its position in the order of all files and lines, not by a window over the
    file, so a file with a large share of the lines is spread like the rest.
    """
    lines = df.where(F.col(line_col) >= 1).select(F.col(file_col).alias("file"), F.col(line_col).alias("line"))
    placed = with_positions(lines.distinct())
    before = placed.select(
        (F.col("position") + 1).alias("position"), F.col("file").alias("file_before"), F.col("line").alias("line_before")
    )
    same_file = F.col("file").eqNullSafe(F.col("file_before"))
    seen = F.coalesce(F.when(same_file, F.col("line_before")), F.lit(0))
    return (
        placed.join(before, "position", "left")
        .select(F.col("file").alias(file_col), (seen + 1).alias("first_missing"), (F.col("line") - 1).alias("last_missing"))
        .where("first_missing <= last_missing")
        .withColumn("n_missing", F.col("last_missing") - F.col("first_missing") + 1)
    )


def delivery_sessions(
    df: DataFrame,
    pause_seconds: int = 3600,
    file_col: str = "path",
    line_col: str = "line_no",
    arrived: str = "loaded_at",
) -> DataFrame:
    """Bursts of arrivals per file: ``started_at, ended_at, n_rows, n_lines``.

    A row that arrives ``pause_seconds`` or more after the file's row before it
    begins a new delivery. ``n_lines`` counts distinct line numbers.

    Arrivals are first put into slots as long as the pause. A slot can't hold a
    pause, so it belongs to one delivery, and only slots are put in order. Their
    number depends on the time that a file took, not on how many rows it has.
    """
    slot = F.floor(F.unix_micros(arrived) / F.lit(pause_seconds * 1_000_000))
    lines = df.groupBy(F.col(file_col).alias("file"), slot.alias("slot"), F.col(line_col).alias("line")).agg(
        F.count("*").alias("n"), F.min(arrived).alias("first"), F.max(arrived).alias("last")
    )
    slots = lines.groupBy("file", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("file").orderBy("slot")
    wait = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(wait >= pause_seconds * 1_000_000, F.lit(True)), F.col("first"))
    started = F.last(begins, ignorenulls=True).over(in_order)
    placed = slots.select(F.col("file").alias("of_file"), F.col("slot").alias("of_slot"), started.alias("started_at"))
    return (
        lines.join(placed, F.col("file").eqNullSafe(F.col("of_file")) & (F.col("slot") == F.col("of_slot")))
        .groupBy("file", "started_at", "line")
        .agg(F.sum("n").alias("n"), F.max("last").alias("last"))
        .groupBy(F.col("file").alias(file_col), "started_at")
        .agg(F.max("last").alias("ended_at"), F.sum("n").alias("n_rows"), F.count("*").alias("n_lines"))
    )
