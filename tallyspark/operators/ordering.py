"""Total ordering of tables by all their columns, with 1-based positions.

The order is every column in name order, ascending, nulls first. Spark
compares numbers by value (-0.0 equals 0.0, NaN above every number), text by
code point and arrays element by element with a shorter prefix first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sort_keys(df: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in sorted(df.columns)]


def _with_tie_break(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[Column]]:
    """The columns plus ``__tie``, a row id used as the last sort key.

    Identical rows may come in any order among themselves; giving each copy
    its own id lets the range partitioner cut a large group of copies into
    several ranges instead of sending it all to one task.
    """
    tied = df.select(*cols, F.monotonically_increasing_id().alias("__tie"))
    return tied, sort_keys(df) + [F.col("__tie").asc()]


def sort_rows(df: DataFrame) -> DataFrame:
    """The plain distributed sort, columns in name order."""
    cols = sorted(df.columns)
    tied, keys = _with_tie_break(df, cols)
    return tied.orderBy(*keys).select(*cols)


def with_positions(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every row with ``position``, its 1-based place in the total order.

    The rows are range-partitioned on the sort keys (with a row id breaking
    ties between identical rows, so that many copies of one row are spread
    over several ranges) and sorted within each partition, so partition i
    holds the i-th slice of the order. A row's
    position is the number of rows in earlier partitions plus its index in its
    own. The sorted rows are written to the shared checkpoint folder once, so
    that counts and rows always come from the same ranges. The counts form a
    table with one row per partition, which is broadcast; its size is bounded by
    the partition count, not by the data. No step gathers the rows into one
    task. There are ``num_partitions`` ranges, or else as many as the session's
    shuffle partitions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    cols = sorted(df.columns)
    tied, keys = _with_tie_break(df, cols)
    ordered = (
        tied.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__id", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__id", _ROW_BITS))
        .checkpoint()
    )
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    local = F.col("__id") - F.shiftleft(F.col("__part"), _ROW_BITS)
    return ordered.join(F.broadcast(offsets), on="__part").select(
        (F.col("__offset") + local + 1).cast("long").alias("position"), *cols
    )


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in the total order with their 1-based ``position``.

    The ordered limit runs as a per-task top-n and a merge of at most n rows
    per task; positions are numbered over the n kept rows only.
    """
    cols = sorted(df.columns)
    keys = sort_keys(df)
    top = df.select(*cols).orderBy(*keys).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*keys)).cast("long").alias("position"), *cols
    )
