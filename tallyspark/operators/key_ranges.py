"""Where two large snapshots differ, as ranges of their key.

A snapshot that is nearly right needs few rows looked at. The keys are cut into
ranges, and each range of each table is reduced to a digest that doesn't depend
on the order of its rows. Digests add up, so tasks send one small row for each
range instead of their rows. Only ranges whose digests differ are then compared
row by row, and their differing keys joined up into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.rows import row_fingerprint
from tallyspark.operators.ordering import with_positions
from tallyspark.operators.reconcile import ACTUAL, EXPECTED, presence, tagged_union
from tallyspark.session import scratch_path


def range_digests(actual: DataFrame, expected: DataFrame, key: str, width: int) -> DataFrame:
    """``(range, key, differs)`` for each range of ``width`` neighbouring key values.

    ``key`` is the smallest key that occurs in the range. A range doesn't differ
    when both tables hold the same rows in it, equally often: the sums of their
    128-bit row fingerprints are then equal, and for different rows they are not,
    but for a chance of about 2**-128.
    """
    tagged, columns = tagged_union(actual, expected)
    sign = F.when(F.col("__side") == ACTUAL, 1).otherwise(-1)
    halves = [half for h in row_fingerprint(tagged, columns) for half in (F.shiftright(h, 32), h.bitwiseAND(0xFFFFFFFF))]
    sums = [F.sum(sign * half) for half in halves]
    return tagged.groupBy(key_range(key, width).alias("range")).agg(
        F.min(key).alias("key"), F.greatest(*(F.abs(s) for s in [F.sum(sign), *sums])).alias("off")
    ).select("range", "key", (F.col("off") > 0).alias("differs"))


def key_range(key: str, width: int):
    """The number of the range that holds a key. Ranges follow the order of the keys."""
    return F.floor(F.col(key) / F.lit(width))


def differing_key_ranges(
    actual: DataFrame, expected: DataFrame, key: str = "row_id", keys_per_range: int = 1000
) -> DataFrame:
    """``first_<key>, last_<key>, n_<key>s`` for each unbroken run of keys whose rows differ.

    A key differs when its set of distinct rows is not the same in both tables.
    A run goes on as long as no key in between occurs and is equal; numbers that
    no row has as its key don't end it. Outside the runs the tables are equal as
    sets of rows. Keys are whole numbers, and rows without one are left out.

    ``keys_per_range`` is how many rows a range holds on average. Differing
    ranges are read a second time, so few and scattered differences cost least
    with small ranges, and the digests cost least with large ones.
    """
    spark = actual.sparkSession
    actual, expected = (df.where(F.col(key).isNotNull()) for df in (actual, expected))
    low, high, n = expected.select(key).union(actual.select(key)).agg(F.min(key), F.max(key), F.count(key)).first()
    width = max(1, (high - low) * keys_per_range // n) if n else 1

    path = scratch_path(spark, "range-digests")
    range_digests(actual, expected, key, width).write.parquet(path)
    digests = spark.read.parquet(path)
    suspect = digests.where("differs").select("range")
    inside = [
        df.withColumn("range", key_range(key, width)).join(suspect, "range", "left_semi").drop("range")
        for df in (actual, expected)
    ]
    rows, _ = presence(*inside)
    keys = rows.groupBy(F.col(key).alias("key")).agg(F.max(F.col("__sides") != ACTUAL | EXPECTED).alias("unequal"))
    # An equal range breaks a run like an equal key does, so one of its keys stands for all.
    keys = keys.unionByName(digests.where(~F.col("differs")).select("key", F.lit(False).alias("unequal")))
    placed = with_positions(keys).where("unequal").select("key", F.col("position").alias("place"))
    run = F.col("place") - F.col("position")
    return with_positions(placed).groupBy(run.alias("run")).agg(
        F.min("key").alias(f"first_{key}"), F.max("key").alias(f"last_{key}"), F.count("key").alias(f"n_{key}s")
    ).drop("run")
