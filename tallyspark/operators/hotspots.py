"""Where the differences between two snapshots pile up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.reconcile import ACTUAL, EXPECTED, tagged_union


def difference_hotspots(actual: DataFrame, expected: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Expected rows, and those that ``actual`` lacks, for every combination of dimensions.

    ``dimensions`` maps names to arrays of values, and a row belongs to each of its
    values. Columns: ``grouped_by`` (the combination's names, joined by commas),
    one column for each dimension (null where it is not in the combination),
    ``n_rows``, ``n_differing`` and ``lift``: the group's share of differing rows
    divided by that of the whole table, or null if no row differs.

    Both tables are grouped by whole rows once. After that only counts are added
    up, so a value that most rows have costs one row per task.
    """
    tagged, columns = tagged_union(actual, expected)
    counted = tagged.groupBy(*columns).agg(
        F.count_if(F.col("__side") == EXPECTED).alias("__n"), F.count_if(F.col("__side") == ACTUAL).alias("__found")
    )
    rows = counted.where("__n > 0").select(
        "__n", F.when(F.col("__found") == 0, F.col("__n")).otherwise(0).alias("__off"), *(v.alias(f"__{d}") for d, v in dimensions.items())
    )
    for d in dimensions:
        # Once without the dimension, and once for each value.
        values = F.transform(f"__{d}", lambda v: F.struct(F.lit(d).alias("by"), v.alias("value")))
        rows = rows.select("*", F.explode(F.array_append(values, F.lit(None))).alias(f"_{d}")).drop(f"__{d}")
    names = F.concat_ws(",", *(F.col(f"_{d}.by") for d in dimensions))
    groups = rows.groupBy(names.alias("grouped_by"), *(F.col(f"_{d}.value").alias(d) for d in dimensions)).agg(
        F.sum("__n").alias("n_rows"), F.sum("__off").alias("n_differing")
    )
    share = F.col("n_differing") / F.col("n_rows")
    overall = groups.where("grouped_by = ''").select(share).scalar()
    return groups.withColumn("lift", F.try_divide(share, overall))
