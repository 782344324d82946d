"""Per-group means of department numbers.

``group_average`` returns one row per group; ``with_group_average`` keeps every
input row and adds its group's mean. Both take column names so they work on any
table, and both compute a plain mean that skips nulls and is null for a group
with no values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.codes import department_number


def with_department_number(
    df: DataFrame, code: str = "code_departement", out: str = "num_dep"
) -> DataFrame:
    """Add ``out``: the department code read as a number when it is all digits."""
    return df.withColumn(out, department_number(code))


def group_average(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """One row per distinct ``keys`` tuple with the mean of ``value``.

    Null keys form their own group. Spark plans a partial mean before the
    shuffle and a final mean after it, so a region holding a large share of the
    rows costs one (sum, count) pair per task, not one shuffled row per input
    row.
    """
    return df.groupBy(*keys).agg(F.avg(value).cast("double").alias(out))


def with_group_average(
    df: DataFrame, keys: Sequence[str], value: str, out: str
) -> DataFrame:
    """Every input row with the mean of ``value`` over its ``keys`` group added.

    Computed as the grouped mean joined back on the keys with null-safe
    equality rather than as a window over the group: a window sends a whole
    group to one task and holds it there, while the aggregate is partial before
    the shuffle and the join is a broadcast of the small per-group table when
    it fits under the broadcast threshold, or a shuffle join otherwise.
    """
    keys = list(keys)
    means = df.groupBy(*keys).agg(F.avg(value).cast("double").alias(out))
    renamed = means.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)], out)
    cond = [df[k].eqNullSafe(renamed[f"__key_{i}"]) for i, k in enumerate(keys)]
    joined = df.join(renamed, on=cond, how="left")
    return joined.select(*[df[c] for c in df.columns], renamed[out])
