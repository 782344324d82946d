"""Values of a text column that are a single typo apart.

Comparing all values with each other would take the square of their number.
Instead every value is listed under itself and under what is left after deleting
any one of its characters. Two values a typo apart always meet there, and the
places of the deleted characters tell a typo from a mere likeness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_typo_apart(df: DataFrame, column: str) -> DataFrame:
    """``first_name, second_name, n_first, n_second`` for each pair of values of ``column``.

    A typo inserts, deletes or replaces one character, or swaps two neighbours.
    Characters are code points; case, accents and spaces count like any other.
    The smaller value in code-point order comes first, and ``n_first`` and
    ``n_second`` are the numbers of rows with exactly that value. Nulls are left out.
    """
    names = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(F.count("*").alias("n"))
    size = F.length("name")
    deleted = F.transform(
        F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>")),
        lambda at: F.struct(
            F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, size)).alias("rest"),
            at.alias("at"),
            F.substring("name", at, F.lit(1)).alias("char"),
        ),
    )
    whole = F.array(F.struct(F.col("name").alias("rest"), F.lit(0).alias("at"), F.lit("").alias("char")))
    listed = names.select("name", "n", F.inline(F.concat(whole, deleted)))
    one, two = listed.alias("one"), listed.alias("two")
    inserted = (F.col("one.at") == 0) | (F.col("two.at") == 0)
    replaced = F.col("one.at") == F.col("two.at")
    swapped = (F.abs(F.col("one.at") - F.col("two.at")) == 1) & (F.col("one.char") == F.col("two.char"))
    meet = (F.col("one.rest") == F.col("two.rest")) & (F.col("one.name") < F.col("two.name"))
    return (
        one.join(two, meet & (inserted | replaced | swapped))
        .select(
            F.col("one.name").alias("first_name"),
            F.col("two.name").alias("second_name"),
            F.col("one.n").alias("n_first"),
            F.col("two.n").alias("n_second"),
        )
        .distinct()
    )
