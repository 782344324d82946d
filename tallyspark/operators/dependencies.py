"""Which columns of a table determine which others, and how often they fail to.

Columns determine another one when rows that agree in the former agree in the
latter. Where that fails, the rows to blame are all but the most frequent value
of each group. The table is read once and reduced to its distinct rows with their
counts. Every further step adds up or compares counts of one set of columns, so no
group is ever gathered and no task holds the values of several sets at once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counts_per_set(df: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """How often each combination of values occurs, for every set of two or more columns.

    Smaller sets add up the counts of a set with one more column.
    """
    columns = tuple(sorted(df.columns))
    counts = {columns: df.groupBy(*columns).agg(F.count("*").alias("__n"))}
    for size in range(len(columns) - 1, 1, -1):
        for names in combinations(columns, size):
            wider = next(w for w in counts if len(w) == size + 1 and set(names) < set(w))
            counts[names] = counts[wider].groupBy(*names).agg(F.sum("__n").alias("__n"))
    return counts


def column_dependencies(df: DataFrame) -> DataFrame:
    """``determinants, dependent, n_exceptions, holds`` for every column and every set of the others.

    ``n_exceptions`` is the smallest number of rows to remove so that the rule
    holds; repeated rows count each time. Null equals null. The number of rules
    doubles with each column, so pass only the columns in question.
    """
    schema = "determinants array<string>, dependent string"
    rules, broken = [], df.sparkSession.createDataFrame([], f"{schema}, n long")
    for names, counts in _counts_per_set(df).items() if len(df.columns) > 1 else ():
        # A set serves one rule for each of its members, which is null in that rule's groups.
        per_rule = counts.select("*", F.explode(F.array(*map(F.lit, range(len(names))))).alias("__member"))
        others = [F.when(F.col("__member") != i, F.col(c)).alias(c) for i, c in enumerate(names)]
        groups = per_rule.select("__member", "__n", *others).groupBy("__member", *names)
        per_member = groups.agg((F.sum("__n") - F.max("__n")).alias("__n")).groupBy("__member").agg(F.sum("__n").alias("n"))
        of_set = [([c for c in names if c != dependent], dependent) for dependent in names]
        rules += of_set
        listed = F.array(*(F.struct(F.array(*map(F.lit, d)).alias("determinants"), F.lit(c).alias("dependent")) for d, c in of_set))
        broken = broken.union(per_member.select(listed[F.col("__member")].alias("rule"), "n").select("rule.*", "n"))
    n = F.coalesce("n", F.lit(0))
    return df.sparkSession.createDataFrame(rules, schema).join(broken, ["determinants", "dependent"], "left").select(
        "determinants", "dependent", n.alias("n_exceptions"), (n == 0).alias("holds")
    )
