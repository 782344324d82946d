"""Pairs of changed rows, found by their values where a key can't be trusted.

Two rows that differ in at most two columns agree in all the others. So each row
is filed once for every way to leave out up to two columns, under a hash of the
values that are left. Rows in the same file are alike, and what was left out is
what changed. Only counts and one example are kept for each file, never a list of
its rows, so values that very many rows share cost no more than rare ones.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.rows import fingerprint_parts
from tallyspark.operators.reconcile import table_diff

_FILE = ["way", "file_1", "file_2"]


def _filed(diff: DataFrame, key: str, values: list[str], ways: list[tuple[int, ...]]) -> DataFrame:
    """Each row once for every way, with the 128-bit hash of the values that the way leaves."""
    hashes = [F.array(*(F.xxhash64(F.lit(seed), *fingerprint_parts(diff, [c])) for c in values)) for seed in (1, 2)]
    rows = diff.select("side", F.col(key).alias("key"), hashes[0].alias("h1"), hashes[1].alias("h2"))

    def left(hashes: str, way: tuple[int, ...]) -> Column:
        return F.xxhash64(F.lit(0), *(F.col(hashes)[i] for i in range(len(values)) if i not in way))

    files = (F.struct(F.lit(i).alias("way"), left("h1", way), left("h2", way)) for i, way in enumerate(ways))
    row = F.struct("key", F.xxhash64("h1").alias("h1"), F.xxhash64("h2").alias("h2"))
    return rows.select("side", row.alias("row"), F.inline(F.array(*files)).alias(*_FILE))


def changed_row_pairs(
    actual: DataFrame, expected: DataFrame, key: str = "row_id", most_changed: int = 2
) -> DataFrame:
    """``expected_<key>, actual_<key>, changed_columns`` for rows that are each other's best match.

    Only distinct rows that one table has and the other lacks are paired. A pair
    agrees in all columns but the key and at most ``most_changed`` others, which
    ``changed_columns`` lists in name order. Neither row has another partner that
    agrees in as many columns or more, so copies and common values pair with nothing.
    """
    diff = table_diff(actual, expected)
    values = [c for c in diff.columns if c not in ("side", key)]
    ways = [way for n in range(most_changed + 1) for way in combinations(range(len(values)), n)]
    filed = _filed(diff, key, values, ways)

    unexpected = F.col("side") == "unexpected"
    files = filed.groupBy(*_FILE).agg(
        F.count_if(unexpected).alias("n_unexpected"),
        F.count_if(~unexpected).alias("n_missing"),
        F.max(F.when(unexpected, F.col("row"))).alias("unexpected"),
        F.max(F.when(~unexpected, F.col("row"))).alias("missing"),
    )
    met = filed.join(files.where("n_unexpected > 0 and n_missing > 0"), _FILE).select(
        "side",
        "row",
        "way",
        F.when(unexpected, F.col("n_missing")).otherwise(F.col("n_unexpected")).alias("n"),
        F.when(unexpected, F.col("missing")).otherwise(F.col("unexpected")).alias("partner"),
    )
    # With no partner that is more alike, one that differs in n columns is met in one file only.
    best = []
    for n in range(most_changed + 1):
        here = F.col("way").isin([i for i, way in enumerate(ways) if len(way) == n])
        partners = F.sum(F.when(here, F.col("n")))
        best.append(F.when(partners > 0, F.struct(partners.alias("n"), F.max(F.when(here, F.struct("partner", "way"))).alias("one"))))
    chosen = met.groupBy("side", "row").agg(F.coalesce(*best).alias("best")).where("best.n = 1")
    partner = F.col("best.one.partner")
    mutual = (
        chosen.groupBy(
            F.when(unexpected, F.col("row")).otherwise(partner).alias("actual"),
            F.when(unexpected, partner).otherwise(F.col("row")).alias("expected"),
        )
        .agg(F.count("*").alias("n"), F.max("best.one.way").alias("way"))
        .where("n = 2")
    )
    changed = F.array(*(F.array(*(F.lit(values[i]) for i in way)).cast("array<string>") for way in ways))
    return mutual.select(
        F.col("expected.key").alias(f"expected_{key}"),
        F.col("actual.key").alias(f"actual_{key}"),
        changed[F.col("way")].alias("changed_columns"),
    )
