"""Reconciliation of an actual table against an expected table.

Tables are matched by column name; row order, column order and repeated rows
do not matter. Values compare the way Spark groups them: null equals null, NaN
equals NaN, -0.0 equals 0.0, text is compared exactly and arrays element by
element in order.

Everything is built on one primitive, ``presence``: both sides are tagged,
unioned and grouped by all columns, and each distinct row records which sides
hold it (and how often). That is a single shuffle in which repeated rows are
collapsed map-side, where a pair of ``EXCEPT`` queries would plan two anti
joins and shuffle each table twice. Rows are spread by the hash of the whole
row, so a key value shared by a large share of the rows does not land on one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.rounding import round_numeric
from tallyspark.functions.rows import render_row, row_fingerprint

ACTUAL = 1
EXPECTED = 2
_SIDES = "__sides"
_SIDE = "__side"


_NUMERIC = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
)


def _check_columns(actual: DataFrame, expected: DataFrame) -> list[str]:
    """Column names in name order, after checking both tables can be compared:
    the same names, no maps, and the same type per name (numbers may differ in
    width and are widened)."""
    a_cols, e_cols = set(actual.columns), set(expected.columns)
    if len(a_cols) != len(actual.columns) or len(e_cols) != len(expected.columns):
        raise ValueError("duplicate column names")
    if a_cols != e_cols:
        raise ValueError(
            f"column names differ: only in actual {sorted(a_cols - e_cols)}, "
            f"only in expected {sorted(e_cols - a_cols)}"
        )
    for df in (actual, expected):
        for field in df.schema.fields:
            if isinstance(field.dataType, T.MapType):
                raise ValueError(f"map column {field.name!r} cannot be compared")
            if field.name.startswith("__"):
                raise ValueError(f"column name {field.name!r} is reserved")
    e_types = {f.name: f.dataType for f in expected.schema.fields}
    for field in actual.schema.fields:
        other = e_types[field.name]
        both_numeric = isinstance(field.dataType, _NUMERIC) and isinstance(other, _NUMERIC)
        if field.dataType != other and not both_numeric:
            raise ValueError(
                f"column {field.name!r} is {field.dataType.simpleString()} in actual "
                f"but {other.simpleString()} in expected"
            )
    return sorted(a_cols)


def tagged_union(actual: DataFrame, expected: DataFrame) -> tuple[DataFrame, list[str]]:
    """Both tables, columns in name order, with ``__side`` 1 (actual) or 2
    (expected). Types are widened as in ``unionByName``."""
    cols = _check_columns(actual, expected)
    a = actual.select(*cols, F.lit(ACTUAL).alias(_SIDE))
    e = expected.select(*cols, F.lit(EXPECTED).alias(_SIDE))
    return a.unionByName(e), cols


def presence(actual: DataFrame, expected: DataFrame) -> tuple[DataFrame, list[str]]:
    """Distinct rows of both tables with ``__sides``: 1 only in actual, 2 only
    in expected, 3 in both."""
    tagged, cols = tagged_union(actual, expected)
    return tagged.groupBy(*cols).agg(F.bit_or(_SIDE).alias(_SIDES)), cols


def _in(side: int) -> Column:
    return (F.col(_SIDES).bitwiseAND(F.lit(side))) != 0


def _rounded(
    actual: DataFrame, expected: DataFrame, scale: int | None
) -> tuple[DataFrame, DataFrame]:
    if scale is None:
        return actual, expected
    return round_numeric(actual, scale), round_numeric(expected, scale)


def table_diff(actual: DataFrame, expected: DataFrame, scale: int | None = None) -> DataFrame:
    """``side`` plus the columns in name order, one row per distinct row found
    on one side only: ``unexpected`` (actual only) or ``missing`` (expected
    only). No rows means the tables are equal as sets. With ``scale``,
    floating-point columns of both sides are rounded first."""
    actual, expected = _rounded(actual, expected, scale)
    p, cols = presence(actual, expected)
    if "side" in cols:
        raise ValueError("an input column named 'side' would clash with the output column")
    side = F.when(F.col(_SIDES) == ACTUAL, F.lit("unexpected")).otherwise(F.lit("missing"))
    return p.where(F.col(_SIDES) != ACTUAL | EXPECTED).select(side.alias("side"), *cols)


def unexpected_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Distinct actual rows with no expected match (``actual EXCEPT expected``)."""
    p, cols = presence(actual, expected)
    return p.where(F.col(_SIDES) == ACTUAL).select(*cols)


def missing_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Distinct expected rows with no actual match (``expected EXCEPT actual``)."""
    p, cols = presence(actual, expected)
    return p.where(F.col(_SIDES) == EXPECTED).select(*cols)


def diff_counts(actual: DataFrame, expected: DataFrame, scale: int | None = None) -> DataFrame:
    """One row: ``n_unexpected, n_missing, is_equal`` (after rounding to
    ``scale`` places when given)."""
    actual, expected = _rounded(actual, expected, scale)
    p, _ = presence(actual, expected)
    counts = p.agg(
        F.count_if(F.col(_SIDES) == ACTUAL).cast("long").alias("n_unexpected"),
        F.count_if(F.col(_SIDES) == EXPECTED).cast("long").alias("n_missing"),
    )
    return counts.withColumn(
        "is_equal", (F.col("n_unexpected") == 0) & (F.col("n_missing") == 0)
    )


def table_diff_approx(actual: DataFrame, expected: DataFrame, scale: int) -> DataFrame:
    """``table_diff`` after rounding floating-point columns of both sides to
    ``scale`` places; rows carry their rounded values."""
    return table_diff(actual, expected, scale=scale)


def diff_counts_approx(actual: DataFrame, expected: DataFrame, scale: int) -> DataFrame:
    """``diff_counts`` after rounding floating-point columns to ``scale`` places."""
    return diff_counts(actual, expected, scale=scale)


def copy_count_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Duplicate-aware difference: each distinct row whose number of copies
    differs between the sides, with ``n_actual`` and ``n_expected``."""
    tagged, cols = tagged_union(actual, expected)
    counted = tagged.groupBy(*cols).agg(
        F.count_if(F.col(_SIDE) == ACTUAL).cast("long").alias("n_actual"),
        F.count_if(F.col(_SIDE) == EXPECTED).cast("long").alias("n_expected"),
    )
    return counted.where(F.col("n_actual") != F.col("n_expected"))


def diff_report(
    actual: DataFrame,
    expected: DataFrame,
    n: int = 20,
    scale: int | None = None,
) -> DataFrame:
    """Per side with differences: ``side, n_rows, examples``.

    ``examples`` joins the side's ``n`` smallest rendered rows (``[v1,v2,...]``,
    columns in name order, null as ``null``) with `` ; ``.
    """
    diff = table_diff(actual, expected, scale=scale)
    cols = [c for c in diff.columns if c != "side"]
    return report_rendered(diff.select("side", render_row(diff, cols).alias("row_text")), n)


def report_rendered(rendered: DataFrame, n: int = 20) -> DataFrame:
    """The report of :func:`diff_report` from rows ``side, row_text``.

    Each side's examples are an ordered limit, so a task sends at most ``n``
    rows per side however many rows differ, and whatever ``n`` is.
    """
    counts = rendered.groupBy("side").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    first, second = (
        rendered.where(F.col("side") == side).orderBy("row_text").limit(n) for side in ("unexpected", "missing")
    )
    examples = (
        first.union(second)
        .groupBy("side")
        .agg(F.array_join(F.sort_array(F.collect_list("row_text")), " ; ").alias("examples"))
    )
    return counts.join(examples, on="side").select("side", "n_rows", "examples")


def _same(a: Column, e: Column) -> Column:
    """Null-safe equality; Spark's equality already treats NaN as equal to NaN
    and -0.0 as equal to 0.0, and compares arrays element by element."""
    return a.eqNullSafe(e)


def keyed_versions(actual: DataFrame, expected: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    """Per key: the number of distinct rows on each side and, when there is one,
    that side's row as a struct (``__a`` and ``__e``).

    The rows are made distinct first (shuffled by the whole row), then grouped
    by key with counts and a max over structs, which are partial aggregates: a
    key with very many versions is combined map-side instead of being collected
    into one task.
    """
    p, cols = presence(actual, expected)
    if key not in cols:
        raise ValueError(f"no key column {key!r}")
    values = [c for c in cols if c != key]
    row = F.struct(*values)
    per_key = p.groupBy(key).agg(
        F.count_if(_in(ACTUAL)).cast("long").alias("__n_a"),
        F.count_if(_in(EXPECTED)).cast("long").alias("__n_e"),
        F.max(F.when(_in(ACTUAL), row)).alias("__a"),
        F.max(F.when(_in(EXPECTED), row)).alias("__e"),
    )
    return per_key, values


def keyed_table_diff(actual: DataFrame, expected: DataFrame, key: str = "row_id") -> DataFrame:
    """``key, status, changed_columns`` for every key that is not one identical
    row on each side.

    status: ``ambiguous`` when a side has two or more distinct rows for the key,
    ``added`` when only actual has it, ``missing`` when only expected has it,
    else ``changed`` with the differing columns in name order.
    """
    per_key, values = keyed_versions(actual, expected, key)
    n_a, n_e = F.col("__n_a"), F.col("__n_e")
    status = (
        F.when((n_a >= 2) | (n_e >= 2), F.lit("ambiguous"))
        .when(n_e == 0, F.lit("added"))
        .when(n_a == 0, F.lit("missing"))
        .otherwise(F.lit("changed"))
    )
    changed = F.array_compact(
        F.array(*[F.when(~_same(F.col("__a")[c], F.col("__e")[c]), F.lit(c)) for c in values])
    )
    out = per_key.select(
        key,
        status.alias("status"),
        F.when(status == "changed", changed).alias("changed_columns"),
    )
    return out.where(
        (F.col("status") != "changed") | (F.size("changed_columns") > 0)
    )


def column_mismatch_counts(
    actual: DataFrame, expected: DataFrame, key: str = "row_id"
) -> DataFrame:
    """Per non-key column: how many matched keys disagree on it.

    A key is matched when it has exactly one distinct row on each side.
    ``n_matched`` repeats the number of matched keys on every row.
    """
    per_key, values = keyed_versions(actual, expected, key)
    matched = per_key.where((F.col("__n_a") == 1) & (F.col("__n_e") == 1))
    sums = matched.agg(
        F.count(F.lit(1)).cast("long").alias("__n_matched"),
        *[
            F.count_if(~_same(F.col("__a")[c], F.col("__e")[c])).cast("long").alias(f"__m_{i}")
            for i, c in enumerate(values)
        ],
    )
    pairs = ", ".join(f"'{c}', `__m_{i}`" for i, c in enumerate(values))
    return sums.selectExpr(
        f"stack({len(values)}, {pairs}) as (column_name, n_mismatched)", "__n_matched"
    ).select(
        "column_name",
        F.col("n_mismatched").cast("long").alias("n_mismatched"),
        F.col("__n_matched").alias("n_matched"),
    )


def checksum_compare(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: ``equal, n_distinct_actual, n_distinct_expected``.

    Each row is reduced to a 128-bit fingerprint (two differently seeded
    64-bit xxHash values over the row with nulls flagged and -0.0 / NaN
    normalised). The shuffle that makes rows distinct then carries 16 bytes
    per row instead of the row, and a side's set is summarised by the XOR of
    its distinct fingerprints, which ignores order. Equal sets always compare
    equal; different sets compare equal only if their fingerprints collide,
    with chance about 2^-128 for a well-mixed hash. The counts are the numbers
    of distinct fingerprints, which equal the numbers of distinct rows unless
    two different rows share all 128 bits.
    """
    # Fingerprints are taken after the union, whose columns have the widened
    # common types, so an int on one side hashes like a long on the other.
    tagged, cols = tagged_union(actual, expected)
    h1, h2 = row_fingerprint(tagged, cols)
    prints = tagged.select(_SIDE, h1.alias("h1"), h2.alias("h2")).distinct()
    is_a, is_e = F.col(_SIDE) == ACTUAL, F.col(_SIDE) == EXPECTED
    sums = prints.agg(
        F.count_if(is_a).cast("long").alias("n_distinct_actual"),
        F.count_if(is_e).cast("long").alias("n_distinct_expected"),
        F.coalesce(F.bit_xor(F.when(is_a, F.col("h1"))), F.lit(0)).alias("a1"),
        F.coalesce(F.bit_xor(F.when(is_a, F.col("h2"))), F.lit(0)).alias("a2"),
        F.coalesce(F.bit_xor(F.when(is_e, F.col("h1"))), F.lit(0)).alias("e1"),
        F.coalesce(F.bit_xor(F.when(is_e, F.col("h2"))), F.lit(0)).alias("e2"),
    )
    equal = (
        (F.col("n_distinct_actual") == F.col("n_distinct_expected"))
        & (F.col("a1") == F.col("e1"))
        & (F.col("a2") == F.col("e2"))
    )
    return sums.select(equal.alias("equal"), "n_distinct_actual", "n_distinct_expected")


def control_totals(
    actual: DataFrame, expected: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Per value of ``key`` the rows of each side (``n_actual``, ``n_expected``)
    and the sums of each measure (``<measure>_actual``, ``<measure>_expected``).

    Every row counts, repeated ones included. Nulls, NaN and infinite values
    add nothing, and what a side lacks is 0. A null key is a key of its own.
    """
    tagged, _ = tagged_union(actual.select(key, *measures), expected.select(key, *measures))
    sides = {"actual": F.col(_SIDE) == ACTUAL, "expected": F.col(_SIDE) == EXPECTED}
    counts = [F.count_if(is_side).cast("long").alias(f"n_{side}") for side, is_side in sides.items()]
    sums = [
        F.coalesce(F.sum(F.when(is_side & (F.abs(m) < float("inf")), F.col(m))), F.lit(0)).alias(f"{m}_{side}")
        for m in measures
        for side, is_side in sides.items()
    ]
    return tagged.groupBy(key).agg(*counts, *sums)


def percentile_drift(
    actual: DataFrame,
    expected: DataFrame,
    key: str,
    measure: str,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """How far the distribution of ``measure`` moved, per value of ``key`` and percentile.

    Columns: ``key, percentile, n_actual, n_expected, <measure>_actual,
    <measure>_expected, drift``. Each percentile is one of the values, at most one
    in ``accuracy`` ranks off. It comes from quantile sketches that are merged, so
    a key with very many rows is never sorted. Every row counts, repeated ones
    included; nulls, NaN and infinite values don't. A null key is a key of its own.
    """
    tagged, _ = tagged_union(actual.select(key, measure), expected.select(key, measure))
    shares = F.array(*(F.lit(p / 100) for p in percentiles))
    sides = {"actual": ACTUAL, "expected": EXPECTED}
    known = {side: F.when((F.col(_SIDE) == tag) & (F.abs(measure) < float("inf")), F.col(measure)) for side, tag in sides.items()}
    sketched = tagged.groupBy(key).agg(
        *(F.count(value).alias(f"n_{side}") for side, value in known.items()),
        *(F.percentile_approx(value, shares, accuracy).alias(f"at_{side}") for side, value in known.items()),
    )
    at = [F.get(f"at_{side}", F.col("place")).alias(f"{measure}_{side}") for side in sides]
    places = F.posexplode(F.array(*map(F.lit, percentiles))).alias("place", "percentile")
    drift = F.col(f"{measure}_actual") - F.col(f"{measure}_expected")
    return (
        sketched.select("*", places)
        .select(key, "percentile", "n_actual", "n_expected", *at)
        .withColumn("drift", drift)
    )
