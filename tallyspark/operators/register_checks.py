"""Data-quality checks on the department register.

Each check is one or two aggregations with partial (map-side) combine, so a
region that holds a large share of the rows costs a handful of partial rows per
task rather than a shuffled copy of every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.codes import (
    bare_code,
    department_number,
    is_department_code,
    is_digits,
    normalised_department_code,
    normalised_name,
    normalised_region_code,
)

REGION_KEYS = ["code_region", "nom_region"]


def region_average(df: DataFrame) -> DataFrame:
    """Mean department number per (code_region, nom_region), as
    ``code_region, avg_dep, nom_region``.

    Codes and names are compared as exact text and a null code or name is a
    group of its own. Every row counts, repeats included; a group whose codes
    are never all-digit gets a null mean.
    """
    return (
        df.groupBy(*REGION_KEYS)
        .agg(F.avg(department_number("code_departement")).cast("double").alias("avg_dep"))
        .select("code_region", "avg_dep", "nom_region")
    )


def region_code_profile(df: DataFrame) -> DataFrame:
    """Per (code_region, nom_region): row counts, numeric-code counts, distinct
    codes and the range of department numbers.

    The distinct-code count is done as a second grouping over
    (region, code) pairs instead of a ``count(DISTINCT)`` on a hot region, so
    no task ever holds one region's whole set of codes.
    """
    num = department_number("code_departement")
    per_code = df.groupBy(*REGION_KEYS, "code_departement").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(num).alias("n_numeric"),
        F.min(num).alias("min_dep"),
        F.max(num).alias("max_dep"),
    )
    return (
        per_code.groupBy(*REGION_KEYS)
        .agg(
            F.sum("n_rows").cast("long").alias("n_rows"),
            F.sum("n_numeric").cast("long").alias("n_numeric"),
            F.count("code_departement").cast("long").alias("n_codes"),
            F.min("min_dep").alias("min_dep"),
            F.max("max_dep").alias("max_dep"),
        )
        .select(
            "code_region",
            "nom_region",
            "n_rows",
            "n_numeric",
            (F.col("n_rows") - F.col("n_numeric")).alias("n_other"),
            "n_codes",
            "min_dep",
            "max_dep",
        )
    )


def region_name_conflicts(df: DataFrame) -> DataFrame:
    """Region codes seen with two or more distinct non-null names.

    ``names`` is sorted by code point. Names are first reduced to distinct
    (code, name) pairs with counts, so the list a code carries is bounded by its
    number of distinct names, not by its number of rows.
    """
    pairs = df.where(F.col("code_region").isNotNull()).groupBy("code_region", "nom_region").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        pairs.groupBy("code_region")
        .agg(
            F.sort_array(F.collect_list("nom_region")).alias("names"),
            F.sum("n").cast("long").alias("n_rows"),
        )
        .withColumn("n_names", F.size("names").cast("long"))
        .where(F.col("n_names") >= 2)
        .select("code_region", "n_names", "names", "n_rows")
    )


def duplicate_departements(df: DataFrame) -> DataFrame:
    """Department codes on two or more rows, with how many distinct versions.

    A version is the (nom_departement, code_region, nom_region) tuple, null
    equal to null. Grouping first by (code, version) keeps the work partial even
    for a code repeated on very many rows.
    """
    versions = (
        df.where(F.col("code_departement").isNotNull())
        .groupBy("code_departement", "nom_departement", "code_region", "nom_region")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("code_departement")
        .agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_versions"))
        .where(F.col("n_rows") >= 2)
        .withColumn("conflicting", F.col("n_versions") > 1)
    )


def validate_register(df: DataFrame) -> DataFrame:
    """Every row with ``valid`` and ``reason`` (the first failed rule).

    Rules, in order: ``code_departement`` is ASCII digits optionally followed
    by one ASCII letter; ``code_region`` is ASCII digits; ``nom_region`` is
    neither null nor empty. No trimming or case folding. Row-wise only.
    """
    reason = (
        F.when(~is_department_code("code_departement"), F.lit("code_departement"))
        .when(~is_digits("code_region"), F.lit("code_region"))
        .when(F.coalesce(F.col("nom_region") == "", F.lit(True)), F.lit("nom_region"))
    )
    return df.select(
        "code_departement",
        "nom_departement",
        "code_region",
        "nom_region",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def region_average_normalised(df: DataFrame) -> DataFrame:
    """The regional mean after repairing common register noise.

    Department codes lose surrounding spaces and full-width digits become
    ASCII; region codes are trimmed and single digits zero-padded; region
    names are trimmed with inner space runs collapsed. Rows are then grouped
    by the repaired region code alone (null is its own group), and the region
    is named by its most frequent repaired non-null name, ties going to the
    smaller name in code-point order. ``n_normalised`` counts the rows that a
    repair changed.

    Both steps are partial aggregations: first per (region, name), which also
    yields each name's frequency, then per region with a min over
    (-frequency, name) to pick the name.
    """
    code = normalised_department_code("code_departement")
    region = normalised_region_code("code_region")
    name = normalised_name("nom_region")
    changed = (
        ~code.eqNullSafe(F.col("code_departement"))
        | ~region.eqNullSafe(F.col("code_region"))
        | ~name.eqNullSafe(F.col("nom_region"))
    )
    repaired = df.select(
        region.alias("code_region"),
        name.alias("nom_region"),
        department_number(code).alias("num_dep"),
        changed.alias("changed"),
    )
    per_name = repaired.groupBy("code_region", "nom_region").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("num_dep").alias("sum_dep"),
        F.count("num_dep").alias("n_dep"),
        F.count_if("changed").alias("n_changed"),
    )
    choice = F.when(
        F.col("nom_region").isNotNull(),
        F.struct((-F.col("n")).alias("neg_n"), F.col("nom_region").alias("name")),
    )
    return per_name.groupBy("code_region").agg(
        F.min(choice)["name"].alias("nom_region"),
        (F.sum("sum_dep") / F.sum("n_dep")).cast("double").alias("avg_dep"),
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("n_changed").cast("long").alias("n_normalised"),
    )


def check_against_register(df: DataFrame, register: DataFrame) -> DataFrame:
    """Every row of ``df`` with ``status``: ``unknown_department`` if the
    register lacks its code_departement, ``ok`` if the register has it in the
    row's code_region, else ``other_region``.

    Codes are equal apart from leading zeros. The register is made distinct
    before the joins, so repeated register rows never multiply rows of ``df``.
    """
    places = register.select(
        bare_code("code_departement").alias("__department"), bare_code("code_region").alias("__region")
    ).distinct()
    departments = places.select("__department", F.lit(True).alias("__known")).distinct()
    status = (
        F.when(F.col("__known").isNull(), "unknown_department")
        .when(F.col("__placed"), "ok")
        .otherwise("other_region")
    )
    return (
        df.withColumns({"__department": bare_code("code_departement"), "__region": bare_code("code_region")})
        .join(departments, "__department", "left")
        .join(places.withColumn("__placed", F.lit(True)), ["__department", "__region"], "left")
        .select(*df.columns, status.alias("status"))
    )
