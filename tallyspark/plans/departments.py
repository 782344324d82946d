"""Department-register queries over a folder of tables.

Each function takes ``(spark, tables_dir)`` and reads ``departements`` from
that folder; the work is done by the operators in ``tallyspark.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import register_checks as checks
from tallyspark.operators.averages import (
    group_average,
    with_department_number,
    with_group_average,
)
from tallyspark.jobs.register_ingest import ingest_register
from tallyspark.jobs.register_master import master_register as clean_register
from tallyspark.operators.columns import rename_column, select_columns
from tallyspark.operators.dependencies import column_dependencies
from tallyspark.operators.typos import one_typo_apart
from tallyspark.plans.tables import table
from tallyspark.session import scratch_path
from tallyspark.sources.parquet import write_and_read_back


def _register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "departements")


def region_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean department number per (code_region, nom_region)."""
    return checks.region_average(_register(spark, tables_dir))


def region_mean_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic grouped mean: (code_region, nom_region, mean_dep)."""
    numbered = with_department_number(_register(spark, tables_dir))
    return group_average(numbered, ["code_region", "nom_region"], "num_dep", "mean_dep")


def region_average_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grouped mean under a working name, then renamed to ``avg_dep``."""
    return rename_column(region_mean_by_group(spark, tables_dir), "mean_dep", "avg_dep")


def department_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register row with ``num_dep``, its all-digit code as a number."""
    return with_department_number(_register(spark, tables_dir))


def departments_with_region_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register row with the mean department number of its region code."""
    numbered = with_department_number(_register(spark, tables_dir))
    out = with_group_average(numbered, ["code_region"], "num_dep", "avg_dep")
    return out.drop("num_dep")


def region_average_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register row reduced to ``code_region, avg_dep, nom_region``, where
    avg_dep is the mean over its region code."""
    return select_columns(
        departments_with_region_average(spark, tables_dir), ["code_region", "avg_dep", "nom_region"]
    )


def region_average_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional means after trimming codes and names, folding full-width
    digits and zero-padding region codes, with one name per region."""
    return checks.region_average_normalised(_register(spark, tables_dir))


def region_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.region_code_profile(_register(spark, tables_dir))


def region_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.region_name_conflicts(_register(spark, tables_dir))


def duplicate_departements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_departements(_register(spark, tables_dir))


def register_parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the register to a new Parquet folder under the checkpoint root and
    return it read back; names, order and text types survive."""
    path = scratch_path(spark, "register-parquet")
    return write_and_read_back(spark, _register(spark, tables_dir), path)


def validated_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register row with ``valid`` and ``reason``, after writing accepted
    and quarantined rows to separate folders under the checkpoint root."""
    return ingest_register(spark, _register(spark, tables_dir), scratch_path(spark, "ingest"))


def register_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which register columns determine which others, and how many rows break each rule."""
    return column_dependencies(_register(spark, tables_dir))


def misspelt_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region names that are a single typo apart."""
    return one_typo_apart(_register(spark, tables_dir), "nom_region")


def master_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One repaired row per department, with one name per region."""
    return clean_register(_register(spark, tables_dir))
