"""Reconciliation queries over a folder of tables.

Each function takes ``(spark, tables_dir)`` and compares ``actual_rows`` (a
job's output snapshot) with ``expected_rows`` (the reference snapshot), whose
columns have the same names and types in another order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.rounding import round_numeric
from tallyspark.functions.rows import render_row
from tallyspark.operators import ordering
from tallyspark.operators import reconcile as rc
from tallyspark.operators.columns import sort_columns
from tallyspark.operators.hotspots import difference_hotspots as find_hotspots
from tallyspark.operators.key_ranges import differing_key_ranges
from tallyspark.operators.register_checks import check_against_register
from tallyspark.operators.row_pairs import changed_row_pairs as pair_changed_rows
from tallyspark.plans.tables import table
from tallyspark.session import scratch_path

SCALE = 2
REPORT_COLUMNS = ["code_region", "label", "row_id"]


def _pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "actual_rows"), table(spark, tables_dir, "expected_rows")


def table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.table_diff(*_pair(spark, tables_dir))


def table_diff_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.table_diff_approx(*_pair(spark, tables_dir), scale=SCALE)


def diff_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.diff_counts(*_pair(spark, tables_dir))


def diff_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.diff_counts_approx(*_pair(spark, tables_dir), scale=SCALE)


def unexpected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.unexpected_rows(*_pair(spark, tables_dir))


def missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.missing_rows(*_pair(spark, tables_dir))


def copy_count_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.copy_count_diff(*_pair(spark, tables_dir))


def diff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the tables cut to code_region, label and row_id."""
    actual, expected = _pair(spark, tables_dir)
    return rc.diff_report(actual.select(*REPORT_COLUMNS), expected.select(*REPORT_COLUMNS), n=20)


def keyed_table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.keyed_table_diff(*_pair(spark, tables_dir), key="row_id")


def keyed_table_diff_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed reconciliation after rounding amount and ratio to two places,
    so that noise below a cent is not reported as a change."""
    actual, expected = _pair(spark, tables_dir)
    return rc.keyed_table_diff(
        round_numeric(actual, SCALE), round_numeric(expected, SCALE), key="row_id"
    )


def column_mismatch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.column_mismatch_counts(*_pair(spark, tables_dir), key="row_id")


def column_mismatch_counts_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column mismatch counts after rounding amount and ratio to two
    places, so that only changes of a cent or more count."""
    actual, expected = _pair(spark, tables_dir)
    return rc.column_mismatch_counts(
        round_numeric(actual, SCALE), round_numeric(expected, SCALE), key="row_id"
    )


def checksum_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.checksum_compare(*_pair(spark, tables_dir))


def expected_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected snapshot read back with its stored schema."""
    return table(spark, tables_dir, "expected_rows")


def expected_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_numeric(table(spark, tables_dir, "expected_rows"), SCALE)


def expected_sorted_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_columns(table(spark, tables_dir, "expected_rows"))


def expected_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every expected row with its 1-based position in the all-column order."""
    return ordering.with_positions(table(spark, tables_dir, "expected_rows"))


def expected_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.preview_rows(table(spark, tables_dir, "expected_rows"), 20)


def actual_rendered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_text`` for every actual row over code_region, label, row_id."""
    actual = table(spark, tables_dir, "actual_rows")
    return actual.select(render_row(actual, REPORT_COLUMNS).alias("row_text"))


def diff_report_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over all columns after rounding amount and ratio.

    Every differing row is written out, rendered and with its side, before the
    report is made from what was written.
    """
    diff = table_diff_approx(spark, tables_dir)
    shown = {
        "amount": F.format_string("%.2f", "amount"),
        "ratio": F.format_string("%.2f", F.col("ratio").cast("double")),
        "tags": F.concat(F.lit("["), F.array_join("tags", ",", "null"), F.lit("]")),
    }
    texts = diff.select("side", *(F.when(F.col(c).isNotNull(), shown.get(c, F.col(c))).alias(c) for c in diff.columns if c != "side"))
    path = scratch_path(spark, "differing-rows")
    texts.select("side", render_row(texts, sorted(set(texts.columns) - {"side"})).alias("row_text")).write.parquet(path)
    return rc.report_rendered(spark.read.parquet(path), n=20)


def region_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, population and amount per region on each side."""
    return rc.control_totals(*_pair(spark, tables_dir), key="code_region", measures=["population", "amount"])


def actual_against_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the register knows each actual row's department, and in its region."""
    actual = table(spark, tables_dir, "actual_rows").select("row_id", "code_departement", "code_region")
    return check_against_register(actual, table(spark, tables_dir, "departements"))


def differing_row_id_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranges of row_id outside which both snapshots are equal."""
    return differing_key_ranges(*_pair(spark, tables_dir), key="row_id")


def changed_row_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unexpected rows paired with the missing rows that they were, by their values alone."""
    return pair_changed_rows(*_pair(spark, tables_dir), key="row_id")


def amount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the amounts of each region moved, by percentile."""
    return rc.percentile_drift(*_pair(spark, tables_dir), key="code_region", measure="amount")


def difference_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the differing rows pile up: by region, month, tag and every combination of them."""
    tags = F.when(F.size("tags") > 0, F.array_distinct("tags")).otherwise(F.array(F.lit(None).cast("string")))
    month = F.trunc("measured_on", "month")
    dimensions = {"code_region": F.array("code_region"), "month": F.array(month), "tag": tags}
    return find_hotspots(*_pair(spark, tables_dir), dimensions)
