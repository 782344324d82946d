"""Column-level table operations: selection, renaming and name ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order; Catalyst prunes the rest at the scan."""
    return df.select(*columns)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new``.

    Unlike ``withColumnRenamed``, a missing source column or an existing target
    name is an error instead of a silent no-op or a duplicate column.
    """
    if old not in df.columns:
        raise ValueError(f"no column named {old!r}; columns are {df.columns}")
    if new != old and new in df.columns:
        raise ValueError(f"a column named {new!r} already exists")
    return df.withColumnRenamed(old, new)


def sort_columns(df: DataFrame) -> DataFrame:
    """The same table with its columns in name order (case-sensitive)."""
    return df.select(*sorted(df.columns))
