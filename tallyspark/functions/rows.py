"""Whole-row column expressions: rendering and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def render_row(df: DataFrame, columns: list[str] | None = None) -> Column:
    """``[v1,v2,...]`` over the given columns (default: all, in name order).

    Values are cast to text unchanged (no quoting or trimming); null is written
    as ``null``.
    """
    cols = columns if columns is not None else sorted(df.columns)
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def _normalised(c: Column, dtype: T.DataType) -> Column:
    """A value whose hash ignores -0.0 versus 0.0 and NaN bit patterns, and
    that keeps nulls apart from values, also inside arrays."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        zero = F.lit(0).cast(dtype)
        nan = F.lit(float("nan")).cast(dtype)
        return F.when(F.isnan(c), nan).when(c == zero, zero).otherwise(c)
    if isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        return F.transform(
            c, lambda x: F.struct(x.isNull().alias("n"), _normalised(x, inner).alias("v"))
        )
    if isinstance(dtype, T.StructType):
        return F.struct(
            *[
                F.struct(
                    c[f.name].isNull().alias("n"),
                    _normalised(c[f.name], f.dataType).alias("v"),
                ).alias(f.name)
                for f in dtype.fields
            ]
        )
    return c


def fingerprint_parts(df: DataFrame, columns: list[str]) -> list[Column]:
    """Per-column hash inputs: a null flag followed by the normalised value.

    Spark's hash functions skip null inputs, so the flag keeps ``(null, x)``
    and ``(x, null)`` apart.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts: list[Column] = []
    for c in columns:
        parts.append(F.col(c).isNull())
        parts.append(_normalised(F.col(c), types[c]))
    return parts


def row_fingerprint(df: DataFrame, columns: list[str]) -> tuple[Column, Column]:
    """A 128-bit row fingerprint as two independently seeded 64-bit xxHash values."""
    parts = fingerprint_parts(df, columns)
    return F.xxhash64(*parts), F.xxhash64(F.lit("second-seed"), *parts)
