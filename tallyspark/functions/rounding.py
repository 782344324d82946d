"""Rounding of whole tables to a number of decimal places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def round_numeric(df: DataFrame, scale: int) -> DataFrame:
    """Round the top-level floating-point columns to ``scale`` places.

    Spark's ``round`` works on the shortest decimal text of the double (a float
    is widened to double first) and rounds half away from zero, so 250.425
    becomes 250.43; null and NaN are kept and each column keeps its type and
    name. Integer columns change only for a negative scale; decimals, text,
    dates and nested values are left alone. One projection, no shuffle.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, _FLOATING) or (
            scale < 0 and isinstance(field.dataType, _INTEGRAL)
        ):
            out.append(F.round(c, scale).cast(field.dataType).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)
