"""Column expressions for department and region codes.

Codes are text. A department number exists only when the whole code is ASCII
digits (``07`` is 7, ``123456`` is 123456); letters, spaces, signs, decimal
points, full-width digits, the empty string and null give no number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.words import WHITESPACE_RUN

# Java regular expressions, anchored at the very start (\A) and end (\z) of the
# text so that a trailing line feed cannot slip past "$".
DIGITS_ONLY = r"\A[0-9]+\z"
DIGITS_THEN_OPTIONAL_LETTER = r"\A[0-9]+[A-Za-z]?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else; never null."""
    return F.coalesce(_col(c).rlike(DIGITS_ONLY), F.lit(False))


def department_number(c: str | Column) -> Column:
    """The code read as a DOUBLE when it is all ASCII digits, else null.

    The cast only runs on digit strings, so it cannot fail under ANSI mode.
    """
    col = _col(c)
    return F.when(is_digits(col), col.cast("double")).cast("double")


def is_department_code(c: str | Column) -> Column:
    """Well-formed department code: digits, optionally followed by one letter."""
    return F.coalesce(_col(c).rlike(DIGITS_THEN_OPTIONAL_LETTER), F.lit(False))


# Full-width digits U+FF10 to U+FF19 and the ASCII digits they stand for.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def normalised_department_code(c: str | Column) -> Column:
    """The code with full-width digits made ASCII and surrounding spaces
    removed: `` 12`` and ``１２`` both become ``12``."""
    return F.trim(F.translate(_col(c), FULL_WIDTH_DIGITS, ASCII_DIGITS))


def normalised_region_code(c: str | Column) -> Column:
    """The region code trimmed, and zero-padded to two places when it is a
    single digit: ``7`` becomes ``07``."""
    trimmed = F.trim(_col(c))
    return F.when(is_digits(trimmed) & (F.length(trimmed) < 2), F.lpad(trimmed, 2, "0")).otherwise(
        trimmed
    )


def normalised_name(c: str | Column) -> Column:
    """The name trimmed, with runs of spaces inside it made single."""
    return F.regexp_replace(F.trim(_col(c)), " +", " ")


def repaired_text(c: str | Column) -> Column:
    """The text with full-width digits made ASCII and ASCII white space trimmed,
    runs of it inside made one space; null if nothing is left."""
    text = F.regexp_replace(F.translate(_col(c), FULL_WIDTH_DIGITS, ASCII_DIGITS), WHITESPACE_RUN, " ")
    return F.nullif(F.trim(text), F.lit(""))


def repaired_code(c: str | Column) -> Column:
    """The repaired text, with a leading zero if it is a single digit."""
    return F.regexp_replace(repaired_text(c), r"\A([0-9])\z", "0$1")


def bare_code(c: str | Column) -> Column:
    """The code without leading zeros, so that ``7`` and ``07`` are equal; null
    for an empty code, which equals nothing."""
    return F.ltrim(F.nullif(_col(c), F.lit("")), F.lit("0"))
