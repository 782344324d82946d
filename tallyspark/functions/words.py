"""Column expressions that split text into words.

A word is a maximal run of characters that are not one of the six ASCII
whitespace characters: space, tab, line feed, vertical tab, form feed and
carriage return. Every other character, including the no-break space (U+00A0)
and the ideographic space (U+3000), belongs to words. Case, accents and
punctuation are kept and nothing is normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters, as a Java regular-expression class.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"
WHITESPACE_RUN = ASCII_WHITESPACE + "+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_on_whitespace(c: str | Column) -> Column:
    """Split on whitespace runs, keeping Spark's empty first/last pieces.

    Runs collapse, so only the first piece (leading whitespace) and the last
    piece (trailing whitespace) can be empty; an empty or all-whitespace line
    gives only empty pieces. Callers drop the empty pieces.
    """
    return F.split(_col(c), WHITESPACE_RUN)


def words(c: str | Column) -> Column:
    """The array of words of a line, in order, without empty pieces."""
    return F.filter(split_on_whitespace(c), lambda w: w != "")


def words_in_pieces(pieces: str | Column) -> Column:
    """Number of words in the result of ``split_on_whitespace``.

    Only the first and the last piece can be empty, so the count is simple
    arithmetic that stays inside generated code; a null split counts 0.
    """
    p = _col(pieces)
    n = F.size(p)
    leading = F.when(F.element_at(p, 1) == "", 1).otherwise(0)
    trailing = F.when((n > 1) & (F.element_at(p, -1) == ""), 1).otherwise(0)
    return F.when(p.isNull(), F.lit(0)).otherwise(n - leading - trailing)


def word_count_of(c: str | Column) -> Column:
    """Number of words in a line (0 for empty, all-whitespace or null lines)."""
    return words_in_pieces(split_on_whitespace(c))
