"""Bounded samples of labelled documents, to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_PIECES = 20


def spread_sample(text: Column, chars: int) -> Column:
    """The whole text, or pieces from all over a text longer than ``chars``.

    The pieces are equally long and equally far apart, from the beginning to the
    end, and hold about ``chars`` characters together.
    """
    size, space = max(1, chars // _PIECES), F.length(text) - max(1, chars // _PIECES)
    starts = F.transform(F.sequence(F.lit(0), F.lit(_PIECES - 1)), lambda i: F.floor(i * space / (_PIECES - 1)) + 1)
    pieces = F.transform(starts, lambda at: F.substring(text, at.cast("int"), F.lit(size)))
    return F.when(F.length(text) > chars, F.array_join(pieces, "\n")).otherwise(text)


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    texts_per_class: int,
    chars_per_text: int,
) -> tuple[tuple[list[str], list[str]], float]:
    """Texts labelled 1, texts labelled 0, and the share of 1 among all labels.

    At most ``texts_per_class`` documents of each label are taken, chosen by a
    hash of the id. Of a text longer than ``chars_per_text`` so many characters are
    taken, from all over it. Null labels and labels without a document are ignored. Of contradicting labels 1 holds.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("label"))
    known = known.join(docs.select(id_col).distinct(), id_col)
    share = known.agg(F.avg(F.col("label").cast("double"))).first()[0]
    sides = []
    for label in (1, 0):
        chosen = known.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(texts_per_class)
        texts = (
            docs.select(id_col, spread_sample(F.col(text_col), chars_per_text).alias("text"))
            .join(F.broadcast(chosen), id_col)
            .dropDuplicates([id_col])
        )
        sides.append([row.text or "" for row in texts.select("text").collect()])
    return tuple(sides), share or 0.0
