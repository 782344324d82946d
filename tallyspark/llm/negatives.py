"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are exact integers, so that ties and limits mean the same everywhere.
They come from packed products: the components of several candidates, made
positive by adding a constant, are put side by side into separate fields of one
wide number. Multiplying that by an anchor's component multiplies them all, and
the sum over the components holds one score in each field. The fields are as wide
as the largest possible sum, and the constants' share is subtracted at the end.

Anchors and rows are dealt into blocks, and each pair of blocks is one group of
work. A group returns a few rows per anchor, and the best of all groups are kept.
Labels have no part in how rows are dealt, so a label with most rows is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root

#: Up to this many bits a double holds every whole number.
_EXACT_BITS = 53
_SCORES_AT_ONCE = 1 << 22
_NONE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row, for matrices of whole numbers.

    Numbers too large for a double's exact range are multiplied as Python integers.
    """
    (n, size), (low_a, high_a, low_r, high_r) = rows.shape, (
        int(limit(initial=0)) for limit in (anchors.min, anchors.max, rows.min, rows.max)
    )
    width = (size * (high_a - low_a) * (high_r - low_r)).bit_length()
    kind = np.float64 if width <= _EXACT_BITS else object
    if kind is object:
        anchors, rows = anchors.astype(object), rows.astype(object)
    fields = max(1, _EXACT_BITS // max(1, width))
    shifted = np.zeros((-(-n // fields) * fields, size), kind)
    shifted[:n] = rows - low_r
    packed = sum(shifted[i::fields] * (1 << width * i) for i in range(fields))
    sums = ((anchors - low_a).astype(kind) @ packed.T).astype(np.int64 if kind is np.float64 else object)
    scores = np.stack([sums >> width * i & (1 << width) - 1 for i in range(fields)], axis=2).reshape(len(anchors), fields * len(packed))[:, :n]
    shares = low_r * anchors.sum(axis=1)[:, None] + low_a * rows.sum(axis=1) - size * low_a * low_r
    return (scores + shares).astype(np.int64)


def _matrix(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one line per vector; short vectors are filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    out = np.floor(scale * out)
    return out.astype(np.int64) if np.abs(out).max(initial=0) < 1 << 31 else np.frompyfunc(int, 1, 1)(out)


def _scores(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For some anchors at a time: their scores with all rows, and which rows share their label and their id."""
    left, right = _matrix(anchors["vector"], scale), _matrix(rows["vector"], scale)
    size = min(left.shape[1], right.shape[1])
    step = max(1, _SCORES_AT_ONCE // max(1, len(rows)))
    for at in range(0, len(anchors), step):
        part = slice(at, at + step)
        alike, same = (anchors[c].to_numpy()[part, None] == rows[c].to_numpy() for c in ("label", "id"))
        yield part, packed_products(left[part, :size], right[:, :size]), alike, same


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``count`` best allowed columns of each line, one rank after the other; the first of equal ones leads."""
    scores, line = np.where(allowed, scores, _NONE), np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        at = scores.argmax(axis=1)
        best = scores[line, at]
        found = best > _NONE
        yield line[found], at[found], best[found]
        scores[line, at] = _NONE


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _positives(anchors: pa.Table, rows: pa.Table, scale: int, count: int) -> pa.Table:
    """The block's best rows of each anchor's own label."""
    rows, found, own = rows.sort_by("id"), [], anchors["id"].to_numpy()
    for part, scores, alike, same in _scores(anchors, rows, scale):
        for line, column, score in _best(scores, alike & ~same, count):
            found.append((own[part][line], rows["id"].to_numpy()[column], score))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pa.Table, rows: pa.Table, scale: int, count: int, percent: tuple[int, int]) -> pa.Table:
    """The block's best rows of other labels in the range that each positive sets."""
    rows, found, own = rows.sort_by("id"), [], anchors["id"].to_numpy()
    most = pc.max(pc.list_value_length(anchors["positives"])).as_py() or 0
    for part, scores, alike, _ in _scores(anchors, rows, scale):
        for i in range(most):
            positives = anchors["positives"][part]
            known = np.nonzero(pc.list_value_length(positives).to_numpy() > i)[0]
            positive = pc.list_element(positives.take(known), i).combine_chunks()
            ids, limits = (positive.field(name).to_numpy() for name in ("positive_id", "positive_score"))
            low, high = (p * limits[:, None] for p in percent)
            fits = ~alike[known] & (low <= 100 * scores[known]) & (100 * scores[known] <= high)
            for line, column, score in _best(scores[known], fits, count):
                found.append((own[part][known][line], ids[line], limits[line], rows["id"].to_numpy()[column], score))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    rows_per_block: int = 1 << 16,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A component ``x`` counts as the whole number ``floor(scale * x)``, and a
    score is an inner product, which must stay below 2**56. Higher scores come
    first, and of equal ones the smaller id. An anchor's positives are its best
    ``positives`` rows with its label. Each positive gets the best ``negatives``
    rows with another label whose score lies within ``percent`` of its own.

    Rows without an id, a label or a vector take no part, nor do vectors with a
    component that is null or not finite. A vector that is too short counts as
    filled up with zeros. Rows with an anchor's own id are never its positives.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    known = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_anchor.alias("anchor"),
    )
    anchors = known.where("anchor").drop("anchor")
    n_rows, n_anchors = known.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // rows_per_block))
    anchor_blocks = max(1, -(-n_anchors // rows_per_block))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block on the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own), every)

    def search(anchors: DataFrame, find, kinds: str) -> DataFrame:
        left = dealt(anchors, "a", anchor_blocks, "r", row_blocks).groupBy("a", "r")
        return left.cogroup(dealt(known, "r", row_blocks, "a", anchor_blocks).groupBy("a", "r")).applyInArrow(find, kinds)

    def first(found: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = search(
        anchors, lambda a, r: _positives(a, r, scale, positives), "anchor_id long, positive_id long, positive_score long"
    )
    near = first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ready = anchors.join(near.withColumnRenamed("anchor_id", "id"), "id").checkpoint()
    found = search(
        ready,
        lambda a, r: _negatives(a, r, scale, negatives, percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
