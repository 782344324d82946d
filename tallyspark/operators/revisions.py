"""What changed between two versions of text files, line by line.

The largest common subsequence of lines is found exactly, but only within
segments of a few thousand lines, so that a file with most of the lines is shared
out like many small ones. Segments are cut at anchors: lines that occur once in
each version of a file. One anchor is taken from each block of lines, from those
that moved by the block's most common distance, and anchors that don't come in the
same order in both versions are dropped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ordering import with_positions
from tallyspark.session import scratch_path

_TABLE_BYTES = 1 << 26
_MERGED = pa.schema([("a_file", pa.string()), ("segment", pa.int64()), ("line", pa.int64()), ("change", pa.string()), ("text", pa.string())])


def _common_rows(old: list, new: list):
    """For each line of ``new`` a number whose unset bits, up to bit ``i``, count the
    common lines of ``old[:i]`` and of ``new`` so far."""
    places = defaultdict(list)
    for i, line in enumerate(old):
        places[line].append(i)
    masks, every = {}, (1 << len(old)) - 1
    row = every
    for line in new:
        if line in places:
            mask = masks.get(line) or sum(1 << i for i in places[line])
            if len(places[line]) > 1:
                masks[line] = mask
            met = row & mask
            row = (row + met | row - met) & every
        yield row


def _counts(old: list, new: list) -> np.ndarray:
    """How many lines each beginning of ``old`` has in common with ``new``."""
    row = (1 << len(old)) - 1
    for row in _common_rows(old, new):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(old) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.append(0, np.cumsum(bits[: len(old)] == 0))


def common_lines(old: list, new: list) -> list[tuple[int, int]]:
    """Places of a largest common subsequence, as ``(place in old, place in new)``."""
    if not old or not new:
        return []
    if len(new) > 1 and len(old) * len(new) > 8 * _TABLE_BYTES:
        half = len(new) // 2
        cut = int(np.argmax(_counts(old, new[:half]) + _counts(old[::-1], new[half:][::-1])[::-1]))
        rest = common_lines(old[cut:], new[half:])
        return common_lines(old[:cut], new[:half]) + [(i + cut, j + half) for i, j in rest]
    rows, pairs = list(_common_rows(old, new)), []
    i, j = len(old) - 1, len(new) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            pairs.append((i, j))
            i, j = i - 1, j - 1
    return pairs[::-1]


def _merge(key: tuple, old: pa.Table, new: pa.Table) -> pa.Table:
    """The merged text of one segment, removed lines before added ones."""
    old, new = (t.sort_by("position")["text"].to_pylist() for t in (old, new))
    merged, i, j = [], 0, 0
    for a, b in [*common_lines(old, new), (len(old), len(new))]:
        merged += [("removed", line) for line in old[i:a]] + [("added", line) for line in new[j:b]]
        merged += [("kept", line) for line in old[a : a + 1]]
        i, j = a + 1, b + 1
    changes, texts = zip(*merged)
    n = len(merged)
    columns = [[key[0].as_py()] * n, [key[1].as_py()] * n, range(n), changes, texts]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _MERGED)], schema=_MERGED)


def _in_order(anchors: pd.DataFrame) -> pd.DataFrame:
    """The longest series of anchors that come in the same order in both versions."""
    anchors = anchors.sort_values("old")
    ends, tails, before = [], [], []
    for i, place in enumerate(anchors["new"].tolist()):
        at = bisect_left(ends, place)
        ends[at : at + 1], tails[at : at + 1] = [place], [i]
        before.append(tails[at - 1] if at else None)
    series, i = [], tails[-1]
    while i is not None:
        series.append(i)
        i = before[i]
    return anchors.iloc[series[::-1]]


def _segmented(lines: DataFrame, anchors: DataFrame, version: str, block: int) -> DataFrame:
    """Lines with the number of the last anchor before them; 0 before the first."""
    ends = lines.groupBy(F.col("a_file").alias("file")).agg(F.max("position").alias("end"))
    after = F.lead(version).over(Window.partitionBy("file").orderBy(version)) - 1
    spans = anchors.select("file", F.col(version).alias("from"), after.alias("to"), F.col("old").alias("segment"))
    spans = spans.join(ends, spans["file"].eqNullSafe(ends["file"])).select("from", F.coalesce("to", "end").alias("to"), "segment")
    number = lambda place: F.floor(F.col(place) / block)
    spans = spans.select("*", F.explode(F.sequence(number("from"), number("to"))).alias("block"))
    inside = (number("position") == F.col("block")) & F.col("position").between(F.col("from"), F.col("to"))
    return lines.join(spans, inside, "left").select("a_file", "position", "text", F.coalesce("segment", F.lit(0)).alias("segment"))


def text_revisions(
    old: DataFrame, new: DataFrame, order: list[str], file_col: str = "path", text_col: str = "value", block: int = 4096
) -> DataFrame:
    """``<file_col>, position, change, <text_col>``: the merged lines of both versions of each file.

    A version is a table of lines, in the order of its columns ``order``. Only
    texts and their order are compared, and a null text equals a null. A file's
    ``kept`` and ``removed`` lines are its old version, and its ``kept`` and
    ``added`` lines its new one. ``position`` counts from 1 in each file.

    A file of up to ``block`` lines keeps as many lines as possible. A longer one
    may keep slightly fewer, where an anchor itself is a line that was moved.
    """
    spark = old.sparkSession

    def numbered(lines: DataFrame) -> DataFrame:
        keys = (F.col(c).alias(f"b{i:03}") for i, c in enumerate(order))
        return with_positions(lines.select(F.col(file_col).alias("a_file"), *keys, F.col(text_col).alias("text"))).select("a_file", "position", "text")

    versions = {"old": numbered(old), "new": numbered(new)}
    sides = [lines.select("a_file", "text", F.lit(name == "old").alias("is_old"), "position") for name, lines in versions.items()]
    place = {name: F.when(F.col("is_old") == (name == "old"), F.col("position")) for name in versions}
    once = (
        sides[0].union(sides[1]).groupBy("a_file", F.xxhash64("text").alias("hash"), F.col("text").isNull().alias("none"))
        .agg(*(F.count(p).alias(f"n_{name}") for name, p in place.items()), *(F.max(p).alias(name) for name, p in place.items()))
        .where("n_old = 1 and n_new = 1")
    )
    # Files start at any position, so their lines are numbered from their own first ones.
    starts = sides[0].union(sides[1]).groupBy(F.col("a_file").alias("file")).agg(*(F.min(p).alias(f"first_{name}") for name, p in place.items()))
    moved = (F.col("new") - F.col("first_new") - F.col("old") + F.col("first_old")).alias("moved")
    number = F.floor((F.col("old") - F.col("first_old")) / block).alias("number")
    found = once.join(starts, F.col("a_file").eqNullSafe(F.col("file"))).select("file", number, moved, "old", "new")
    by_move = found.groupBy("file", "number", "moved").agg(F.count("*").alias("n"), F.min(F.struct("old", "new")).alias("anchor"))
    anchors = by_move.groupBy("file", "number").agg(F.max(F.struct("n", -F.abs("moved"), "anchor"))["anchor"].alias("anchor"))
    anchors = anchors.where("number > 0").select("file", "anchor.*")
    path = scratch_path(spark, "anchors")
    anchors.groupBy("file").applyInPandas(_in_order, anchors.schema).write.parquet(path)
    anchors = spark.read.parquet(path)

    groups = [_segmented(lines, anchors, name, block).groupBy("a_file", "segment") for name, lines in versions.items()]
    path = scratch_path(spark, "merged-lines")
    merged = groups[0].cogroup(groups[1]).applyInArrow(
        lambda key, old, new: _merge(key, old, new), "a_file string, segment long, line long, change string, text string"
    )
    merged.write.parquet(path)
    merged = spark.read.parquet(path)
    sizes = merged.groupBy(F.col("a_file").alias("file"), F.col("segment").alias("of_segment")).count()
    earlier = Window.partitionBy("file").orderBy("of_segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", "of_segment", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    here = F.col("a_file").eqNullSafe(F.col("file")) & (F.col("segment") == F.col("of_segment"))
    return merged.join(offsets, here).select(
        F.col("a_file").alias(file_col), (F.col("offset") + F.col("line") + 1).alias("position"), "change", F.col("text").alias(text_col)
    )
