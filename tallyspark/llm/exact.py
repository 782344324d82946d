"""Exact duplicates, found by exchanging compressed fingerprints.

Documents count as equal when their texts are, white space aside. Every part of
the table reduces its texts to short fingerprints and sends them, sorted and
Golomb-coded, to their owners: each owner has one range of fingerprints. It
answers with a bitmap that says which of them another part sent too. That costs
some 20 bits a document, whatever the length of the texts.

Only suspects, whose fingerprint occurs more than once, are then looked at
byte by byte. Fingerprints have eight bits more than it takes to number the
documents, so few suspects are false, and those few are cleared again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root, scratch_path

_SPARE_BITS = 8
_FINGERPRINTS_PER_OWNER = 1 << 23
_SENT = pa.schema([("part", pa.int32()), ("owner", pa.int32()), ("n", pa.int32()), ("code", pa.binary())])
_REPLY = pa.schema([("part", pa.int32()), ("owner", pa.int32()), ("again", pa.binary())])


def golomb_encode(values: np.ndarray, span: int) -> bytes:
    """Ascending ``values`` below ``span``, in about ``log2(span / len(values)) + 2`` bits each.

    A gap's low bits are stored as they are, and the rest as a row of zeros that
    ends in a one.
    """
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=0)
    low = _low_bits(len(values), span)
    ends = np.cumsum((gaps >> low) + 1) - 1
    rows = np.zeros(ends[-1] + 1, np.uint8)
    rows[ends] = 1
    return np.packbits(np.concatenate([(gaps[:, None] >> np.arange(low) & 1).astype(np.uint8).ravel(), rows])).tobytes()


def golomb_decode(code: bytes, n: int, span: int) -> np.ndarray:
    """The ``n`` values in ``code``."""
    low = _low_bits(n, span)
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    high = np.diff(np.nonzero(bits[n * low :])[0][:n], prepend=-1) - 1
    return np.cumsum((high << low) + bits[: n * low].reshape(n, low) @ (1 << np.arange(low)))


def _low_bits(n: int, span: int) -> int:
    return max(0, int(math.log2(max(1, span // max(1, n)))))


class _Owners:
    """Fingerprints of ``bits`` bits, cut into one range for each owner."""

    def __init__(self, bits: int, count: int):
        self.bits, self.count, self.span = bits, count, -(-(1 << bits) // count)

    def kinds(self, fingerprints: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """The distinct fingerprints of a part, which of them each row has, how
        many rows each has, and the slice of them that each owner gets."""
        short = fingerprints.to_numpy().view(np.uint64) >> np.uint64(64 - self.bits)
        kinds, of_row, times = np.unique(short.astype(np.int64), return_inverse=True, return_counts=True)
        cuts = np.searchsorted(kinds, np.arange(self.count + 1) * self.span).tolist()
        return kinds, of_row, times, [(i, slice(*ends)) for i, ends in enumerate(zip(cuts, cuts[1:])) if ends[0] < ends[1]]

    def send(self, key: tuple, rows: pa.Table) -> pa.Table:
        kinds, _, _, slices = self.kinds(rows["fingerprint"])
        sent = [(key[0].as_py(), i, own.stop - own.start, golomb_encode(kinds[own] - i * self.span, self.span)) for i, own in slices]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*sent), _SENT)], schema=_SENT)

    def answer(self, sent: pa.Table) -> pa.Table:
        sizes = sent["n"].to_pylist()
        values = np.concatenate([golomb_decode(code.as_py(), n, self.span) for code, n in zip(sent["code"], sizes)])
        _, of_value, times = np.unique(values, return_inverse=True, return_counts=True)
        again = np.split(times[of_value] > 1, np.cumsum(sizes)[:-1])
        return pa.table([sent["part"], sent["owner"], pa.array([np.packbits(a).tobytes() for a in again], pa.binary())], schema=_REPLY)

    def mark(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        """The part's rows, told apart into suspects and others."""
        if not len(rows):
            return rows.append_column("suspect", pa.array([], pa.bool_()))
        _, of_row, times, slices = self.kinds(rows["fingerprint"])
        suspect, slices = times > 1, dict(slices)
        for owner, again in zip(replies["owner"].to_pylist(), replies["again"]):
            own = suspect[slices[owner]]
            own |= np.unpackbits(np.frombuffer(again.as_py(), np.uint8), count=len(own)).astype(bool)
        return rows.append_column("suspect", pa.array(suspect[of_row]))


def _bare(text: Column) -> Column:
    """The text without ASCII white space; empty for a null."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, keep_id, group_size, kept, digest)`` for every row of ``docs``.

    Texts are equal when they are the same without ASCII white space; a null text
    is an empty one. Of equal texts the longest as written stays, then the one
    with the smallest id; rows without an id come last, and of rows that have the
    same id too, one stays. ``keep_id`` is the id of the row that stays, ``kept``
    says whether it is this one, and ``digest`` is the SHA-256 of the text
    without white space. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.length(F.coalesce(text_col, F.lit(""))).alias("n_chars"), _bare(F.col(text_col)).alias("bare"))
    texts = texts.withColumn("fingerprint", F.xxhash64("bare"))
    prints = texts.select(
        F.spark_partition_id().alias("part"), "id", "n_chars", F.sha2("bare", 256).alias("digest"), "fingerprint"
    ).checkpoint()

    n = prints.count()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = _Owners(min(62, n.bit_length() + _SPARE_BITS), max(partitions, n // _FINGERPRINTS_PER_OWNER))
    sent = prints.select("part", "fingerprint").groupBy("part").applyInArrow(lambda key, rows: owners.send(key, rows), "part int, owner int, n int, code binary")
    replies = sent.groupBy("owner").applyInArrow(lambda sent: owners.answer(sent), "part int, owner int, again binary")
    kinds = ", ".join(f"{name} {kind}" for name, kind in prints.dtypes)
    marked = (
        prints.groupBy("part")
        .cogroup(replies.groupBy("part"))
        .applyInArrow(lambda rows, replies: owners.mark(rows, replies), f"{kinds}, suspect boolean")
        .checkpoint()
    )
    alone = marked.where(~F.col("suspect")).select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )

    # Written down, so that Spark knows its size and doesn't move all texts to look up a few.
    wanted, suspects = scratch_path(spark, "suspect-fingerprints"), scratch_path(spark, "suspect-texts")
    marked.where("suspect").select("fingerprint").distinct().write.parquet(wanted)
    found = texts.join(spark.read.parquet(wanted), "fingerprint", "left_semi")
    found.select(F.monotonically_increasing_id().alias("row"), "id", "n_chars", "bare", F.sha2("bare", 256).alias("digest")).write.parquet(suspects)
    rows = spark.read.parquet(suspects)
    best = F.max(F.struct("n_chars", F.bitwise_not("id").alias("last_id"), "row", "id")).alias("best")
    groups = rows.groupBy("bare", "digest").agg(F.count("*").alias("group_size"), best)
    groups = groups.select("digest", "group_size", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    judged = rows.select("row", "id", "digest").join(groups, "digest")
    return alone.unionByName(
        judged.select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
    )
