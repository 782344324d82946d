"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A document's 64-bit fingerprint is the majority vote over the hashes of its
word shingles. Documents whose fingerprints differ in at most ``max_bits``
bits are linked, and every linked set is a group.

Candidates come from a ring of segments. The fingerprint is cut into ``m >=
4 * max_bits`` segments, laid in a ring. If two fingerprints are within the
allowed distance, then from some segment on every chain of ``k`` consecutive
segments differs in at most ``k * max_bits / m`` bits (otherwise the chains
would add up to more than the distance). So the first three segments of the
chain are equal, and the next four differ in one bit at most, which leaves
their first or second half equal. Those five equal segments are the key under
which candidates meet. The remaining budget of the chain is checked next, and
the full distance last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.session import checkpoint_root, scratch_path

_BITS = 64
_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_PAIRWISE_MEMBERS = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of ``text`` as a signed 64-bit number.

    ASCII letters are lower-cased. A bit is set when more than half of the
    shingle hashes (XXH64, repeats included) have it set. A text shorter than
    one shingle is hashed whole, and one without words gives zero.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(_BITS, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        part = words[at : min(at + _SHINGLES_AT_ONCE, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(min(shingle_words, len(words)))))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), _SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``(<id_col>, fingerprint)`` for every row of ``docs``."""
    return docs.select(id_col, _fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"))


def _fingerprint_column(text: Column, shingle_words: int) -> Column:
    def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint(t.as_py(), shingle_words) for t in batch], pa.int64())

    return F.arrow_udf(of_texts, "long")(text)


def _ring(max_bits: int) -> list[np.uint64]:
    """The bits of each segment, in ring order."""
    m = max(8, 4 * max_bits)
    if m > _BITS:
        raise ValueError(f"max_bits must lie between 0 and {_BITS // 4}, not {max_bits}")
    cuts = [_BITS * i // m for i in range(m + 1)]
    return [np.uint64((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:])]


def _chains(max_bits: int) -> list[tuple[int, int]]:
    """For each way in which a pair can meet: the bits that must be equal, and
    the bits of the chain so far, which may differ in one place."""
    ring = _ring(max_bits)
    chains = []
    for start in range(len(ring)):
        seg = [ring[(start + i) % len(ring)] for i in range(7)]
        for half in (seg[3:5], seg[5:7]):
            equal = reduce(np.bitwise_or, seg[:3] + half)
            chains.append((int(equal), int(reduce(np.bitwise_or, seg))))
    return chains


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _close_pairs(fps: np.ndarray, equal: int, chain: int, max_bits: int):
    """Index pairs of the sorted ``fps`` within ``max_bits`` bits, in parts.

    All members agree in ``equal``. Few members are compared with each other;
    for many, each looks up its possible neighbours among the free bits, so
    that the work follows the number of members and not its square.
    """
    chain = np.uint64(chain)
    if len(fps) <= _PAIRWISE_MEMBERS:
        diff = fps[:, None] ^ fps[None, :]
        near = np.triu(np.bitwise_count(diff & chain) <= 1, 1)
        i, j = np.nonzero(near)
        full = np.bitwise_count(fps[i] ^ fps[j]) <= max_bits
        yield i[full], j[full]
        return
    free = [1 << b for b in range(_BITS) if not equal >> b & 1]
    for k in range(1, max_bits + 1):
        for flips in combinations(free, k):
            flip = np.uint64(sum(flips))
            if np.bitwise_count(flip & chain) > 1:
                continue
            other = fps ^ flip
            at = np.minimum(np.searchsorted(fps, other), len(fps) - 1)
            i = np.nonzero((fps[at] == other) & (other > fps))[0]
            if len(i):
                yield i, at[i]


def _links(fps: np.ndarray, equal: int, chain: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join each member to the smallest one it reaches inside its bucket."""
    fps = np.sort(fps)
    root = np.arange(len(fps))
    pairs = list(_close_pairs(fps, equal, chain, max_bits))
    while True:
        before = root.copy()
        for i, j in pairs:
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    moved = np.nonzero(root != np.arange(len(fps)))[0]
    return fps[moved], fps[root[moved]]


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits.

    ``distinct`` has one row per fingerprint. Not every close pair is listed:
    a bucket yields at most one link per member, and its close members are
    connected through them. A bucket's members share more than half of their
    bits, so their number is bounded however many documents are alike.
    """
    chains = _chains(max_bits)
    keys = F.array(
        *(
            F.struct(F.lit(i).alias("way"), F.col("fingerprint").bitwiseAND(F.lit(_signed(equal))).alias("key"))
            for i, (equal, _) in enumerate(chains)
        )
    )
    buckets = (
        distinct.select("fingerprint", F.explode(keys).alias("at"))
        .groupBy("at.way", "at.key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("way", "members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _links(members.values.to_numpy().view(np.uint64), *chains[way.as_py()], max_bits)
                for way, members in zip(*batch.columns)
            ]
            if found:
                yield pa.record_batch(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"]
                )

    return buckets.mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included. Rows without an id are grouped like any other but
    never name a group; a group of such rows alone has a null. Repeated rows
    are returned as often as they come. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words)
    prints = prints.select(F.col(id_col).alias("id"), "fingerprint").checkpoint()
    groups = _grouped(prints, max_bits).select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, root, component_id)`` for every fingerprint in ``prints``.

    ``root`` is a fingerprint that names the group, and ``component_id`` the
    smallest id in it, or null if no row of the group has one.
    """
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = fingerprint_links(smallest.select("fingerprint"), max_bits)
    stars = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    rooted = smallest.join(stars, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(named, "root").select("fingerprint", "root", "component_id")


def keep_one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns.

    The row with the smallest id stays; rows without an id come last. Of several
    rows with that id in the group, the one with the smallest text stays. Rows of
    other groups are not affected, also if they have the same id. The documents
    are written to the shared scratch folder with their fingerprints, so that
    these are computed once.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprinted")
    of_text = _fingerprint_column(F.col(text_col), shingle_words)
    docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), of_text.alias("fingerprint")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = _grouped(rows.select("id", "fingerprint"), max_bits)
    text = F.col("doc")[text_col]
    first = F.min_by("doc", F.struct(text.isNull(), text)).alias("doc")
    named = rows.join(groups, "fingerprint").where(F.col("id").eqNullSafe(F.col("component_id")))
    return named.groupBy("root").agg(first).select("doc.*")
