"""Removal of passages that occur earlier in the corpus.

A window is ``window`` consecutive words of one document. Every word that lies
in a window whose words also start earlier (in a document with a smaller id,
or further up in the same one) is removed. Overlapping windows join up, so a
repeated passage goes as one maximal stretch.

Comparing all windows in full would move several times the corpus. Anchors
come first: each document is cut into reference blocks of ``window // 2``
words, end to end, and every rolling window of that length is looked up among
them. A repeated passage of ``window`` words contains a whole block of its
first occurrence, so it is always hit, as is the first occurrence itself. Only
around hits are full windows compared, which extends each hit to the whole
repeat.

Documents are dealt into groups by id, and a group's rows are put in order
where they are read. A word's place in its group is therefore the same in each
of the three passes, and also when a lost task is run again. What passes
between groups are packed hashes: 4 bytes for a rolling window, and one bit for
the answer. A group sends each kind of window once, so a passage that a third of
all documents share costs one entry for each group and not for each document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.text import covered, split_words, window_hashes, word_hashes

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LAST_ID = np.iinfo(np.int64).max
_CHECK = np.uint64(0xC2B2AE3D27D4EB4F)
#: Text in one group. A task holds one group at a time, a few times over.
_GROUP_BYTES = 1 << 23


class _Group:
    """The words of one group of documents, in a fixed order."""

    def __init__(self, table: pa.Table):
        by_id = [("id", "ascending"), ("text", "ascending")]
        self.table = table.take(pc.sort_indices(table, sort_keys=by_id))
        hashes = [word_hashes(split_words(text.as_py())) for text in self.table["text"]]
        self.lengths = np.array([len(h) for h in hashes], np.int64)
        self.hashes = np.concatenate([*hashes, np.empty(0, np.uint64)])
        #: Words from each place to the end of its document, and since its start.
        self.left = np.repeat(np.cumsum(self.lengths), self.lengths) - np.arange(len(self.hashes))
        self.gone = np.repeat(self.lengths, self.lengths) - self.left

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a window of one document starts, and the window's hash."""
        at = np.nonzero(self.left >= width)[0]
        return at, window_hashes(self.hashes, width)[at]

    def checks(self, width: int) -> np.ndarray:
        """A second, independent hash of the windows that start at each place."""
        return window_hashes((self.hashes ^ self.hashes >> np.uint64(31)) * _CHECK, width)

    def ids(self) -> np.ndarray:
        ids = self.table["id"].fill_null(_LAST_ID).to_numpy()
        return np.repeat(ids, self.lengths)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it, the first place included."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


class _Kinds:
    """The distinct hashes among some windows, in ascending order.

    Buckets are ranges of hashes, so each holds one slice of them. With ``checks``,
    a second hash of each window, windows are alike only if both hashes are.
    """

    def __init__(self, hashes: np.ndarray, buckets: int, checks: np.ndarray | None = None):
        if checks is None:
            self.hashes, self.first, self.of_window, self.times = np.unique(
                hashes, return_index=True, return_inverse=True, return_counts=True
            )
        else:
            order = np.lexsort((checks, hashes))
            self.first = order[_changes(hashes[order]) | _changes(checks[order])]
            self.hashes, self.checks = hashes[self.first], checks[self.first]
        bucket = (self.hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64)).tolist()
        self.slices = [slice(*ends) for ends in zip(cuts, cuts[1:])]

    def by_bucket(self) -> list[tuple[int, slice]]:
        """The buckets that hold any, with their slices."""
        return [(bucket, own) for bucket, own in enumerate(self.slices) if own.start < own.stop]


def _blocks(group: _Group, block: int, buckets: int) -> tuple[np.ndarray, _Kinds, np.ndarray]:
    """Where rolling windows start, their kinds, and which kinds are reference blocks."""
    at, hashes = group.windows(block)
    kinds = _Kinds(hashes, buckets)
    reference = np.zeros(len(kinds.hashes), bool)
    reference[kinds.of_window[group.gone[at] % block == 0]] = True
    return at, kinds, reference


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_KEYS = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary())])
_HITS = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("hits", pa.binary())])
_FULL = pa.schema(
    [("part", pa.int32()), ("bucket", pa.int32())]
    + [(name, pa.binary()) for name in ("hashes", "checks", "ids", "places", "again")]
)
_LATER = pa.schema([("part", pa.int32()), ("places", pa.binary())])


def _probe(part: int, table: pa.Table, block: int, buckets: int) -> pa.Table:
    """Every kind of rolling window of ``block`` words; the lowest bit marks a reference block."""
    _, kinds, reference = _blocks(_Group(table), block, buckets)
    keys = kinds.hashes.astype(np.uint32) & np.uint32(0xFFFFFFFE) | reference
    return _rows([(part, b, keys[own].astype(np.uint32).tobytes()) for b, own in kinds.by_bucket()], _KEYS)


def _match(table: pa.Table) -> pa.Table:
    """Say of each group's windows whether they meet another group's, one of them a reference block."""
    pieces = [np.frombuffer(keys.as_py(), np.uint32) for keys in table["keys"]]
    keys = np.concatenate(pieces)
    order = np.argsort(keys >> np.uint32(1), kind="stable")
    ranked = keys[order]
    first = np.nonzero(np.diff(ranked >> np.uint32(1), prepend=ranked[0] >> np.uint32(1) ^ np.uint32(1)))[0]
    size = np.diff(first, append=len(keys))
    hit = np.empty(len(keys), bool)
    hit[order] = np.repeat((size > 1) & (np.add.reduceat(ranked & np.uint32(1), first) > 0), size)
    answers = np.split(hit, np.cumsum([len(p) for p in pieces])[:-1])
    packed = pa.array([np.packbits(a).tobytes() for a in answers], pa.binary())
    return pa.table([table["part"], table["bucket"], packed], schema=_HITS)


def _extend(part: int, table: pa.Table, answers: pa.Table, window: int, buckets: int) -> pa.Table:
    """The group's first window of each kind that holds a hit, with what orders it in the corpus.

    One more row lists the places of all its later ones (``again``).
    """
    if not table.num_rows:
        return _rows([], _FULL)
    group, block = _Group(table), window // 2
    at, kinds, reference = _blocks(group, block, buckets)
    hit = reference & (kinds.times > 1)
    for bucket, bits in zip(answers["bucket"].to_pylist(), answers["hits"].to_pylist()):
        own = hit[kinds.slices[bucket]]
        own |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
    hits = np.zeros(len(group.hashes) + 1, np.int64)
    hits[at + 1] = hit[kinds.of_window]
    hits = np.cumsum(hits)
    at, hashes = group.windows(window)
    near = hits[at + window - block + 1] > hits[at]
    kinds = _Kinds(hashes[near], buckets, group.checks(window)[at[near]])
    at = at[near].astype(np.uint32)
    columns = kinds.hashes, kinds.checks, group.ids()[at[kinds.first]], at[kinds.first]
    rows = [(part, b, *(c[own].tobytes() for c in columns), b"") for b, own in kinds.by_bucket()]
    return _rows([*rows, (part, part, b"", b"", b"", b"", np.delete(at, kinds.first).tobytes())], _FULL)


def _later(table: pa.Table) -> pa.Table:
    """The places of all windows but the first of each kind in the corpus."""
    whole = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
    hashes, checks = whole("hashes", np.uint64), whole("checks", np.uint64)
    ids, places = whole("ids", np.int64), whole("places", np.uint32)
    sizes = [len(x.as_py()) // 4 for x in table["places"]]
    parts = np.repeat(table["part"].to_numpy(), sizes)
    order = np.lexsort((places, parts, ids, checks, hashes))
    again = np.zeros(len(order), bool)
    again[order] = ~(_changes(hashes[order]) | _changes(checks[order]))
    cuts = np.cumsum(sizes)[:-1]
    found = zip(table["part"].to_pylist(), np.split(places, cuts), np.split(again, cuts), table["again"].to_pylist())
    return _rows([(part, p[a].tobytes() + known) for part, p, a, known in found], _LATER)


def _without(text: str, removed: np.ndarray) -> str:
    """``text`` without the marked words and the white space after them."""
    data = text.encode("utf-8")
    starts = [m.start() for m in _WORD.finditer(data)] + [len(data)]
    edges = np.nonzero(np.diff(removed, prepend=False, append=False))[0].tolist()
    kept, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(data[at : starts[first]])
        at = starts[after]
    return b"".join([*kept, data[at:]]).decode("utf-8")


def _cut(table: pa.Table, later: pa.Table, window: int) -> pa.Table:
    """The group's documents without the words of later windows."""
    by_id = [("id", "ascending"), ("text", "ascending")]
    table = table.take(pc.sort_indices(table, sort_keys=by_id))
    places = np.concatenate([np.frombuffer(p.as_py(), np.uint32) for p in later["places"]] or [np.empty(0, np.uint32)])
    places = np.sort(places).astype(np.int64)
    texts, sizes, cuts, at = [], [], [], 0
    for text in table["text"].to_pylist():
        n = len(split_words(text))
        own = places[slice(*np.searchsorted(places, [at, at + n]))] - at
        at += n
        removed = covered(own, window, n) if len(own) else np.zeros(0, bool)
        texts.append(_without(text, removed) if len(own) else text)
        sizes.append(n)
        cuts.append(int(removed.sum()))
    table = table.set_column(table.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
    table = table.append_column("n_words", pa.array(sizes, pa.int64()))
    return table.append_column("n_removed", pa.array(cuts, pa.int64()))


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    counts_col: str | None = None,
    groups: int | None = None,
) -> DataFrame:
    """``docs`` with the words of repeated passages taken out of the text.

    All other columns and all rows stay, also rows left without a word; texts
    without a repeat are unchanged. ``counts_col`` names an added column
    ``struct<n_words, n_removed>``; an input column of that name is replaced.

    A null text stays null and has no words. Documents without an id count as
    later than all others. Rows with equal ids are ordered by text, so that of
    repeated rows the first keeps its words.

    ``groups`` is how many groups the documents are dealt into. It has no part in
    the result. By default a group holds about 8 MB of text, and there are at least
    as many groups as shuffle partitions.
    """
    if window < 2:
        raise ValueError(f"window must be at least 2 words, not {window}")
    if groups is None:
        text_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
        groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), text_bytes // _GROUP_BYTES)
    key, text = F.col(id_col).cast("long"), F.col(text_col)
    others = [c for c in docs.columns if c not in (text_col, counts_col)]
    dealt = docs.select(
        F.pmod(F.xxhash64(key, F.when(key.isNull(), text)), F.lit(groups)).cast("int").alias("part"),
        key.alias("id"),
        text.alias("text"),
        F.struct(*others).alias("others"),
    )
    block = window // 2
    keys = dealt.groupBy("part").applyInArrow(
        lambda key, table: _probe(key[0].as_py(), table, block, groups), "part int, bucket int, keys binary"
    )
    hits = keys.groupBy("bucket").applyInArrow(_match, "part int, bucket int, hits binary")
    full = (
        dealt.groupBy("part")
        .cogroup(hits.groupBy("part"))
        .applyInArrow(
            lambda key, table, answers: _extend(key[0].as_py(), table, answers, window, groups),
            "part int, bucket int, hashes binary, checks binary, ids binary, places binary, again binary",
        )
    )
    later = full.groupBy("bucket").applyInArrow(_later, "part int, places binary")
    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    cut = (
        dealt.groupBy("part")
        .cogroup(later.groupBy("part"))
        .applyInArrow(lambda table, places: _cut(table, places, window), T.StructType([*dealt.schema, *counts]))
    )
    columns = [F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns if c != counts_col]
    if counts_col:
        columns.append(F.struct("n_words", "n_removed").alias(counts_col))
    return cut.select(*columns)
