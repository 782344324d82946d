"""Benchmark items that leaked into the corpus, whole or slightly changed.

A window as long as an item, in words, slides over every document. Windows and
items have a 64-bit SimHash of their word shingles. The fingerprints are cut
into eight blocks: if two of them differ in at most ``max_bits`` bits, then
some block differs in an eighth of that at most. An index from block values to
items therefore finds every item within the radius. What it finds is compared
shingle by shingle, each weighted by how often it occurs.

Two texts can only be as similar as asked if they share that part of the
item's shingles, so windows with fewer shingles of any item are passed over.

Items shorter than a shingle are found where all their words follow each other
in a document. In scripts without spaces every character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tallyspark.llm.text import window_hashes

_WORD = re.compile(r"\w+")
#: Thai to Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
_BLOCKS = 8
_PAIRS_AT_ONCE = 1 << 17


def _hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``, without case and punctuation."""
    if text and not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    words = _WORD.findall(text.lower()) if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _simhashes(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of the ``size`` shingles from each start, as eight bytes."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=votes[1:])
    return np.packbits(2 * (votes[starts + size] - votes[starts]) > size, axis=1)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity: shared occurrences over all occurrences."""
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(where[: len(a)], minlength=len(values))
    in_b = np.bincount(where[len(a) :], minlength=len(values))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class BenchmarkIndex:
    """Some benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple], shingle_words: int, similarity: float, max_bits: int, least_words: int = 1):
        self.shingle_words, self.similarity, self.max_bits = shingle_words, similarity, max_bits
        self.items: list[tuple] = []
        #: By number of words and their common hash, the items shorter than a shingle.
        self.short: dict[int, dict[int, list]] = {}
        for item, text in items:
            words = _hashes(text)
            if len(words) < least_words:
                continue
            if len(words) >= shingle_words:
                self.items.append((item, window_hashes(words, shingle_words)))
            elif len(words):
                whole = int(window_hashes(words, len(words))[0])
                self.short.setdefault(len(words), {}).setdefault(whole, []).append(item)

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k not in ("_known", "_sets", "_by_size")}

    @cached_property
    def _known(self) -> np.ndarray:
        return np.unique(np.concatenate([shingles for _, shingles in self.items]))

    @cached_property
    def _sets(self) -> list[set]:
        return [set(shingles.tolist()) for _, shingles in self.items]

    @cached_property
    def _by_size(self) -> dict[int, tuple]:
        """By number of shingles: the items, their fingerprints, and for each
        block and value which items are near it."""
        sizes = {len(shingles) for _, shingles in self.items}
        value = np.arange(256, dtype=np.uint8)[:, None]
        found = {}
        for size in sorted(sizes):
            own = [i for i, (_, shingles) in enumerate(self.items) if len(shingles) == size]
            prints = np.concatenate([_simhashes(self.items[i][1], np.array([0]), size) for i in own])
            near = [np.bitwise_count(value ^ prints[:, b]) <= self.max_bits // _BLOCKS for b in range(_BLOCKS)]
            found[size] = own, prints, near
        return found

    def _within_radius(self, shingles: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Windows and items whose fingerprints differ in ``max_bits`` bits at most.

        The text is taken in pieces, so that memory follows neither its length
        nor the number of items that it could hold.
        """
        own, prints, near = self._by_size[size]
        piece = max(1, _PAIRS_AT_ONCE // len(own))
        while len(starts):
            part, starts = np.split(starts, [np.searchsorted(starts, starts[0] + piece)])
            windows = _simhashes(shingles[part[0] : part[-1] + size], part - part[0], size)
            found = np.logical_or.reduce([near[b][windows[:, b]] for b in range(_BLOCKS)])
            found &= np.bitwise_count(windows.view(np.uint64) ^ prints.view(np.uint64).T) <= self.max_bits
            w, i = np.nonzero(found)
            yield from zip(part[w].tolist(), i.tolist())

    def matches(self, text: str | None) -> list[tuple]:
        """``(item, first word, similarity)`` of the best window for every item in ``text``."""
        words = _hashes(text)
        return self._short_matches(words) + self._similar_matches(words)

    def _short_matches(self, words: np.ndarray) -> list[tuple]:
        found = []
        for size, items in self.short.items():
            windows = window_hashes(words, size)
            starts = np.flatnonzero(np.isin(windows, np.fromiter(items, np.uint64, len(items))))
            values, first = np.unique(windows[starts], return_index=True)
            for value, start in zip(values.tolist(), starts[first].tolist()):
                found += [(item, start, 1.0) for item in items[value]]
        return found

    def _similar_matches(self, words: np.ndarray) -> list[tuple]:
        if not self.items:
            return []
        shingles = window_hashes(words, self.shingle_words)
        at = np.minimum(np.searchsorted(self._known, shingles), len(self._known) - 1)
        shared = np.concatenate([[0], np.cumsum(self._known[at] == shingles)])
        if not shared[-1]:
            return []
        best: dict[int, tuple[float, int]] = {}
        for size, (own, _, _) in self._by_size.items():
            starts = np.arange(max(0, len(shingles) - size + 1))
            starts = starts[shared[starts + size] - shared[starts] >= self.similarity * size - 1e-9]
            for start, i in self._within_radius(shingles, starts, size):
                window = shingles[start : start + size]
                if sum(map(self._sets[own[i]].__contains__, window.tolist())) < self.similarity * size - 1e-9:
                    continue
                alike = _similarity(window, self.items[own[i]][1])
                if alike >= self.similarity:
                    best[own[i]] = max(best.get(own[i], (0.0, 0)), (alike, -start))
        return [(self.items[i][0], -start, alike) for i, (alike, start) in sorted(best.items())]


def leaked_items(
    benchmark: DataFrame,
    text: Column,
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    max_bits: int = 23,
    items_at_once: int = 10_000,
    least_words: int = 1,
) -> Column:
    """The items found in ``text``: ``array<struct<item, first_word, similarity>>``.

    ``first_word`` counts from 0; in scripts without spaces it counts characters.
    The array is empty for null and empty texts. Items shorter than a shingle
    are found word for word only. Items of fewer than ``least_words`` words are
    ignored, and null ones too. Repeated items are reported as often as they come.

    The benchmark is sent to the tasks in blocks of ``items_at_once`` items,
    each a few megabytes. More items mean more blocks in the same pass.
    """
    item_type = benchmark.schema[item_col].dataType
    found = T.ArrayType(
        T.StructType([T.StructField("item", item_type), T.StructField("first_word", T.LongType()), T.StructField("similarity", T.DoubleType())])
    )

    def lookup(index: BenchmarkIndex) -> Column:
        def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                rows = ([dict(zip(found.elementType.names, m)) for m in index.matches(t.as_py())] for t in batch)
                yield pa.array(list(rows), to_arrow_type(found))

        return F.arrow_udf(of_texts, found)(text)

    blocks: list[Column] = []
    items: list[tuple] = []
    for row in benchmark.select(item_col, item_text_col).toLocalIterator():
        items.append(tuple(row))
        if len(items) == items_at_once:
            blocks.append(lookup(BenchmarkIndex(items, shingle_words, similarity, max_bits, least_words)))
            items = []
    if items or not blocks:
        blocks.append(lookup(BenchmarkIndex(items, shingle_words, similarity, max_bits, least_words)))
    return F.concat(*blocks)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", least_words: int = 3, **options
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Items of one or two words, such as "Yes.", stand in too many documents to prove
    a leak. No document is removed for an item of fewer than ``least_words`` words;
    :func:`leaked_items` still reports them. ``options`` are those of :func:`leaked_items`. Each row is judged where it
    is read, without a shuffle.
    """
    return docs.where(F.size(leaked_items(benchmark, F.col(text_col), least_words=least_words, **options)) == 0)
