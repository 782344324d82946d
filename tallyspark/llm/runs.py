"""Runs: stretches of a text in which the same few words come round again.

A run of period ``q`` is a stretch of at least two periods in which words ``q``
apart are equal, and which can't be extended on either side. Menus, logs gone
wrong and models stuck in a loop leave such runs.

If a run is there, some block of words in it occurs again one period later. So
every text is cut into blocks of 4, 8, 16, ... words, and each is looked up in
the stretch of three block lengths behind it. The suffix array puts equal blocks
side by side, and a wavelet tree over it lists, by range successor, those of them
that start in that stretch. Their distances are the candidate periods. A block
that overlaps its own next copy repeats in an even progression; all of that
progression is one period. Each candidate is then extended to both sides.

Many texts are searched at once, as numpy arrays. Equal words of different texts
count as different, so that no match crosses texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.llm.text import split_words

#: Texts are searched together up to this many words; a longer text is searched alone.
_WORDS_AT_ONCE = 1 << 18
_RUN = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
_TYPE = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct(_RUN))), ("collapsed", pa.string())])


class _Suffixes:
    """The suffix array of some symbols, built by doubling the length of the blocks compared.

    ``names[k][i]`` is the place in the array of the first block that equals
    the ``2**k`` symbols from ``i`` on, so equal blocks have equal names.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        self.names, self.sizes = [], []
        slots, keys, name = np.arange(n), symbols[self.order], np.empty(n, np.int64)
        while True:
            first = np.nonzero(np.diff(keys, prepend=keys[:1] - 1))[0]
            size = np.diff(first, append=len(keys))
            name[self.order[slots]] = np.repeat(slots[first], size)
            self.names.append(name.astype(np.int32))
            shared = np.repeat(size > 1, size)
            #: How many blocks have the name of a slot; 0 for those that are alone.
            counts = np.zeros(n, np.int32)
            counts[slots[first]] = np.where(size > 1, size, 0)
            self.sizes.append(counts)
            slots = slots[shared]
            if not len(slots):
                return
            at = self.order[slots]
            behind = at + (1 << len(self.names) - 1)
            keys = name[at] << 32 | np.where(behind < n, name[np.minimum(behind, n - 1)] + 1, 0)
            by_key = np.argsort(keys, kind="stable")
            keys, self.order[slots] = keys[by_key], at[by_key]

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from ``i`` on equal those from ``j`` on."""
        i, j, start, last = i.copy(), j.copy(), i, len(self.order) - 1
        for k in range(len(self.names) - 1, -1, -1):
            name = self.names[k]
            same = (j <= last) & (name[np.minimum(i, last)] == name[np.minimum(j, last)])
            i, j = i + (same << k), j + (same << k)
        return i - start

    def behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols before ``i`` equal those before ``j``, for ``i < j``."""
        i, j, start = i.copy(), j.copy(), i
        for k in range(len(self.names) - 1, -1, -1):
            name, step = self.names[k], 1 << k
            same = (i >= step) & (name[np.maximum(i - step, 0)] == name[np.maximum(j - step, 0)])
            i, j = i - (same << k), j - (same << k)
        return start - i


class _WaveletTree:
    """Answers what values from a range of slots come in order of size."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            high = (values >> bit & 1).astype(bool)
            zeros = np.append(0, np.cumsum(~high, dtype=np.int32))
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~high], values[high]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in slots ``low`` to ``high`` are smaller than ``limit``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            left, right = zeros[low], zeros[high]
            one = (limit >> bit & 1).astype(bool)
            count += np.where(one, right - left, 0)
            low = np.where(one, zeros[-1] + low - left, left)
            high = np.where(one, zeros[-1] + high - right, right)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value in slots ``low`` to ``high`` with ``n`` smaller ones before it."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            left, right = zeros[low], zeros[high]
            one = n >= right - left
            n = np.where(one, n - (right - left), n)
            value |= one.astype(np.int64) << bit
            low = np.where(one, zeros[-1] + low - left, left)
            high = np.where(one, zeros[-1] + high - right, right)
        return value


def _candidates(text: _Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places where a block starts, each with a distance at which the block comes again."""
    n, queries = len(text.order), []
    for k in range(2, len(text.names)):
        block = 1 << k
        at = np.arange(0, n - block + 1, block // 2)
        low = text.names[k][at].astype(np.int64)
        size = text.sizes[k][low]
        at, low, size = (x[size > 1] for x in (at, low, size))
        queries.append((at, low, low + size, np.full(len(at), block)))
    if not queries or not sum(len(q[0]) for q in queries):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at, low, high, block = map(np.concatenate, zip(*queries))
    tree = _WaveletTree(text.order)
    before = tree.below(low, high, at + 1)
    until = tree.below(low, high, np.minimum(at + 3 * block, n))
    at, low, high, block, before, until = (x[until > before] for x in (at, low, high, block, before, until))
    successor = tree.nth(low, high, before)
    # A block that overlaps its next copy by half goes on in even steps: skip to the end of that progression.
    even = 2 * (successor - at) <= block
    past = successor + text.ahead(at, successor) - block + 1
    before = np.where(even, tree.below(low, high, np.minimum(past, n)), before + 1)
    more = np.maximum(until - before, 0)
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more - before, more)
    others = tree.nth(np.repeat(low, more), np.repeat(high, more), nth)
    starts = np.repeat(at, more)
    return np.concatenate([at, starts]), np.concatenate([successor - at, others - starts])


def find_runs(symbols: np.ndarray, least: int = 12) -> np.ndarray:
    """``(start, length, period)`` of every run of at least ``least`` symbols, by start and period.

    ``least`` can't be below 12: the shortest blocks looked up have 4 symbols.
    """
    if least < 12:
        raise ValueError(f"runs of fewer than 12 words can't be searched for, {least} were asked for")
    if not len(symbols):
        return np.empty((0, 3), np.int64)
    text = _Suffixes(symbols)
    at, period = _candidates(text)
    start = at - text.behind(at, at + period)
    length = at + period + text.ahead(at, at + period) - start
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(least, 2 * period)]
    # A multiple of a run's period marks the same stretch again.
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]], least: int) -> list[dict]:
    """The runs of each text, and the text with one period left of each run."""
    sizes = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(sizes)
    words = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
    runs = find_runs(np.repeat(np.arange(len(texts)), sizes) << 32 | words, least)
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    found = []
    for words, offset, own in zip(texts, ends - sizes, zip(cuts, cuts[1:])):
        own = runs[slice(*own)] - [offset, 0, 0]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, own[:, 0] + own[:, 2], 1)
        np.add.at(edges, own[:, 0] + own[:, 1], -1)
        again = np.cumsum(edges)[:-1] > 0
        kept = [w for w, gone in zip(words, again.tolist()) if not gone] if len(own) else words
        spans = [dict(zip(("start", "length", "period"), run)) for run in own.tolist()]
        found.append({"n_words": len(words), "runs": spans, "collapsed": b" ".join(kept).decode("utf-8")})
    return found


def periodic_runs(text: Column, least: int = 12) -> Column:
    """``struct<n_words, runs array<struct<start, length, period>>, collapsed>`` of each whole text.

    Words are runs of characters other than ASCII white space and are numbered
    from 0. ``runs`` holds every run of at least ``least`` words and two periods,
    by start and then period. ``collapsed`` is the text, its words joined by
    single spaces, without the words that some run holds after its first period.
    Null texts, and texts without a word, have no runs and an empty ``collapsed``.
    """

    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, waiting, size = [], [], 0
            for text in batch:
                words = split_words(text.as_py())
                if waiting and size + len(words) > _WORDS_AT_ONCE:
                    found += _search(waiting, least)
                    waiting, size = [], 0
                waiting.append(words)
                size += len(words)
            yield pa.array(found + _search(waiting, least), _TYPE)

    kind = "struct<n_words:long, runs:array<struct<start:long, length:long, period:long>>, collapsed:string>"
    return F.arrow_udf(of_texts, kind)(text)
