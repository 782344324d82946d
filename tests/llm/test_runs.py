"""Runs against a scan of all periods, on made-up word sequences."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import runs
from tests.llm.test_corpus_operators import documents


def plain_runs(words, least=12):
    """Every ``(start, length, period)`` by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda run: (run[0], run[2]))


def sequences(rng):
    """Random words, damaged repetitions, and sequences that copy their own ends."""
    kinds = rng.choice([1, 2, 3, 5])
    size = rng.randrange(120)
    yield [rng.randrange(kinds) for _ in range(size)]
    period = [rng.randrange(kinds) for _ in range(rng.randrange(1, 25))]
    repeated = (period * 120)[:size]
    for _ in range(rng.randrange(3) if size else 0):
        repeated[rng.randrange(size)] = rng.randrange(kinds)
    yield repeated
    grown = [0]
    while len(grown) < size:
        grown += grown[-rng.randrange(1, len(grown) + 1) :] + [rng.randrange(kinds)]
    yield grown[:size]


def test_all_runs_are_found():
    rng = random.Random(1)
    total = 0
    for _ in range(600):
        for words in sequences(rng):
            expected = plain_runs(words)
            assert [tuple(run) for run in runs.find_runs(np.array(words, np.int64)).tolist()] == expected, words
            total += len(expected)
    assert total > 500


def test_longer_runs_only():
    words = [0, 1] * 8 + [2] + [3, 4, 5] * 9
    assert [tuple(r) for r in runs.find_runs(np.array(words), 20).tolist()] == plain_runs(words, 20) == [(17, 27, 3)]
    with pytest.raises(ValueError):
        runs.find_runs(np.array(words), 8)


def test_whole_texts(spark, monkeypatch):
    """Texts are searched together or alone, and never matched with each other."""
    monkeypatch.setattr(runs, "_WORDS_AT_ONCE", 50)
    rng = random.Random(2)
    texts = [" ".join(f"w{w}" for w in words) for _ in range(40) for words in sequences(rng)]
    texts += ["no no no no no no", "no no no no no no", None, "", " \n ", "la  la\n" * 4000, "é　x y\t" * 7]
    found = documents(spark, list(enumerate(texts))).select("doc_id", runs.periodic_runs(F.col("text")).alias("f")).collect()
    assert len(found) == len(texts)
    for i, got in found:
        words = (texts[i] or "").encode().split()
        expected = [(0, 8000, 1)] if len(words) == 8000 else plain_runs(words)
        again = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert got.n_words == len(words) and [tuple(run) for run in got.runs] == expected
        assert got.collapsed.encode() == b" ".join(w for at, w in enumerate(words) if at not in again)
    assert documents(spark, []).select(runs.periodic_runs(F.col("text"))).isEmpty()
