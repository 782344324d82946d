"""Exact duplicates against a plain grouping, on made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from tallyspark.llm import exact
from tests.llm.test_corpus_operators import documents, words


def test_golomb_codes_give_back_their_values():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 1000):
        for span in (n + 1, 50 * n + 3, 1 << 50):
            values = np.unique(rng.integers(0, span, n))
            code = exact.golomb_encode(values, span)
            assert exact.golomb_decode(code, len(values), span).tolist() == values.tolist()
            assert 8 * len(code) <= len(values) * (np.log2(span / max(1, len(values))) + 3) + 8


def test_one_row_stays_of_equal_texts(spark):
    rng = random.Random(4)
    texts = [words(rng, rng.randrange(1, 6), 6) for _ in range(150)]
    rows = list(enumerate(texts)) + [(200 + i, "hot  text" if i % 3 else " hottext") for i in range(90)]
    rows += [(300, None), (301, ""), (302, " \t\n\x0b\f\r"), (303, "a\xa0b"), (304, "ab"), (305, "x" * 100_000)]
    rows += [(None, "hot text"), (None, "only here"), (None, "only here"), (400, "same row"), (400, "same row"), (-(2**63), "ab")]
    got = exact.exact_duplicates(documents(spark, rows)).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join((text or "").split(" ")).translate(dict.fromkeys(range(9, 14)))].append((-len(text or ""), i is None, i))
    expected = Counter()
    for bare, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        expected.update((i, keep, len(members), digest) for _, _, i in members)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.digest) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) == len({r.digest for r in kept}) and all(r.doc_id == r.keep_id for r in kept)


def test_short_fingerprints_only_raise_suspicion(spark, monkeypatch):
    """Different texts that share a fingerprint are told apart by their bytes."""
    monkeypatch.setattr(exact, "_SPARE_BITS", -5)
    rows = [(i, f"text {i % 80}") for i in range(100)]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(documents(spark, rows)).collect()}
    assert got == {i: (i % 80, 2 if i % 80 < 20 else 1, i < 80) for i in range(100)}


def test_empty_table(spark):
    assert exact.exact_duplicates(documents(spark, [])).isEmpty()
