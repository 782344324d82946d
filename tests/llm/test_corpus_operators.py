"""Each operator against a plain version of itself, on small rows that the
tests make up, odd ones among them."""

import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import (
    decontamination,
    licenses,
    line_labels,
    mixing,
    repeats,
    simhash,
    tokens,
    toxicity,
    url_rules,
    warc,
)
from tallyspark.llm.samples import spread_sample

#: Columns whose names the operators use inside.
CLASHING = "part int, others string, id string, fingerprint string, doc string, score string, counts string, cdf string"
SCHEMA = f"doc_id long, text string, source string, n_chars long, {CLASHING}"


def documents(spark, rows):
    """Documents from ``(doc_id, text)`` pairs, with unrelated columns."""
    extra = (7, "o", "i", "f", "d", "s", "c", None)
    return spark.createDataFrame([(i, t, None if i is None else f"s{i % 3}", 1, *extra) for i, t in rows], SCHEMA)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: random ones, copies, near copies, shared passages, odd ones."""
    rng = random.Random(5)
    texts = [words(rng, rng.randrange(1, 120)) for _ in range(60)]
    shared = words(rng, 35)
    texts += [f"{words(rng, 30)}\n {shared}\t{words(rng, 9)}" for _ in range(6)]
    texts += [texts[3], texts[3], texts[7].upper(), texts[9] + " end", shared + " " + shared, words(rng, 3000)]
    texts += [None, "", " \n\t ", "one", "two words", "a " * 90, " x　y z", "ÀÉ ÀÉ ÀÉ"]
    return list(enumerate(texts)) + [(None, texts[5]), (None, None), (2, texts[2])]


@pytest.mark.parametrize("groups", [None, 1, 7, 500])
def test_repeats_match_a_scan_of_all_windows(spark, corpus, groups):
    docs = documents(spark, corpus)
    rows = repeats.remove_repeats(docs, window=20, counts_col="counts", groups=groups).collect()
    assert len(rows) == len(corpus)
    seen, expected = set(), Counter()
    for i, text in sorted(corpus, key=lambda x: (x[0] is None, x[0] or 0, x[1] is None, x[1] or "")):
        split = text.encode().split() if text else []
        removed = set()
        for at in range(len(split) - 19):
            window = tuple(split[at : at + 20])
            if window in seen:
                removed.update(range(at, at + 20))
            seen.add(window)
        kept = b" ".join(w for at, w in enumerate(split) if at not in removed)
        expected[i, len(split), len(removed), kept] += 1
    assert expected == Counter(
        (r.doc_id, r.counts.n_words, r.counts.n_removed, b" ".join((r.text or "").encode().split())) for r in rows
    )
    before = dict(corpus)
    assert all(r.text == before[r.doc_id] for r in rows if r.doc_id is not None and not r.counts.n_removed)
    assert repeats.remove_repeats(docs).columns == docs.columns


def plain_fingerprint(text):
    split = text.encode().lower().split() if text else []
    shingles = [b" ".join(split[i : i + 3]) for i in range(max(1, len(split) - 2))] if split else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark, corpus):
    docs = documents(spark, corpus)
    got = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    prints = [plain_fingerprint(text) for _, text in corpus]
    groups = [{i} for i in range(len(corpus))]
    for i in range(len(corpus)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    smallest = [min((corpus[k][0] for k in g if corpus[k][0] is not None), default=None) for g in groups]
    assert got == Counter((i, p, s) for (i, _), p, s in zip(corpus, prints, smallest))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    last = lambda row: (row[0] is None, row[0] or 0, row[1] is None, row[1] or "")
    expected = Counter(min((corpus[k] for k in g), key=last) for g in {id(g): g for g in groups}.values())
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == expected


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, b), (2, b), (None, c), (None, c), (None, a), (1, a), (3, b)]
    kept = simhash.keep_one_per_group(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (1, b), (None, c)])


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
def test_links_connect_every_close_pair(spark, max_bits, monkeypatch):
    """Also where a bucket has too many members to compare them pair by pair."""
    monkeypatch.setattr(simhash, "_PAIRWISE_MEMBERS", 8)
    rng = random.Random(max_bits)
    prints = {0, 2**64 - 1}
    for _ in range(40):
        seed = rng.getrandbits(64)
        prints |= {seed ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(8)}
    prints = sorted(prints)
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
    roots = {p: p for p in prints}

    def root(p):
        while roots[p] != p:
            p = roots[p]
        return p

    for link in simhash.fingerprint_links(table, max_bits).collect():
        a, b = link.a % 2**64, link.b % 2**64
        assert root(a) == root(b) or roots.update({root(a): root(b)}) is None
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits]
    assert all(root(a) == root(b) for a, b in pairs)


def test_leaked_items_match_a_comparison_of_all_windows(spark, corpus):
    rng = random.Random(8)
    items = [(i, words(rng, n)) for i, n in enumerate([3, 5, 6, 20, 40, 40])] + [(6, None), (7, ""), (None, words(rng, 12))]
    changed = items[4][1].split()
    changed[1] = "changed"
    planted = [f"{words(rng, 30)} {text} {words(rng, 8)}" for text in (items[1][1], items[3][1].upper(), " ".join(changed), items[8][1])]
    rows = corpus + [(100 + i, text) for i, text in enumerate(planted)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")

    def shingles(text):
        split = text.lower().split() if text else []
        return [tuple(split[i : i + 5]) for i in range(len(split) - 4)]

    expected = set()
    for i, text in rows:
        for item, item_text in items:
            own, all_own = shingles(item_text), shingles(text)
            for at in range(len(all_own) - len(own) + 1 if own else 0):
                a, b = Counter(own), Counter(all_own[at : at + len(own)])
                if (a & b).total() >= 0.8 * (a | b).total():
                    expected.add((i, item))
    assert {(100, 1), (101, 3), (102, 4), (103, None)} <= expected
    docs = documents(spark, rows)
    for at_once in (2, 100):
        found = decontamination.leaked_items(benchmark, F.col("text"), items_at_once=at_once)
        leaks = docs.select("doc_id", F.explode(found).alias("leak")).collect()
        assert {(r.doc_id, r.leak.item) for r in leaks} == expected
    left = decontamination.decontaminate(docs, benchmark)
    assert left.columns == docs.columns and left.count() == len(rows) - len({i for i, _ in expected})


def test_short_and_unspaced_items_are_found():
    chinese, japanese = "水在标准大气压下的沸点是多少摄氏度", "日本の首都はどこですか"
    items = [(1, "Who wrote Hamlet?"), (2, chinese), (3, "首都"), (4, japanese), (5, "?!"), (6, "who wrote hamlet")]
    index = decontamination.BenchmarkIndex(items, 5, 0.8, 23)
    assert index.matches("Tell me: who wrote Hamlet? And who wrote Hamlet") == [(1, 2, 1.0), (6, 2, 1.0)]
    assert index.matches(f"请回答{chinese}谢谢") == [(2, 3, 1.0)]
    assert index.matches(f"では、{japanese}。") == [(3, 5, 1.0), (4, 2, 1.0)]
    assert index.matches("Hamlet wrote who? ?!") == index.matches(None) == []


def test_items_of_one_or_two_words_remove_no_document(spark):
    benchmark = spark.createDataFrame([(1, "Yes."), (2, "not here"), (3, "red green blue")], "item_id int, text string")
    docs = documents(spark, [(1, "yes, it is not here"), (2, "a red, green, blue flag"), (3, None)])
    found = docs.select("doc_id", decontamination.leaked_items(benchmark, F.col("text")).alias("leaks")).collect()
    assert {r.doc_id: [leak.item for leak in r.leaks] for r in found} == {1: [1, 2], 2: [3], 3: []}
    assert {r.doc_id for r in decontamination.decontaminate(docs, benchmark).collect()} == {1, 3}
    assert decontamination.decontaminate(docs, benchmark, least_words=1).count() == 1


def test_long_texts_are_searched_in_pieces(monkeypatch):
    rng = random.Random(9)
    items = [(i, words(rng, 12 + i % 3)) for i in range(30)]
    text = " ".join(text for _, text in items) + " " + words(rng, 50) + " " + items[7][1]
    index = decontamination.BenchmarkIndex(items, 5, 0.8, 23)
    whole = index.matches(text)
    assert [item for item, _, alike in whole if alike == 1] == list(range(30))
    for pairs in (1, 25, 400):
        monkeypatch.setattr(decontamination, "_PAIRS_AT_ONCE", pairs)
        assert index.matches(text) == whole


def test_poisson_inversion_and_target_shares(spark):
    rates = [0.01, 1.0, 3.5, 60.0, 900.0]
    cdfs = spark.createDataFrame([(r,) for r in rates], "rate double").select("rate", mixing.poisson_cdf(F.col("rate")).alias("cdf"))
    for rate, cdf in cdfs.collect():
        assert cdf[-1] == pytest.approx(1, abs=1e-9)
        assert sum(1 - p for p in cdf) == pytest.approx(rate, rel=1e-6)
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("ten bytes.").alias("text"), F.when(F.col("id") % 4 > 0, "big").alias("source"), F.lit(1).alias("cdf")
    )
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, seed=3)
    assert mixed.columns == docs.columns
    counts = dict(mixed.groupBy("source").count().collect())
    assert counts["big"] == pytest.approx(5_000, rel=0.06) and counts[None] == pytest.approx(15_000, rel=0.04)
    assert mixed.exceptAll(mixing.mix_sources(docs, weights, seed=3)).isEmpty()
    only = mixing.mix_sources(docs, weights.where("source = 'big'"), seed=3)
    assert only.select("source").distinct().collect() == [("big",)]


def test_token_counts_match_the_library(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = ["a", "b ", " ", "  ", "\n", "\t", "'s", "\x1c", "\x85", "\xa0", "é", "1", "!", "<|endoftext|>", "漢字", "x" * 70]
    rows = corpus + [(200 + i, "".join(rng.choices(parts, k=rng.randrange(150)))) for i in range(300)]
    counted = tokens.count_tokens(documents(spark, rows), path, chunk=64, overlap=4)
    expected = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert Counter(tuple(r) for r in counted.select("doc_id", "n_tokens").collect()) == expected


@pytest.mark.parametrize("parts", ["a", "=", "abcdefgh", "漢字。、", "é😀", "aB7+/", ["'", "'s", "s", " "], ["<|endoftext|>", "<|end", "a"]])
def test_huge_texts_without_spaces_are_encoded_in_chunks(parts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        counter = tokens.TokenCounter(file.read(), chunk=2000, overlap=20)
    library, longest = counter._tokenizer, []

    class Watched:
        def encode(self, text, **options):
            longest.append(len(text))
            return library.encode(text, **options)

    counter._tokenizer = Watched()
    text = "".join(random.Random(6).choices(parts, k=30_000))
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False))
    assert max(longest) < 2 * counter.chunk


def test_other_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file, pytest.raises(ValueError):
        tokens.TokenCounter(file.read())


def test_longest_url_rule_wins(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("a.net/", "allow"), ("net/b/", "block"), ("org/fr/", "block"), ("net/", "allow"), (None, "block")]
    urls = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTPS://Example.NET/en/x?q=/fr/", "http://x.a.net/b/", "http://a.net/b", "ftp://www.x.org/fr/a#b", "http://xorg/fr/", "http://org/fr", "http://.net/\n", "http://é.a..net./b/"]
    urls += [f"http://h{i}.example.{'net' if i % 2 else 'org'}/{'en' if i % 3 else 'fr'}/{i}" for i in range(300)] + ["http://a.net/b"] * 50
    table = spark.createDataFrame([(u, "h", "r") for u in urls], "url string, host string, rule string")
    got = url_rules.judge_urls(table, spark.createDataFrame(rules, "rule string, verdict string"), default="none").collect()

    def judge(url):
        rest = url.partition("://")[2] if url else ""
        host = rest[: min((rest.find(c) % (len(rest) + 1) for c in "/?#"))]
        path = rest[len(host) :]
        path = path[: min((path.find(c) % (len(path) + 1) for c in "?#"))]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [
            (len(rule), len(own), rule, verdict)
            for rule, verdict in rules
            if rule
            for own in [rule.split("/")[0]]
            if (host == own or host.endswith("." + own)) and path.startswith(rule[len(own) :])
        ]
        return (url, host, path, *(max(fits)[2:] if fits else (None, "none")))

    assert Counter((r.row.url, r.host, r.path, r.rule, r.verdict) for r in got) == Counter(map(judge, urls))


def test_the_sample_of_keys_does_not_grow_with_the_tasks(spark):
    for tasks in (1, 200):
        keys = spark.range(0, 50_000, 1, tasks).select(F.lit("h").alias("host"), F.col("id").cast("string").alias("path"), F.lit("net.").alias("key"))
        assert 400 < url_rules._sample(keys, 500).count() < 600


def test_archives_give_back_every_page(spark, scratch):
    big, other = "é" * 600, "WARC/1.1\r\n\r\n" * 100
    rows = [(1, "http://a/", big), (5, None, big), (3, "http://b/ x\n", big), (2, "u", other), (4, "u", "small"), (6, "u", "small"), (7, "u", None), (8, "u", ""), (None, "u", other)]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, digest string, bytes int")
    warc.write_archives(pages, f"{scratch}/archives", date="2026-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(got) == len(rows)
    original = {1: 5, 3: 5, None: 2}
    for page_id, _, html in rows:
        record, payload = got[f"<urn:page:{'' if page_id is None else page_id}>"], (html or "").encode()
        assert record.payload_bytes == len(payload) and record.payload_digest == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        if page_id in original:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", f"<urn:page:{original[page_id]}>", None)
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, payload)


def test_each_record_can_be_read_from_its_offset_alone(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"page {i} " * 200) for i in range(40)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch}/archives", archive_bytes=2000)
    archives = sorted(Path(scratch, "archives").glob("*.warc.gz"))
    assert len(archives) > 1
    found = []
    for archive in archives:
        rest = archive.read_bytes()
        assert gzip.decompress(rest)
        while rest:
            member = zlib.decompressobj(wbits=31)
            record = member.decompress(rest)
            assert not record or record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            found += re.findall(rb"WARC-Record-ID: <urn:page:(\d+)>", record)
            assert member.eof and len(found) <= 40
            rest = member.unused_data
    assert sorted(map(int, found)) == list(range(40))


def test_no_pages_give_no_records(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    assert warc.read_archives(spark, f"{scratch}/archives").isEmpty()


def test_licences_by_sentence(spark):
    grant, keep = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-keep"]
    rows = [
        (None, []),
        ("", []),
        ("This is not licensed under the MIT License at all.", []),
        ("no stop before\nReleased under the MIT License.\nmore", ["MIT"]),
        (f"Intro. {grant.replace(' ', chr(10), 20)}:\n\n{keep}.", ["MIT"]),
        (grant, []),
        ("LICENSED UNDER CC  BY-NC 4.0! Licensed under the Apache License,\nVersion 2.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
    ]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "i int, text string")
    got = dict(table.select("i", licenses.licenses(F.col("text"))).collect())
    assert got == {i: names for i, (_, names) in enumerate(rows)}


def test_common_licences_and_wordings(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    rows = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is not licensed under the MIT License.": [],
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": ["GPL-2.0-or-later"],
        f"This program is free software; {gnu.format('General')}; either version 2\nof the License, or (at your option) any later version.": ["GPL-2.0-or-later"],
        f"This library is free software: {gnu.format('Lesser General')}, either version 3 of the License, or (at your option) any later version.": ["LGPL-3.0-or-later"],
        "Released under the terms of the GNU Affero General Public License v3.0, see LICENSE.": ["AGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        licenses.SENTENCES["isc-grant"] + ".": ["ISC"],
        "It is available under CC0 1.0 Universal.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0\nwhich is available at x": ["EPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
    }
    rows |= {
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: (GPL-2.0 or later AND BSD-3-Clause)": ["BSD-3-Clause", "GPL-2.0-or-later"],
        "Except where noted, content on this site is licensed under a CC BY 4.0 license.": ["CC-BY-4.0"],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT": ["CC0-1.0"],
        "  GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n Copyright": ["LGPL-3.0"],
        "\n\n  GNU Free Documentation License\n    Version 1.3, 3 November 2008\n\n\n Copyright": ["GFDL-1.3"],
        'The "Artistic License"\n\n\tPreamble\n\nThe intent': ["Artistic-1.0"],
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nPreamble\n\nThis program is free software: "
        f"{gnu.format('General')}, either version 3 of the License, or (at your option) any later version.": ["GPL-3.0"],
        f"{licenses.SENTENCES['bsd-grant']}:\n1. Redistributions\n3. {licenses.SENTENCES['bsd-endorse']}.": ["BSD-3-Clause"],
    }
    table = spark.createDataFrame([(t,) for t in rows], "text string")
    assert dict(table.select("text", licenses.licenses(F.col("text"))).collect()) == rows
    own = licenses.licenses(F.col("text"), {"x": "Use it as you like"}, [("Own", ["x"])], {})
    assert spark.createDataFrame([("Use it, as you like!",)], "text string").select(own).first()[0] == ["Own"]
    own = licenses.licenses(F.col("text"), {"a": "First part", "b": "Second part"}, [("Long", ["a", "b"]), ("Short", ["b"])], {})
    twice = "First part. Second part. First part. Second part. "
    assert spark.createDataFrame([(twice,)], "text string").select(own).first()[0] == ["Long"]


def test_a_source_of_empty_texts_stays_in_the_mix(spark):
    docs = documents(spark, [(3 * i, "some text") for i in range(50)] + [(3 * i + 1, None) for i in range(300)])
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(mixing.source_sizes(docs), exponent=1.0))
    assert 200 < mixed.where("source = 's1'").count() < 400


def test_training_texts_are_sampled_all_over(spark):
    text = "".join(f"{i:05}" for i in range(10_000))
    docs = documents(spark, [(1, text), (2, "short"), (3, None)])
    got = dict(docs.select("doc_id", spread_sample(F.col("text"), 1000)).collect())
    pieces = got[1].split("\n")
    assert (got[2], got[3]) == ("short", None)
    assert pieces[0] == text[:50] and pieces[-1] == text[-50:] and all(p in text for p in pieces)
    places = [text.index(p) for p in pieces]
    assert len(places) == 20 and max(b - a for a, b in zip(places, places[1:])) < 2 * len(text) / 20


def best_labels(scores, agree):
    """The labels with the best total, by trying all of them."""
    options = [[]]
    for _ in scores:
        options = [o + [label] for o in options for label in (False, True)]
    total = lambda o: sum(s for s, label in zip(scores, o) if label) + agree * sum(a == b for a, b in zip(o, o[1:]))
    return max(map(total, options)), total


def test_viterbi_finds_the_best_labels():
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.uniform(-2, 2) for _ in range(rng.randrange(1, 9))]
        field = line_labels.LineField(weights=line_labels.np.ones(1), agree=rng.uniform(-1, 2))
        labels = field.content(line_labels.np.array(scores)[:, None]).tolist()
        best, total = best_labels(scores, field.agree)
        assert total(labels) == pytest.approx(best)


def test_quality_tells_prose_from_noise(spark, corpus):
    """The noise is made up: shouted words with symbols."""
    rng = random.Random(6)
    prose = ["\n".join(f"{words(rng, 12).capitalize()}." for _ in range(5)) for _ in range(80)]
    noise = ["\n".join(" ".join(w.upper() + "$$$" for w in words(rng, 6).split()) for _ in range(5)) for _ in range(80)]
    field = line_labels.fit(prose[:40], noise[:40])
    rows = corpus + [(300 + i, text) for i, text in enumerate(prose[40:] + noise[40:])]
    got = documents(spark, rows).select("doc_id", line_labels.quality(F.col("text"), field).alias("q")).collect()
    share = {r.doc_id: r.q.content_share for r in got}
    assert all(share[300 + i] > 0.5 for i in range(40)) and all(share[340 + i] < 0.5 for i in range(40))
    empty = [r.q for r in got if not (dict(corpus).get(r.doc_id, "x") or "").split() and r.doc_id is not None]
    assert len(empty) == 3 and all(q.n_words == q.n_repeat_words == q.content_share == 0 for q in empty)


def test_toxic_phrases_are_found_in_unseen_texts(spark, corpus):
    """The insults are made up for the test."""
    rng = random.Random(9)
    insults = ["blockhead", "nitwit", "dimbulb", "numskull"]

    def text(toxic):
        split = words(rng, 150, 5000).split()
        for _ in range(4 if toxic else 0):
            split.insert(rng.randrange(len(split)), rng.choice(insults))
        return " ".join(split)

    rows = [(i, text(i % 2)) for i in range(600)]
    docs, labels = documents(spark, rows + [(None, None), (900, None), (901, "")]), spark.createDataFrame(
        [(i, i % 2) for i in range(400)] + [(0, None), (None, 1), (5000, 1)], "doc_id long, toxic int"
    )
    model = toxicity.train(docs, labels)
    scores = toxicity.score(docs, model)
    assert scores.columns == docs.columns
    got = {r.doc_id: r.score for r in scores.collect()}
    right = sum((got[i] >= 0.5) == i % 2 for i in range(400, 600))
    assert right >= 190
    assert all(0 <= got[i] < 0.5 for i in (None, 900, 901))
    unlabelled = toxicity.train(docs, labels.limit(0))
    assert toxicity.score(docs, unlabelled).where("score between 0 and 1").count() == docs.count()


def test_rare_insults_are_learnt():
    """The insults are made up for the test: 300, of which a toxic text holds three."""
    rng = random.Random(10)
    insults = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(300)]

    def text(toxic):
        split = words(rng, 150, 5000).split()
        for insult in rng.sample(insults, 3 if toxic else 0):
            split.insert(rng.randrange(len(split)), insult)
        return " ".join(split)

    toxic, ordinary = ([text(side) for _ in range(1200)] for side in (True, False))
    model = toxicity.fit(toxic[:1000], ordinary[:1000], 0.5)
    assert sum(model.score(t) >= 0.5 for t in toxic[1000:]) >= 180
    assert sum(model.score(t) >= 0.5 for t in ordinary[1000:]) <= 20
