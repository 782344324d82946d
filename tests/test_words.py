"""Tokenising and word counting, checked against a plain-Python splitter on
generated lines, plus the sketches against exact counts.

The rows, texts and files built here are made up for the tests.
"""

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators import sketches
from tallyspark.operators import wordcount as wc
from tallyspark.plans.tables import table

# The six ASCII whitespace characters that separate words.
SEPARATORS = re.compile(r"[ \t\n\x0b\f\r]+")
ALPHABET = list("aAé,.'") + [" ", "\t", "\n", "\x0b", "\f", "\r", " ", "　", " ", "«"]


def python_words(line):
    return [w for w in SEPARATORS.split(line) if w]


def test_tokenize_edge_cases(spark):
    lines = [(1, " a  A\ta\na, "), (2, ""), (3, " \t\f\r\n"), (4, "x y z　w"), (5, None)]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = sorted((r.line_id, r.position, r.word) for r in wc.tokenize(df).collect())
    assert got == [
        (1, 1, "a"), (1, 2, "A"), (1, 3, "a"), (1, 4, "a,"),
        (4, 1, "x y"), (4, 2, "z　w"),
    ]
    counts = {r.word: r["count"] for r in wc.word_count(df).collect()}
    assert counts == {"a": 2, "A": 1, "a,": 1, "x y": 1, "z　w": 1}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30))
def test_tokenize_matches_python_splitter(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, value string")
    got = {}
    for r in wc.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.position, r.word))
    for i, text in enumerate(texts):
        expected = python_words(text)
        assert [w for _, w in sorted(got.get(i, []))] == expected
        assert [p for p, _ in sorted(got.get(i, []))] == list(range(1, len(expected) + 1))
        assert " ".join(expected) == SEPARATORS.sub(" ", text).strip(" ")


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "line_id long, path string, line_no long, value string, written_at timestamp, loaded_at timestamp"
    )


def test_per_file_counts_stats_and_frequency(spark):
    t = dt.datetime(2026, 1, 5, 10)
    rows = [
        (1, "/a", 1, "le chat, le", t, t), (2, "/a", 2, "", t, t), (3, "/a", 3, "  ", t, t),
        (4, "/b", 1, "le Chat", t, t), (5, "/b", 1, "le Chat", t, t + dt.timedelta(days=1)),
        (6, "/c", 1, "", t, t),
    ]
    df = _lines(spark, rows)
    per_file = {(r.path, r.word): r["count"] for r in wc.word_count_by(df, ["path"]).collect()}
    assert per_file == {("/a", "le"): 2, ("/a", "chat,"): 1, ("/b", "le"): 2, ("/b", "Chat"): 2}
    freq = {r.word: (r.n_books, r["count"]) for r in wc.word_file_frequency(df).collect()}
    assert freq == {"le": (2, 4), "chat,": (1, 1), "Chat": (1, 2)}
    stats = {r.path: tuple(r)[1:] for r in wc.text_file_stats(df).collect()}
    assert stats == {"/a": (3, 2, 3, 2, 13), "/b": (2, 0, 4, 2, 14), "/c": (1, 1, 0, 0, 0)}


def test_first_delivery_keeps_earliest_then_smallest_id(spark):
    t = dt.datetime(2026, 1, 5, 10)
    rows = [
        (10, "/a", 1, "old", t, t + dt.timedelta(days=2)),
        (11, "/a", 1, "new", t, t + dt.timedelta(days=1)),
        (12, "/a", 2, "tie-big", t, t),
        (9, "/a", 2, "tie-small", t, t),
        (13, "/b", 1, "boiler plate", t, t),
        (14, "/c", 1, "boiler plate", t, t),
    ]
    got = {r.word: r["count"] for r in wc.word_count(wc.first_delivery(_lines(spark, rows))).collect()}
    assert got == {"new": 1, "tie-small": 1, "boiler": 2, "plate": 2}


def test_top_words_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame([("b a B c a b é e",)], "value string")
    top = [(r.rank, r.word, r["count"]) for r in wc.top_words(wc.word_count(df), 4).collect()]
    assert top == [(1, "a", 2), (2, "b", 2), (3, "B", 1), (4, "c", 1)]


def _exact(spark, tables_dir):
    lines = table(spark, tables_dir, "book_lines")
    return lines, {r.word: r["count"] for r in wc.word_count(lines).collect()}


def test_approx_distinct_within_five_percent(spark, sf001):
    lines, exact = _exact(spark, sf001)
    r = sketches.approx_distinct_words(lines).collect()[0]
    assert abs(r.n_words_approx - len(exact)) <= 0.05 * len(exact)
    assert r.n_occurrences == sum(exact.values())


def test_sketch_top_words_error_bounds(spark, sf001):
    lines, exact = _exact(spark, sf001)
    n_total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    # A small sketch forces evictions, so the bound is really exercised.
    for max_items in (256, 10_000):
        got = {
            r.word: r.est_count
            for r in sketches.approx_top_words_sketch(lines.repartition(4), n=20, max_items=max_items).collect()
        }
        assert len(got) <= 20
        bound = 3.5 * n_total / max_items
        for w, est in got.items():
            assert abs(est - exact[w]) <= bound
        for w, c in exact.items():
            if c > twentieth + 2 * bound:
                assert w in got


def test_approx_top_words_error_bounds(spark, sf001):
    lines, exact = _exact(spark, sf001)
    n_total = sum(exact.values())
    # Few counters force many reductions, so the bound is really exercised.
    for k in (50, 2000):
        got = {r.word: r.est_count for r in sketches.approx_top_words(lines.repartition(4), n=20, k=k).collect()}
        assert len(got) == 20
        bound = n_total / (k + 1)
        for w, est in got.items():
            assert exact[w] - bound <= est <= exact[w]
        twentieth = sorted(exact.values(), reverse=True)[19]
        for w, c in exact.items():
            if c > twentieth + 2 * bound:
                assert w in got


def test_misra_gries_matches_a_python_replay(spark):
    words = ["a"] * 50 + ["b"] * 30 + [f"w{i}" for i in range(40)] + ["c"] * 20
    df = spark.createDataFrame([(" ".join(words),)], "value string").coalesce(1)
    got = {r.word: r["count"] for r in sketches.frequent_word_summary(df, k=3).collect()}
    exact = Counter(words)
    for w, est in got.items():
        assert exact[w] - len(words) / 4 <= est <= exact[w]
    assert "a" in got


def test_approx_top_words_fills_n_rows_on_flat_counts(spark):
    # Every word occurs once, so every Misra-Gries counter is reduced away.
    text = " ".join(f"w{i:04d}" for i in range(500))
    df = spark.createDataFrame([(text,)], "value string").coalesce(1)
    got = sketches.approx_top_words(df, n=20, k=10).collect()
    assert len(got) == 20 and len({r.word for r in got}) == 20
    assert all(0 <= r.est_count <= 1 for r in got)
    # The built-in sketch vouches for no word here.
    assert sketches.approx_top_words_sketch(df, n=20, max_items=64).count() < 20


def test_word_count_of_matches_python(spark):
    from tallyspark.functions.words import word_count_of

    texts = ["", " ", " a ", "a", "a  b\t", "\tx\x0by\n", "a b", None]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [r.n for r in df.select(word_count_of("value").alias("n")).collect()]
    assert got == [len(python_words(t or "")) for t in texts]


def test_word_pairs_of_odd_lines(spark):
    texts = [" a  a a", "a b", "a b", "b", "", " \t", None, "\u00a0 a"]
    got = wc.word_pairs(spark.createDataFrame([(t,) for t in texts], "value string"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", "a", 2, 2 * 5 / (4 * 3)),
        ("a", "b", 2, 2 * 5 / (4 * 2)),
        ("\u00a0", "a", 1, 1 * 5 / (1 * 3)),
    }
    assert wc.word_pairs(spark.createDataFrame([("a",), (None,)], "value string")).isEmpty()


def test_word_pairs_are_made_and_shuffled_once_for_both_totals(spark):
    plan = wc.word_pairs(spark.createDataFrame([("a b",)], "value string"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate") == 1 and plan.count("Exchange hashpartitioning(first_word#") <= 2
