"""Drift, dependencies, typos, vocabulary and deliveries against plain versions.

Small tables built here are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyspark.operators import deliveries, dependencies, key_ranges, reconcile, row_pairs, sketches, typos
from tallyspark.plans import departments, reconciliation, words
from tallyspark.plans.tables import table


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) != len(b):
        return a[i + (len(a) > len(b)) :] == b[i + (len(b) > len(a)) :]
    return a[i + 1 :] == b[i + 1 :] or (a[i : i + 2] == b[i : i + 2][::-1] and a[i + 2 :] == b[i + 2 :])


def expected_typos(values):
    n = Counter(v for v in values if v is not None)
    return {(a, b, n[a], n[b]) for a, b in combinations(sorted(n), 2) if one_edit_apart(a, b)}


def test_typos_match_a_comparison_of_all_pairs(spark, sf001, odd_dir):
    rng = random.Random(1)
    names = ["".join(rng.choices("abé𝄞 ", k=rng.randrange(6))) for _ in range(400)] + [None, "", "x" * 300, "x" * 301]
    got = typos.one_typo_apart(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    assert set(map(tuple, got)) == expected_typos(names) and len(got) == len(set(got)) > 300
    for folder in (sf001, odd_dir):
        names = [r[0] for r in table(spark, folder, "departements").select("nom_region").collect()]
        assert Counter(map(tuple, departments.misspelt_regions(spark, folder).collect())) == Counter(expected_typos(names))


def exceptions(rows, determinants, dependent):
    groups = defaultdict(Counter)
    for row in rows:
        groups[tuple(row[d] for d in determinants)][row[dependent]] += 1
    return sum(sum(g.values()) - max(g.values()) for g in groups.values())


def test_dependencies_match_a_check_of_every_set(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = [r.asDict() for r in table(spark, folder, "departements").collect()]
        got = departments.register_dependencies(spark, folder).collect()
        assert len(got) == len({(tuple(r.determinants), r.dependent) for r in got}) == 28
        for r in got:
            assert r.determinants == sorted(r.determinants) and r.dependent not in r.determinants
            assert r.n_exceptions == exceptions(rows, r.determinants, r.dependent) and r.holds == (r.n_exceptions == 0)
    none = dependencies.column_dependencies(spark.createDataFrame([], "b int, a string"))
    assert sorted(map(tuple, none.collect())) == [(["a"], "b", 0, True), (["b"], "a", 0, True)]


def test_every_set_of_columns_is_counted_by_itself(spark):
    """One task must not hold the combinations of all sets, so each set has its own aggregation."""
    rows = [(1, "x", None), (1, "x", None), (1, "y", 2), (None, "y", 2)]
    counts = dependencies._counts_per_set(spark.createDataFrame(rows, "a int, b string, c int"))
    assert list(counts) == [("a", "b", "c"), ("a", "b"), ("a", "c"), ("b", "c")]
    for names, counted in counts.items():
        assert {tuple(r)[:-1]: r[-1] for r in counted.collect()} == Counter(tuple(row["abc".index(c)] for c in names) for row in rows)


def test_drift_stays_within_the_allowed_ranks(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        amounts = {side: defaultdict(list) for side in ("actual", "expected")}
        for side, of in amounts.items():
            for r in table(spark, folder, f"{side}_rows").select("code_region", "amount").collect():
                of[r.code_region] += [r.amount] if r.amount is not None and math.isfinite(r.amount) else []
        got = reconciliation.amount_drift(spark, folder).collect()
        regions = {*amounts["actual"], *amounts["expected"]}
        assert Counter((r.code_region, r.percentile) for r in got) == Counter((c, p) for c in regions for p in (5, 25, 50, 75, 95))
        for r in got:
            for side, of in amounts.items():
                known, at = of[r.code_region], r[f"amount_{side}"]
                assert r[f"n_{side}"] == len(known)
                if known:
                    assert at in known
                    assert sum(x < at for x in known) <= (r.percentile + 0.1) / 100 * len(known)
                    assert sum(x <= at for x in known) >= (r.percentile - 0.1) / 100 * len(known)
                else:
                    assert at is None and r.drift is None
            assert r.drift is None or r.drift == r.amount_actual - r.amount_expected


def test_vocabulary_is_close_to_exact_sets(spark, sf001):
    weeks, n = defaultdict(set), Counter()
    for r in table(spark, sf001, "book_lines").select("value", "written_at").collect():
        day = r.written_at.astimezone(dt.timezone.utc).date()
        found = r.value.encode().split()
        weeks[day - dt.timedelta(days=day.weekday())].update(found)
        n[day - dt.timedelta(days=day.weekday())] += len(found)
    got = {r.week_start: r for r in words.weekly_vocabulary(spark, sf001).collect()}
    assert set(got) == {week for week, found in weeks.items() if found}
    for week, r in got.items():
        before = weeks.get(week - dt.timedelta(days=7), set())
        assert r.n_occurrences == n[week]
        assert abs(r.n_words_approx - len(weeks[week])) <= 0.05 * len(weeks[week])
        assert abs(r.n_shared_approx - len(weeks[week] & before)) <= 0.05 * len(weeks[week] | before)


def test_a_week_after_a_silent_one_shares_nothing(spark):
    rows = [("a b", dt.datetime(2026, 1, 11, 23)), ("b c", dt.datetime(2026, 1, 12, 1)), (" ", dt.datetime(2026, 1, 20)), ("c", dt.datetime(2026, 1, 27))]
    got = sketches.weekly_vocabulary(spark.createDataFrame(rows, "value string, written_at timestamp")).collect()
    day = lambda n: dt.date(2026, 1, n)
    assert {tuple(r) for r in got} == {(day(5), 2, 0, 2), (day(12), 2, 1, 2), (day(26), 1, 0, 1)}


def test_a_pause_of_exactly_the_limit_begins_a_delivery(spark):
    t = dt.datetime(2026, 1, 5, 10, 59, 59)
    after = [(0, 1), (3599.999999, 2), (3599.999999, 2), (7199.999999, 3), (7200, 3), (20_000, 1)]
    rows = [("/a", n, t + dt.timedelta(seconds=s)) for s, n in after] + [(None, 1, t), (None, 1, t)]
    got = deliveries.delivery_sessions(spark.createDataFrame(rows, "path string, line_no long, loaded_at timestamp")).collect()
    at = lambda s: t + dt.timedelta(seconds=s)
    assert {tuple(r) for r in got} == {
        ("/a", t, at(3599.999999), 3, 2),
        ("/a", at(7199.999999), at(7200), 2, 1),
        ("/a", at(20_000), at(20_000), 1, 1),
        (None, t, t, 2, 1),
    }


def test_equal_ranges_are_not_compared_row_by_row(spark):
    expected = spark.range(0, 20_000).selectExpr("id * 3 AS id", "hash(id) AS x")
    actual = expected.where("id NOT BETWEEN 600 AND 900").withColumn("x", reconcile.F.when(reconcile.F.col("id") == 30_000, 0).otherwise(reconcile.F.col("x")))
    digests = key_ranges.range_digests(actual, expected, "id", 300)
    assert {r.range for r in digests.where("differs").collect()} == {2, 3, 100}
    for width in (1, 10, 100_000):
        got = key_ranges.differing_key_ranges(actual, expected, "id", keys_per_range=width).collect()
        assert {tuple(r) for r in got} == {(600, 900, 101), (30_000, 30_000, 1)}


@pytest.mark.parametrize("scale", [1, 10**14])
def test_ranges_match_the_keyed_difference(spark, scale):
    rng = random.Random(scale)
    expected = [(scale * rng.randrange(-300, 300), rng.randrange(3)) for _ in range(500)]
    actual = [row if rng.random() < 0.9 else (row[0], 5) for row in expected] + expected[:50] + [(None, 1)]
    a, e = (spark.createDataFrame(rows, "row_id long, x int") for rows in (actual, expected))
    differing = {r.row_id for r in reconcile.keyed_table_diff(a, e).where("status != 'ambiguous'").collect() if r.row_id is not None}
    sides = [defaultdict(set), defaultdict(set)]
    for side, rows in zip(sides, (actual, expected)):
        for i, x in rows:
            side[i].add(x)
    ids = sorted(i for i in {*sides[0], *sides[1]} if i is not None)
    runs = []
    for i in ids:
        differs = sides[0][i] != sides[1][i]
        assert differs or i not in differing
        if differs and runs and runs[-1]:
            runs[-1].append(i)
        else:
            runs.append([i] if differs else [])
    for both in ((a, e), (e, a)):
        got = key_ranges.differing_key_ranges(*both, keys_per_range=7).collect()
        assert {tuple(r) for r in got} == {(r[0], r[-1], len(r)) for r in runs if r}
    assert key_ranges.differing_key_ranges(a.limit(0), e.limit(0)).isEmpty()


def test_pairs_match_a_comparison_of_all_rows(spark):
    rng = random.Random(3)
    expected = {(i, *(rng.randrange(3) or None for _ in range(5))) for i in range(150)}
    actual = {(i + rng.randrange(2), *(v if rng.random() < 0.8 else 9 for v in row)) for i, *row in expected}
    schema = "row_id long, " + ", ".join(f"{c} int" for c in "abcde")
    u, m = sorted(actual - expected, key=repr), sorted(expected - actual, key=repr)
    likeness = {(x, y): sum(a == b for a, b in zip(x[1:], y[1:])) for x in u for y in m}

    def best(row, side):
        scores = sorted(((n, pair) for pair, n in likeness.items() if pair[side] == row and n >= 3), key=lambda s: -s[0])
        return scores[0][1] if scores and (len(scores) == 1 or scores[1][0] < scores[0][0]) else None

    pairs = {best(x, 0) for x in u} & {best(y, 1) for y in m} - {None}
    got = row_pairs.changed_row_pairs(spark.createDataFrame(list(actual), schema), spark.createDataFrame(list(expected), schema)).collect()
    wanted = Counter((y[0], x[0], tuple(c for c, a, b in zip("abcde", x[1:], y[1:]) if a != b)) for x, y in pairs)
    assert Counter((r.expected_row_id, r.actual_row_id, tuple(r.changed_columns)) for r in got) == wanted and len(pairs) > 3
