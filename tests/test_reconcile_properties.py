"""The reconciliation operators against a plain-Python brute force on
generated tables with nulls, NaN, -0.0, arrays and repeated rows.

The rows, texts and files built here are made up for the tests.
"""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators import reconcile as rc

SCHEMA = "k long, x double, s string, t array<string>"

values = st.tuples(
    st.integers(0, 3),
    st.sampled_from([None, 0.0, -0.0, 1.5, float("nan")]),
    st.sampled_from([None, "", "a", "A"]),
    st.sampled_from([None, [], ["a"], ["a", None], ["b", "a"]]),
)
tables = st.lists(values, max_size=12)


def _key(row):
    """A hashable form in which the values compare the way the operators do."""
    k, x, s, t = row
    if isinstance(x, float):
        x = "NaN" if math.isnan(x) else x + 0.0
    return (k, x, s, None if t is None else tuple(t))


def _rows(df):
    return [_key((r.k, r.x, r.s, r.t)) for r in df.collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables, tables)
def test_set_and_count_operators_match_brute_force(spark, a_rows, e_rows):
    a = spark.createDataFrame(a_rows, SCHEMA)
    e = spark.createDataFrame(e_rows, SCHEMA)
    ka, ke = Counter(map(_key, a_rows)), Counter(map(_key, e_rows))
    only_a, only_e = set(ka) - set(ke), set(ke) - set(ka)

    diff = rc.table_diff(a, e).collect()
    assert Counter((r.side, _key((r.k, r.x, r.s, r.t))) for r in diff) == Counter(
        [("unexpected", x) for x in only_a] + [("missing", x) for x in only_e]
    )
    counts = rc.diff_counts(a, e).collect()[0]
    assert (counts.n_unexpected, counts.n_missing, counts.is_equal) == (
        len(only_a), len(only_e), not only_a and not only_e,
    )
    copies = {
        _key((r.k, r.x, r.s, r.t)): (r.n_actual, r.n_expected)
        for r in rc.copy_count_diff(a, e).collect()
    }
    assert copies == {x: (ka[x], ke[x]) for x in set(ka) | set(ke) if ka[x] != ke[x]}
    check = rc.checksum_compare(a, e).collect()[0]
    assert (check.equal, check.n_distinct_actual, check.n_distinct_expected) == (
        set(ka) == set(ke), len(ka), len(ke),
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables, tables)
def test_keyed_diff_matches_brute_force(spark, a_rows, e_rows):
    a = spark.createDataFrame(a_rows, SCHEMA)
    e = spark.createDataFrame(e_rows, SCHEMA)
    da, de = set(map(_key, a_rows)), set(map(_key, e_rows))
    expected = {}
    for k in {r[0] for r in da | de}:
        va = [r for r in da if r[0] == k]
        ve = [r for r in de if r[0] == k]
        if len(va) >= 2 or len(ve) >= 2:
            expected[k] = ("ambiguous", None)
        elif not ve:
            expected[k] = ("added", None)
        elif not va:
            expected[k] = ("missing", None)
        else:
            names = ["x", "s", "t"]
            changed = [n for n, p, q in zip(names, va[0][1:], ve[0][1:]) if p != q]
            if changed:
                expected[k] = ("changed", sorted(changed))
    got = {r.k: (r.status, r.changed_columns) for r in rc.keyed_table_diff(a, e, key="k").collect()}
    assert got == expected
