"""Reconciliation, rounding, rendering and ordering on small tables built
here, including nulls, NaN, -0.0, arrays and repeated rows.

The rows, texts and files built here are made up for the tests.
"""

import decimal
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.functions.rounding import round_numeric
from tallyspark.functions.rows import render_row
from tallyspark.operators import ordering
from tallyspark.operators import reconcile as rc

SCHEMA = "id long, x double, s string, tags array<string>"


def _df(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def _counts(df):
    r = rc.diff_counts(*df).collect()[0] if isinstance(df, tuple) else None
    return (r.n_unexpected, r.n_missing, r.is_equal)


def test_sets_ignore_duplicates_order_and_null_nan_zero_signs(spark):
    a = _df(spark, [(1, 1.0, None, ["a"]), (1, 1.0, None, ["a"]), (None, float("nan"), "z", None), (2, -0.0, "", [])])
    e = _df(spark, [(2, 0.0, "", []), (None, float("nan"), "z", None), (1, 1.0, None, ["a"])])
    assert _counts((a, e)) == (0, 0, True)
    assert rc.table_diff(a, e).count() == 0
    assert rc.checksum_compare(a, e).collect()[0].equal


def test_empty_tables_are_equal(spark):
    a, e = _df(spark, []), _df(spark, [])
    assert _counts((a, e)) == (0, 0, True)
    assert rc.table_diff(a, e).count() == 0
    assert rc.diff_report(a, e).count() == 0


def test_table_diff_sides_and_columns_by_name(spark):
    a = _df(spark, [(1, 1.0, "x", ["a", "b"]), (2, 2.0, "y", ["b"]), (3, 3.0, "Z", None)])
    e = spark.createDataFrame(
        [(["a", "b"], "x", 1.0, 1), (["b", "a"], "y", 2.0, 2), (None, "z", 3.0, 3)],
        "tags array<string>, s string, x double, id long",
    )
    d = rc.table_diff(a, e)
    assert d.columns == ["side", "id", "s", "tags", "x"]
    got = sorted((r.side, r.id, r.s) for r in d.collect())
    assert got == [("missing", 2, "y"), ("missing", 3, "z"), ("unexpected", 2, "y"), ("unexpected", 3, "Z")]
    assert sorted(r.id for r in rc.unexpected_rows(a, e).collect()) == [2, 3]
    assert sorted(r.id for r in rc.missing_rows(a, e).collect()) == [2, 3]


def test_mismatched_columns_are_rejected(spark):
    a = _df(spark, [(1, 1.0, "x", ["a"])])
    with pytest.raises(ValueError):
        rc.table_diff(a, a.drop("s"))
    m = spark.createDataFrame([(1, {"k": 1})], "id long, m map<string,int>")
    with pytest.raises(ValueError):
        rc.table_diff(m, m)
    text = spark.createDataFrame([("2A",)], "v string")
    number = spark.createDataFrame([(2,)], "v int")
    with pytest.raises(ValueError):
        rc.table_diff(text, number)
    sided = spark.createDataFrame([("x",)], "side string")
    with pytest.raises(ValueError):
        rc.table_diff(sided, sided)


def test_int_and_long_compare_equal(spark):
    a = spark.createDataFrame([(1,)], "v int")
    e = spark.createDataFrame([(1,)], "v long")
    assert _counts((a, e)) == (0, 0, True)
    assert rc.checksum_compare(a, e).collect()[0].equal


def test_rounded_comparison(spark):
    def pair(x, y):
        return _df(spark, [(1, x, "s", None)]), _df(spark, [(1, y, "s", None)])

    assert rc.diff_counts_approx(*pair(1.231, 1.234), scale=2).collect()[0].is_equal
    assert not rc.diff_counts_approx(*pair(1.2349, 1.2351), scale=2).collect()[0].is_equal
    d = rc.table_diff_approx(*pair(1.2349, 1.2351), scale=2).collect()
    assert sorted((r.side, r.x) for r in d) == [("missing", 1.24), ("unexpected", 1.23)]


def _half_up(x, scale):
    return float(decimal.Decimal(repr(x)).quantize(decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.floats(min_value=-1e6, max_value=1e6)
        | st.integers(-10**7, 10**7).map(lambda i: i / 1000)
        | st.just(float("nan")),
        min_size=1,
        max_size=40,
    )
)
def test_round_numeric_is_half_up_on_shortest_text(spark, values):
    values = values + [250.425, -0.125, 1.005, 0.0, -0.0]
    df = spark.createDataFrame([(i, v, 7) for i, v in enumerate(values)], "i long, v double, n int")
    got = {r.i: (r.v, r.n) for r in round_numeric(df, 2).collect()}
    for i, v in enumerate(values):
        r, n = got[i]
        assert n == 7
        if math.isnan(v):
            assert math.isnan(r)
        else:
            assert r == _half_up(v, 2)


def test_round_numeric_keeps_types_and_names(spark):
    df = spark.createDataFrame([(1, 0.125, 0.5, "t")], "id long, d double, f float, s string")
    out = round_numeric(df, 2)
    assert out.schema == df.schema
    assert round_numeric(spark.createDataFrame([(1234,)], "n long"), -2).collect()[0].n == 1200


def test_render_rows_writes_null(spark):
    df = spark.createDataFrame([(1, None), (2, "a,b")], "a long, b string")
    assert [r[0] for r in df.select(render_row(df)).collect()] == ["[1,null]", "[2,a,b]"]


def test_diff_report_counts_all_and_lists_twenty_smallest(spark):
    a = spark.createDataFrame([(i, f"v{i:03d}") for i in range(100)], "id long, s string")
    e = spark.createDataFrame([(0, "v000")], "id long, s string")
    rows = {r.side: r for r in rc.diff_report(a, e, n=20).collect()}
    assert set(rows) == {"unexpected"}
    assert rows["unexpected"].n_rows == 99
    listed = rows["unexpected"].examples.split(" ; ")
    assert listed == sorted(f"[{i},v{i:03d}]" for i in range(1, 100))[:20]


def test_keyed_diff_statuses_and_changed_columns(spark):
    a = _df(spark, [
        (1, 1.0, "same", ["t"]),
        (2, 2.0, "changed", ["t"]),
        (3, 3.0, "only actual", None),
        (5, 5.0, "v1", None), (5, 5.5, "v2", None),
        (6, float("nan"), None, []), (6, float("nan"), None, []),
    ])
    e = _df(spark, [
        (1, 1.0, "same", ["t"]),
        (2, 2.5, "CHANGED", ["t"]),
        (4, 4.0, "only expected", None),
        (5, 5.0, "v1", None),
        (6, float("nan"), None, []),
    ])
    got = {r.id: (r.status, r.changed_columns) for r in rc.keyed_table_diff(a, e, key="id").collect()}
    assert got == {
        2: ("changed", ["s", "x"]),
        3: ("added", None),
        4: ("missing", None),
        5: ("ambiguous", None),
    }
    mm = {r.column_name: (r.n_mismatched, r.n_matched) for r in rc.column_mismatch_counts(a, e, key="id").collect()}
    assert mm == {"s": (1, 3), "tags": (0, 3), "x": (1, 3)}


def test_copy_count_diff(spark):
    a = _df(spark, [(1, 1.0, "a", None), (1, 1.0, "a", None), (2, 2.0, "b", None)])
    e = _df(spark, [(1, 1.0, "a", None), (2, 2.0, "b", None), (3, 3.0, "c", None)])
    got = sorted((r.id, r.n_actual, r.n_expected) for r in rc.copy_count_diff(a, e).collect())
    assert got == [(1, 2, 1), (3, 0, 1)]


def test_checksum_catches_moved_nulls_and_counts_distinct(spark):
    a = spark.createDataFrame([(None, "x"), ("x", None), ("x", None)], "p string, q string")
    e = spark.createDataFrame([("x", None), (None, None)], "p string, q string")
    r = rc.checksum_compare(a, e).collect()[0]
    assert (r.equal, r.n_distinct_actual, r.n_distinct_expected) == (False, 2, 2)
    arrays_a = spark.createDataFrame([(["a", None],), ([None],)], "t array<string>")
    arrays_e = spark.createDataFrame([(["a"],), ([],)], "t array<string>")
    assert not rc.checksum_compare(arrays_a, arrays_e).collect()[0].equal


def _sort_key(row):
    def k(v):
        if v is None:
            return (0,)
        if isinstance(v, float):
            return (1, 1, 0.0) if math.isnan(v) else (1, 0, v + 0.0)
        if isinstance(v, list):
            return (1, [k(x) for x in v])
        if isinstance(v, str):
            return (1, v.encode("utf-8"))
        return (1, v)

    return [k(v) for v in row]


def test_positions_follow_the_total_order(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        x = rng.choice([None, float("nan"), -0.0, 0.0, 1.5, -2.0, float(rng.randint(-5, 5))])
        s = rng.choice([None, "", "a", "B", "é", "ab"])
        tags = rng.choice([None, [], ["a"], ["a", "b"], ["b"]])
        rows.append((i, x, s, tags))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = ordering.with_positions(df, num_partitions=4).collect()
    assert sorted(r.position for r in out) == list(range(1, 401))
    by_position = [r for r in sorted(out, key=lambda r: r.position)]
    cols = sorted(["id", "x", "s", "tags"])
    keys = [_sort_key([r[c] for c in cols]) for r in by_position]
    assert keys == sorted(keys)
    preview = ordering.preview_rows(df, 20).collect()
    assert [(r.position, r.id) for r in preview] == [(r.position, r.id) for r in by_position[:20]]


def test_positions_with_a_large_group_of_identical_rows(spark):
    from pyspark.sql import functions as F

    rows = [(7, 1.0, "same", ["x"])] * 300 + [(i, float(i), "other", None) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    out = ordering.with_positions(df, num_partitions=4)
    got = out.collect()
    assert sorted(r.position for r in got) == list(range(1, 401))
    keys = [_sort_key([r[c] for c in ["id", "s", "tags", "x"]]) for r in sorted(got, key=lambda r: r.position)]
    assert keys == sorted(keys)
    # The copies are cut into several ranges rather than all sent to one.
    spread_over = out.where(F.col("s") == "same").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread_over > 1


def test_positions_do_not_depend_on_a_reused_shuffle(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(10**6), float(i), "s", None) for i in range(20_000)]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        out = ordering.with_positions(spark.createDataFrame(rows, SCHEMA).repartition(7), num_partitions=5).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    ordered = sorted(out, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 20_001))
    assert [r.id for r in ordered] == sorted(r[0] for r in rows)
