"""Groups of differing rows against a plain count, on made-up rows."""

from itertools import product

from pyspark.sql import functions as F

from tallyspark.operators.hotspots import difference_hotspots


def test_every_combination_is_counted(spark):
    rows = [(i, None if i % 5 == 0 else f"r{i % 3}", [None, [], ["x"], ["x", "y", "x"], ["y", None]][i % 5]) for i in range(60)]
    rows += [rows[3]] * 2
    actual = [r for r in rows if r[0] % 7 and r[0] < 50] + [(99, "r1", ["z"])]
    a, e = (spark.createDataFrame(x, "id int, region string, tags array<string>") for x in (actual, rows))
    tags = F.when(F.size("tags") > 0, F.array_distinct("tags")).otherwise(F.array(F.lit(None).cast("string")))
    got = difference_hotspots(a, e, {"region": F.array("region"), "tag": tags}).collect()
    expected = {}
    for i, region, own in rows:
        for by_region, tag in product([None, "region"], [None, *({("tag", t) for t in own} if own else {("tag", None)})]):
            key = ",".join(filter(None, [by_region, tag and "tag"])), by_region and region, tag and tag[1]
            n, off = expected.get(key, (0, 0))
            expected[key] = n + 1, off + (i % 7 == 0 or i >= 50)
    assert {(r.grouped_by, r.region, r.tag): (r.n_rows, r.n_differing) for r in got} == expected and len(got) == len(expected)
    n, off = expected["", None, None]
    assert all(abs(r.lift - r.n_differing / r.n_rows * n / off) < 1e-9 for r in got)
    assert {r.lift for r in difference_hotspots(e, e, {"region": F.array("region")}).collect()} == {None}
    assert difference_hotspots(a, e.limit(0), {"region": F.array("region")}).isEmpty()
