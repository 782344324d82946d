"""Two versions of made-up files, merged and taken apart again."""

import random

import pytest

from tallyspark.operators import revisions


def largest(old, new):
    """The length of the largest common subsequence, by the usual table."""
    row = [0] * (len(new) + 1)
    for a in old:
        above, row = row, [0]
        for j, b in enumerate(new):
            row.append(above[j] + 1 if a == b else max(above[j + 1], row[j]))
    return row[-1]


def edited(rng, lines):
    """The lines with some dropped, some new and a passage moved."""
    lines = [x for line in lines for x in ([line], [], [line, f"new {rng.random()}"])[rng.choices((0, 1, 2), (8, 1, 1))[0]]]
    at = rng.randrange(len(lines) + 1)
    passage, lines = lines[at : at + 5], lines[:at] + lines[at + 5 :]
    to = rng.randrange(len(lines) + 1)
    return lines[:to] + passage + lines[to:]


@pytest.mark.parametrize("table_bytes", [1 << 26, 4])
def test_common_lines_are_as_many_as_possible(monkeypatch, table_bytes):
    monkeypatch.setattr(revisions, "_TABLE_BYTES", table_bytes)
    rng = random.Random(table_bytes)
    for _ in range(300):
        old, new = (["".join(rng.choices("abc", k=rng.choice([1, 1, 3]))) for _ in range(rng.randrange(30))] for _ in range(2))
        pairs = revisions.common_lines(old, new)
        assert all(old[i] == new[j] for i, j in pairs) and len(pairs) == largest(old, new)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("block", [50, 4096])
def test_versions_are_rebuilt_from_the_merged_lines(spark, block):
    rng = random.Random(5)
    line = lambda: rng.choice(["", "", "the same", None]) if rng.random() < 0.1 else f"line {rng.randrange(10**6)}"
    old = {f"/{i}": [line() for _ in range(n)] for i, n in enumerate([1, 10, 700, 1500, 60, 40])} | {None: ["x", "y"]}
    new = {path: edited(rng, lines) for path, lines in old.items()} | {"/4": [], "/new": ["a", "b"], None: ["y", "x", "x"]}
    old["/5"], new["/5"] = ["again"] * 300, ["again"] * 200
    tables = []
    for version in (old, new):
        rows = [(path, i // 7, i, text) for path, lines in version.items() for i, text in enumerate(lines)]
        rng.shuffle(rows)
        tables.append(spark.createDataFrame(rows, "path string, page int, line int, value string"))
    got = revisions.text_revisions(*tables, order=["page", "line"], block=block).collect()
    for path in old.keys() | new.keys():
        merged = sorted((r for r in got if r.path == path), key=lambda r: r.position)
        before, after = old.get(path, []), new.get(path, [])
        assert [r.position for r in merged] == list(range(1, len(merged) + 1))
        assert [r.value for r in merged if r.change != "added"] == before
        assert [r.value for r in merged if r.change != "removed"] == after
        assert sum(r.change == "kept" for r in merged) >= 0.99 * largest(before, after)
    assert revisions.text_revisions(*(t.limit(0) for t in tables), order=["page", "line"]).isEmpty()
