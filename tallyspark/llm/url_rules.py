"""Allow and block rules for urls, joined by one sorted sweep.

A rule names a host, with all its subdomains, and the start of a path. Written
with the host's labels in reverse (``net.example./en/``), every rule becomes an
interval of keys: those that start with it. A url is looked up once for each
of its parent hosts that a rule could name. Rules and urls are cut into ranges
of keys and sorted. A sweep then keeps a stack of the rules that are open at
the current key, the innermost on top, and never holds more than that.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RANGE_KEY_CHARS, _SAMPLES_PER_RANGE = 200, 20


def url_host(url: Column) -> Column:
    """The host between ``://`` and the path, lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."), path)


def _ranges(splits: list[str], prefix: str) -> range:
    """The key ranges that hold a key starting with ``prefix``."""
    last = bisect_left(splits, prefix + chr(0x10FFFF))
    while last < len(splits) and splits[last].startswith(prefix):
        last += 1
    return range(bisect_right(splits, prefix), last + 1)


def _sample(lookups: DataFrame, size: int) -> DataFrame:
    """About ``size`` keys, however many tasks read them: those of rows with a small enough hash."""
    share = min(1.0, size / max(1, lookups.count()))
    draw = F.shiftrightunsigned(F.xxhash64("host", "path", "key"), 11)
    return lookups.where(draw <= int(share * (1 << 53))).select(F.substring("key", 1, _RANGE_KEY_CHARS).alias("key"))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, open_rules = None, []
    for batch in batches:
        found = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != part:
                part, open_rules = row[0], []
            key, host, path, rule, verdict = row[1:]
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, rule, verdict))
            elif open_rules:
                found.append((host, path, *open_rules[-1][1:]))
        columns = zip(*found) if found else [[]] * 4
        yield pa.record_batch([pa.array(c, pa.string()) for c in columns], ["host", "path", "rule", "verdict"])


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``(row, host, path, rule, verdict)`` with each whole input row as ``row``.

    ``rules`` has columns ``rule`` (host and path, like ``example.net/en/``) and
    ``verdict``. The longest rule that fits wins; of equally long ones that with
    the longer host. If a rule is given twice, its alphabetically last verdict
    holds. Urls without a rule, null ones among them, get ``default``.

    Distinct urls are judged once, so a url that fills much of the table costs
    one lookup. The ranges' limits come from a sample of keys; they even out the
    work and have no part in the result.
    """
    spark = urls.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parsed = urls.select(F.struct("*").alias("row"), F.col(url_col).alias("url")).select(
        "row", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    labels = F.split(F.substring_index("rule", "/", 1), r"\.")
    rules = rules.where(F.col("rule").isNotNull() & F.col("verdict").isNotNull()).distinct()
    rules = rules.select(
        _key(labels, F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")).alias("key"),
        "rule",
        "verdict",
        F.size(labels).alias("depth"),
    )
    deepest = rules.agg(F.max("depth")).first()[0] or 0
    own = F.split("host", r"\.")
    depths = F.sequence(F.lit(1), F.least(F.size(own), F.lit(max(1, deepest))))
    lookups = (
        parsed.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.transform(depths, lambda n: _key(F.slice(own, -n, n), F.col("path")))).alias("key"))
    )
    sample = sorted(row.key for row in _sample(lookups, parts * _SAMPLES_PER_RANGE).collect())
    splits = sorted(set(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))

    range_of = F.arrow_udf(lambda keys: pa.array([bisect_right(splits, k.as_py()) for k in keys], pa.int32()), "int")
    ranges_of = F.arrow_udf(
        lambda keys: pa.array([list(_ranges(splits, k.as_py())) for k in keys], pa.list_(pa.int32())), "array<int>"
    )
    no_text = F.lit(None).cast("string")
    events = lookups.select(range_of("key").alias("part"), "key", "host", "path", no_text.alias("rule"), no_text.alias("verdict"))
    events = events.unionByName(
        rules.select(F.explode(ranges_of("key")).alias("part"), "key", no_text.alias("host"), no_text.alias("path"), "rule", "verdict")
    )
    fits = (
        events.repartition(parts, "part")
        .sortWithinPartitions("part", "key", F.col("rule").isNull(), "verdict")
        .mapInArrow(_sweep, "host string, path string, rule string, verdict string")
    )
    length = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)))
    best = fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), length).alias("best"))
    return parsed.join(best, ["host", "path"], "left").select(
        "row", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
