"""Streaming counts and averages survive stops and restarts: files arrive in
two rounds, the query is stopped in between, and the final table equals the
batch result over everything.

The rows, texts and files built here are made up for the tests.
"""

import datetime as dt
import os
from tallyspark.operators.register_checks import region_average

T0 = dt.datetime(2026, 1, 5, 10, 0)


def _line(i, text, written, loaded):
    return (i, f"/f{i % 3}", i, text, written, loaded)


def _deliver(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_a_replayed_batch_does_not_change_the_table(spark, scratch):
    from tallyspark.streaming.changelog import ChangelogSink, read_current

    out = os.path.join(scratch, "out")
    sink = ChangelogSink(out, ["word"], ["count"], compact_every=1)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long")
    second = spark.createDataFrame([("a", 3)], "word string, count long")
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)  # the same batch written again after a failure
    got = {r.word: r["count"] for r in read_current(spark, out, ["word"], ["count"]).collect()}
    assert got == {"a": 3, "b": 2}


def test_a_half_written_snapshot_loses_no_key(spark, scratch):
    """A writer that died left a snapshot with one key and no completion mark."""
    from tallyspark.streaming.changelog import ChangelogSink, read_current

    out = os.path.join(scratch, "out")
    sink = ChangelogSink(out, ["word"], ["count"], compact_every=2)
    batches = [spark.createDataFrame([(w, i)], "word string, count long") for i, w in enumerate("abcd")]
    for i, batch in enumerate(batches[:2]):
        sink(batch, i)
    partial = os.path.join(out, "_snapshots", "upto=2", "attempt=dead")
    batches[0].write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partial)
    assert "_SUCCESS" not in os.listdir(partial)
    current = lambda: {r.word: r["count"] for r in read_current(spark, out, ["word"], ["count"]).collect()}
    assert current() == {"a": 0, "b": 1}
    sink(batches[2], 2)
    sink(batches[2], 2)
    sink(batches[3], 3)
    assert current() == {"a": 0, "b": 1, "c": 2, "d": 3}
