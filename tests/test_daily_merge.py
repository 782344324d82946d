"""The daily merge counts each day once, however often and when it is merged.

The rows, texts and files built here are made up for the tests.
"""

import datetime as dt
import os

from tallyspark.jobs import daily_merge as dm

D1, D2, D3 = dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 7)


def _at(day, hour):
    return dt.datetime.combine(day, dt.time(hour))


ROWS = [
    (1, "/a", 1, "un deux", _at(D1, 1), _at(D1, 2)),
    (2, "/a", 2, "deux trois", _at(D1, 3), _at(D1, 23)),
    (3, "/b", 1, "un", _at(D1, 22), _at(D2, 0)),
    (4, "/b", 2, "quatre  un", _at(D2, 1), _at(D3, 5)),
]


def _counts(df):
    return {r.word: (r["count"], r.last_day) for r in df.collect()}


def test_utc_day_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 1, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(dm.utc_day("t").alias("d")).collect()[0].d == D1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
