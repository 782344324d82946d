"""An exactly-once, always-current result table for streaming aggregations.

Spark's file sink accepts only append mode, while a running count or mean is
updated in place. ``ChangelogSink`` is a ``foreachBatch`` target for an
``update``-mode query: every micro-batch writes the keys it updated, with
their new values, to a new folder ``batch_id=<n>/attempt=<id>``. A batch that
is replayed after a failure is written again, with the same rows, into a
second attempt folder of the same batch; since a reader keeps the row with the
highest batch id per key, identical copies change nothing, and nothing is lost
or counted twice. The query checkpoint records how far the stream got.
``read_current`` returns the table as of the last committed batch: the latest
row per key. Nothing is ever overwritten or deleted.

Every ``compact_every`` batches the sink also folds the log into a snapshot,
``_snapshots/upto=<n>/attempt=<id>`` (folders starting with ``_`` are
invisible to readers of the log itself). A reader then combines the newest
complete snapshot with the batches after it, so the cost of a read stays bounded
however long the stream runs.

``CountLog`` does the same for plain counts, without running totals: each
micro-batch writes the counts of its own rows, and ``read_totals`` adds them up.
A batch then costs what its rows cost, however many keys came before, and Spark
keeps no state for them. Such a log has a column ``added``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.parquet import hadoop_path


def _snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}/_snapshots"


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, str] | None:
    """The batch id and folder of the newest complete snapshot, if there is one.

    Only folders that Spark has marked as complete count; a writer that died
    leaves one without the mark. ``before`` limits the search to older batches.
    """
    fs, pattern = hadoop_path(spark, f"{_snapshot_root(path)}/upto=*/attempt=*/_SUCCESS")
    folders = [status.getPath().getParent() for status in fs.globStatus(pattern) or []]
    found = [(int(folder.getParent().getName().partition("=")[2]), folder.toString()) for folder in folders]
    return max((f for f in found if before is None or f[0] < before), default=None)


def read_current(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], before: int | None = None
) -> DataFrame:
    """The latest values of every key in a changelog folder.

    Keys may be null; a null key is a key of its own. ``max_by`` is a partial
    aggregate, so a key updated in very many batches is combined map-side.
    ``before`` leaves out snapshots of that batch and later ones.
    """
    log = spark.read.parquet(path).select(*keys, *values, "batch_id")
    snapshot = latest_snapshot(spark, path, before)
    if snapshot:
        upto, folder = snapshot
        log = log.where(F.col("batch_id") > upto).unionByName(
            spark.read.parquet(folder).select(*keys, *values, F.lit(upto).cast("int").alias("batch_id"))
        )
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__latest")
    )
    return latest.select(*keys, *[F.col(f"__latest.{v}").alias(v) for v in values])


class ChangelogSink:
    """``foreachBatch`` function writing each batch's updated rows, and a
    snapshot of the whole table every ``compact_every`` batches."""

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        values: Sequence[str],
        compact_every: int = 50,
    ):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            spark = batch.sparkSession
            current = read_current(spark, self.path, self.keys, self.values, before=batch_id)
            current.write.parquet(f"{_snapshot_root(self.path)}/upto={batch_id}/attempt={attempt}")


def has_running_totals(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a log that ``ChangelogSink`` began."""
    fs, pattern = hadoop_path(spark, f"{path.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS")
    return bool(fs.globStatus(pattern)) and "added" not in spark.read.parquet(path).columns


def read_totals(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """``keys..., count``: the sums over all batches of a ``CountLog``.

    Of a batch written more than once, one complete attempt counts. ``before``
    leaves out snapshots of that batch and later ones.
    """
    upto, snapshot = latest_snapshot(spark, path, before) or (-1, None)
    fs, pattern = hadoop_path(spark, f"{path.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS")
    attempts = [status.getPath().getParent() for status in fs.globStatus(pattern) or []]
    batches = {int(a.getParent().getName().partition("=")[2]): a.toString() for a in attempts}
    folders = [folder for batch_id, folder in batches.items() if batch_id > upto]
    added = spark.read.parquet(*folders, *([snapshot] if snapshot else []))
    return added.groupBy(*keys).agg(F.sum("added").alias("count"))


class CountLog:
    """``foreachBatch`` function writing what each batch adds to the counts, and
    a snapshot of all counts every ``compact_every`` batches.

    ``counts`` turns the rows of a batch into ``keys..., count``.
    """

    def __init__(self, path: str, keys: Sequence[str], counts: Callable[[DataFrame], DataFrame], compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.counts = counts
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        added = self.counts(batch).select(*self.keys, F.col("count").alias("added"))
        added.write.parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            totals = read_totals(batch.sparkSession, self.path, self.keys, before=batch_id)
            totals.withColumnRenamed("count", "added").write.parquet(
                f"{_snapshot_root(self.path)}/upto={batch_id}/attempt={attempt}"
            )
