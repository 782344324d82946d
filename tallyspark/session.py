"""Session helpers shared by the command-line jobs and the streaming queries."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tallyspark", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on, UTC session
    time and the RocksDB state store for streaming state.

    The master is left to ``spark-submit`` unless given explicitly.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the context (``SparkContext.setCheckpointDir``) or from the
    ``spark.checkpoint.dir`` setting. Jobs that need scratch space make their
    own sub-folder inside it, so it must be a folder every executor can reach.
    Only a local-mode session with neither set gets a fresh folder of its own;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a shared folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder path of the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tallyspark/{name}-{uuid.uuid4().hex}"
