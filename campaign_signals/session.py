"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings for a session that runs the library: UTC display of timestamps,
# adaptive execution (coalescing, skew-join splitting, rebalanced writes) and
# no web UI. On a large cluster also set spark.sql.shuffle.partitions high
# (thousands) and let adaptive execution coalesce toward the advisory size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (weekly figures, seen payload ids) lives in RocksDB on local
    # disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "campaign-signals", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; extra settings override it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints and staged batches there: it is reachable from every
    executor and survives the loss of any one of them. A session that runs in a
    single process needs no setting: it gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and context.master.startswith("local") and not context.master.startswith("local-cluster"):
            path = tempfile.mkdtemp(prefix="checkpoints-")
        if not path:
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(path)
    return context.getCheckpointDir().rstrip("/")
