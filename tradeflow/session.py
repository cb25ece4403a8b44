"""Session settings and the shared working folder for written results."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a tradeflow job wants on any cluster: adaptive execution re-plans
# joins from measured sizes and splits skewed shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (first deliveries per trade id, window counts) lives in
    # RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tradeflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write results, stream checkpoints or cut lineage put them under
    this folder so that every executor and a restarted driver can reach them.
    It comes from ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``;
    a job refuses to run without one rather than fall back to a local folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) read the setting.
        sc = None
    if sc is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    else:
        root = sc.getCheckpointDir()
        if not root:
            root = sc.getConf().get("spark.checkpoint.dir", None)
            if root:
                sc.setCheckpointDir(root)
                root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "tradeflow writes results and stream checkpoints beneath it")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tradeflow-runs/{label}-{uuid.uuid4().hex[:12]}"
