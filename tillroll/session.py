"""Session settings and the shared work folder.

The library never creates a SparkSession; callers pass their own. This module
holds the settings the jobs are tuned for and finds the shared folder that
outputs, staging copies and checkpoints go to.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins with
# runtime sizes, splits skewed join partitions and merges small shuffle output
# towards the advisory size; scans read splits of the same size. Streaming state
# lives in RocksDB, off the JVM heap, so large state spills to disk. On a large
# cluster set spark.sql.shuffle.partitions high (input bytes / 256 MB) and let
# adaptive execution merge what turns out small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

WORK_SUBDIR = "tillroll"


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is created and registered as the checkpoint folder.
    On a cluster the setting must be present: a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="tillroll-")
        sc.setCheckpointDir(_LOCAL_DIRS[app])
    return _LOCAL_DIRS[app]


# Local-mode fallback folders, one per Spark application.
_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder, e.g. ``work_dir(spark, "marts")``."""
    return "/".join([shared_dir(spark), WORK_SUBDIR, *parts])


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The default output folder of ``job`` run over ``data_dir``.

    Different input folders get different output folders, so runs over
    different data never overwrite each other.
    """
    name = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_dir(spark, job, f"{name}-{tag}")
