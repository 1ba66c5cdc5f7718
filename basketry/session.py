"""Session set-up and the two ways a job keeps an intermediate result.

``keep`` caches a frame that several later stages read; if an executor is lost,
Spark rebuilds the lost blocks from the (short) lineage.  ``freeze`` writes a
reliable checkpoint into the cluster's shared checkpoint folder and cuts the
lineage, for results that are expensive to rebuild or whose row order and ids
must never be recomputed differently (the global row index, mined itemsets).
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Frames of at most this many rows may be broadcast after they are counted: rule, itemset and
# vocabulary rows are small (a few item names and doubles), so the bound keeps a broadcast to tens of MB.
BROADCAST_ROW_LIMIT = 500_000


def build_session(app_name: str = "basketry", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE stays on so that shuffle partitions are coalesced and skewed join
    partitions split at run time; the session time zone is UTC, although all
    timestamps here are zone-less.  ``master`` and extra ``conf`` pass straight
    through, so a cluster submit can leave them unset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoints this session writes are deleted by Spark once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that one is
    always used.  Only a local-mode session without the setting (a laptop or a
    test) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="basketry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for job output."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/out-{name}-{uuid.uuid4().hex[:12]}"


def keep(df: DataFrame) -> DataFrame:
    """Cache a frame that several stages read; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a frame as a reliable checkpoint and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
