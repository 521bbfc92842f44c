"""Session helpers: where jobs keep their intermediate and output tables.

Jobs that write (loads, quarantines, streaming state) or cut lineage put
their files under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Each run gets its own sub-folder so
runs never overwrite each other.  Only a local-mode session without the
setting gets a private folder on the driver's disk; on a cluster the
setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (set from ``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # In local mode the driver's disk is the whole cluster.
        configured = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute a frame once and go on from its copy under the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_settings(input_bytes: int, total_cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores``.

    Shuffle partitions are sized so each holds about ``partition_bytes``
    (and at least two per core); adaptive execution then coalesces small
    partitions and splits skewed join partitions at run time.  Streaming
    state lives in RocksDB so the per-event de-duplication state can exceed
    executor memory.  Apply when building the session, e.g.
    ``SparkSession.builder.config(map=recommended_settings(...))``.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
