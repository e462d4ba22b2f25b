"""Session settings and the shared work folder.

The library never changes a running session's settings on its own. ``recommended_conf``
lists what the jobs are tuned for; pass it to ``SparkSession.builder`` when you own
the session.

Work that must survive a lost executor (lineage cuts, stream checkpoints, written
reports of the jobs) lives under the folder the cluster names in
``spark.checkpoint.dir``. ``work_dir`` makes a fresh sub-folder there for each run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024) -> int:
    """Shuffle partitions so the largest shuffle (about the input size) gets
    ``target_bytes`` per partition; at least 200. For 100 TB of input that is about
    400,000 partitions; AQE coalesces the much smaller shuffles of pre-aggregated
    rows down from there.
    """
    return max(200, -(-int(input_bytes) // int(target_bytes)))


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings the jobs are designed for.

    AQE re-plans joins at run time (broadcasting a lookup only when its measured size
    is under the threshold), splits skewed join partitions such as a counterparty
    holding a tenth of all invoices, and coalesces small shuffle partitions. Size
    ``shuffle_partitions`` with ``shuffle_partitions_for``. Timestamps are
    interpreted in UTC.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``. When
    neither is set, a session with a ``local`` master (one machine, nothing to
    share) gets a fresh temporary folder; on a cluster it raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
    else:
        path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """The stable folder ``<checkpoint root>/subtotals/<name>`` of a job's outputs.

    A rerun of the job writes to the same place and replaces its earlier output.
    """
    return f"{checkpoint_root(spark)}/subtotals/{name}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<checkpoint root>/subtotals/<name>/<uuid>`` for one run."""
    return f"{output_dir(spark, name)}/{uuid.uuid4().hex}"
