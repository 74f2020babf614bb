"""Session helpers: the recommended Spark settings and the shared work folder.

Jobs that must cut lineage (surrogate keys) or write intermediate tables use
the folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
on shared storage (HDFS, object store) so that lost executors can be replaced
without losing materialised data; only a single-machine session may fall back
to a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry; ``builder`` applies them on top of
# whatever the cluster already configured.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Independent tables of a load are built by concurrent jobs; FAIR
    # scheduling lets them share executors instead of queueing.
    "spark.scheduler.mode": "FAIR",
    # Let AQE size post-shuffle partitions; start from many partitions on a
    # cluster (spark.sql.shuffle.partitions) and it coalesces small ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Key assignment checkpoints its sorted input; let Spark remove those
    # files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app_name: str = "ledgerloom", **conf: str):
    """A ``SparkSession.Builder`` with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``).  On a cluster an unset folder is an
    error; only a ``local[...]`` session falls back to a scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an HDFS or object-store path) before running jobs"
            )
        # A single-machine session has no shared storage to name; it gets a
        # fresh scratch folder of its own.
        configured = tempfile.mkdtemp(prefix="ledgerloom-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerloom-{name}-{uuid.uuid4().hex}"
