"""Session helpers: where jobs may write, and how they cut lineage.

Jobs that save results or materialise intermediate tables write below the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder is
shared storage that every executor and the driver can reach; it is read
from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


# Session settings suited to large inputs: adaptive execution re-plans joins
# from measured sizes, merges small shuffle partitions and splits skewed ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    # Scraped pages can be large; smaller Arrow batches bound the memory a
    # Python worker holds while parsing them.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # Checkpoints of intermediate tables go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_large_data_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add :data:`LARGE_DATA_SETTINGS` to a session builder.

    Call it before your own ``config`` calls: a later setting of the same key wins.
    """
    for key, value in LARGE_DATA_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that serves it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably to the checkpoint folder and return the checkpointed frame.

    Used where a plan is reused several times or iterated, so later stages
    neither recompute it nor carry an ever-growing lineage, and where a
    nondeterministic layout (such as a sampled range partitioning) must be
    frozen.  The frame is persisted while it is checkpointed: an eager
    checkpoint runs one job to evaluate the plan and another to save it, and
    the second then reads the persisted blocks instead of evaluating the plan
    again.  The saved copy lives on shared storage and survives the loss of
    executors; the persisted blocks are released afterwards.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = held.checkpoint(eager=True)
    held.unpersist()
    return saved
