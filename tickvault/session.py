"""Session construction and shared-folder helpers.

Jobs that write (archives, indexes, stores, checkpoints) place their output in
folders they are given. When a caller wants a fresh folder it asks for one
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
under a machine-local temporary path, so that any executor can read what
another wrote and a restarted job finds its checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "tickvault", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or fetch a session with the settings these jobs rely on.

    Adaptive execution coalesces the small shuffles of per-ticker aggregates
    into partitions of about the advisory size and splits skewed join
    partitions at run time, so ``spark.sql.shuffle.partitions`` can be set
    high for the largest stage without leaving thousands of tiny tasks in the
    small ones. Scan splits of 256 MB keep the task count of a large archive
    scan moderate. Streaming state lives in RocksDB on local disk (with
    checkpointed changelogs), so de-duplication state larger than executor
    memory does not fail the live jobs. Entries of ``conf`` override the
    defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
    }
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session.

    Where it is unset, a local session takes a temporary folder, which all of its tasks share; on a
    cluster that is an error.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and context.master.split("[")[0] == "local":
        folder = tempfile.mkdtemp(prefix="tickvault-")
        context.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once into the shared checkpoint folder and read from there.

    Later jobs, and tasks that repeat after an executor is lost, start from these files.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint()


def table_path(base_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str):
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern, in any file system Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.globStatus(path))


def remembered(
    spark: SparkSession, checkpoint_dir: str, name: str, first: Callable[[], DataFrame]
) -> DataFrame:
    """A small table that a stream fixes at its first start and reads back at every later one.

    It lies in the stream's checkpoint folder, as one file, which is there whole or not at all.
    """
    folder = f"{checkpoint_dir.rstrip('/')}/{name}"
    if not path_exists(spark, f"{folder}/*.parquet"):
        first().coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
