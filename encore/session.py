"""Session settings the analyses are tuned for, and the shared work folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

# Adaptive execution re-plans joins from real sizes, merges small shuffle
# partitions and splits skewed ones (one track holds a tenth of all lines).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoint files go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams with a lateness allowance remember invoice ids; RocksDB keeps
    # that state on local disk instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: Compressed bytes of input for one part of a shuffle: about a million sales lines.
PART_BYTES = 4 * 1024 * 1024
#: Up to so many parts, Spark writes rows to their part as they come; with more, a task holds its rows to sort them by part.
UNSORTED_PARTS = 200


def build_session(master: str | None = None, app_name: str = "encore",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Where that is unset, a session that
    runs in one process gets a temporary folder; a cluster must set it.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path and not context.getCheckpointDir():
        context.setCheckpointDir(path)
    if not path:
        if not context.getCheckpointDir():
            if not re.match(r"local($|\[)", context.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
            context.setCheckpointDir(tempfile.mkdtemp(prefix="encore-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def settled(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs one task's
    read, not the steps before it.
    """
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def dealt(frame: DataFrame, *keys: str | Column, like: DataFrame | None = None) -> DataFrame:
    """``frame`` dealt by ``keys`` into parts that don't grow with the tables.

    There are as many parts as the session has shuffle partitions, and more
    where the files behind ``frame`` hold over ``PART_BYTES`` for each.  Past
    ``UNSORTED_PARTS``, parts grow to eight times that before more are made.
    ``like`` names another frame to go by: a small table that meets a large
    one is dealt like the large one.

    Left alone, adaptive execution merges parts until they reach a size in
    compressed bytes.  Ids and amounts take so few of them that one task would
    hold many millions of rows in memory.
    """
    least = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = frame if like is None else like
    parts = _stored_bytes(source) // PART_BYTES
    return frame.repartition(max(least, min(parts, UNSORTED_PARTS), parts // 8), *keys)


def _stored_bytes(frame: DataFrame) -> int:
    """Size of the files that ``frame`` is read from; 0 for rows that come from elsewhere."""
    context = frame.sparkSession.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in frame.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)
