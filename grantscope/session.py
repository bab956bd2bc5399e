"""Spark session defaults and the shared folder jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that let Spark re-plan at run time: coalesce small shuffles, split
# skewed join partitions and turn a join into a broadcast only once the
# measured size of one side is below the threshold.
SCALE_DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (first line per key) can outgrow executor memory; RocksDB
    # keeps it on local disk with only a cache in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "grantscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`SCALE_DEFAULTS`, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs must not fall back to a folder
    that only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/grantscope/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_code_to_workers() -> None:
    """Send this package's Python functions to workers by value.

    Python code that runs inside tasks (vectorised summaries, the archive
    reader) is pickled with the task.  Registering the package makes the
    pickle carry the code itself, so executors need not have the package
    installed.
    """
    import grantscope
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(grantscope)


# Target bytes per shuffle partition after map-side aggregation; AQE merges
# smaller ones, so the initial count only has to be large enough for the
# biggest shuffle.
SHUFFLE_PARTITION_BYTES = 200 * 1024 * 1024
# Share of the input bytes the largest shuffle carries: jobs project a few
# id columns and pre-aggregate before shuffling.
SHUFFLE_SHARE = 0.5
MIN_SHUFFLE_PARTITIONS = 64
MAX_SHUFFLE_PARTITIONS = 100_000


def shuffle_partitions_for(input_bytes: int) -> int:
    """Initial shuffle partition count for jobs reading ``input_bytes`` of extracts."""
    wanted = -(-int(input_bytes * SHUFFLE_SHARE) // SHUFFLE_PARTITION_BYTES)
    return max(MIN_SHUFFLE_PARTITIONS, min(MAX_SHUFFLE_PARTITIONS, wanted))


def input_bytes(spark: SparkSession, source_dir: str) -> int:
    """Bytes stored under ``source_dir``, from the file system's content summary."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def size_for_input(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Set shuffle and scan partition sizes for the drop in ``source_dir``; returns what was set.

    Scans split files into 256 MB pieces; shuffles start with enough partitions
    for about 200 MB each of the largest shuffle, and adaptive execution merges
    the small ones and splits skewed ones.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes(spark, source_dir))),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
