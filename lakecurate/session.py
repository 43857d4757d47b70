"""Session helpers: building a session, pinning UTC and finding shared scratch space."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Timestamps in the feeds are wall-clock readings that the jobs interpret as UTC.
JOB_TIME_ZONE = "UTC"

# Stored feeds repeat so many values that a megabyte of Parquet holds some 300,000 lines, which take
# dozens of times that space in memory.
MAX_SPLIT_BYTES = 4 * 1024 ** 2

# Shuffled lines are packed as tightly, so a task gets at most about this much of them. There must be
# enough partitions for that; small ones are joined again.
MAX_SHUFFLE_BYTES = 16 * 1024 ** 2
SHUFFLE_PARTITIONS = 1000


def build_session(app_name: str = "lakecurate", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings every job here relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": JOB_TIME_ZONE,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_job_time_zone(spark: SparkSession) -> None:
    """Make timestamp parsing and date extraction run in UTC: feed times are UTC wall-clock times."""
    if spark.conf.get("spark.sql.session.timeZone") != JOB_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", JOB_TIME_ZONE)


def lower_size(spark: SparkSession, setting: str, most: int) -> bool:
    """Lower a size setting of the session to ``most`` bytes; says whether it was larger."""
    larger = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(setting)) > most
    if larger:
        spark.conf.set(setting, str(most))
    return larger


def limit_scan_splits(spark: SparkSession, most: int = MAX_SPLIT_BYTES) -> None:
    """Let one task read at most ``most`` bytes of files; a smaller limit of the session stays.

    A task buffers the rows it sorts or shuffles, so its memory follows the size of its split.
    """
    if lower_size(spark, "spark.sql.files.maxPartitionBytes", most):
        # Small files still share a task: by default, opening one counts as 4 MB.
        spark.conf.set("spark.sql.files.openCostInBytes", str(most // 64))


def limit_shuffle_reads(spark: SparkSession, most: int = MAX_SHUFFLE_BYTES) -> None:
    """Let one task read about ``most`` shuffled bytes; a smaller limit of the session stays."""
    if lower_size(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", most):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(max(
            SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))))


def limit_listing_tasks(spark: SparkSession) -> None:
    """List the folders of a dataset in one task per core.

    Spark otherwise starts a task for every folder, which takes longer than listing it. Landed files
    often have a folder each, and a stream lists them several times.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(spark.sparkContext.defaultParallelism))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster configures.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can reach, and jobs write
    their intermediate tables below it. A local session without that setting gets a fresh local
    folder; on a cluster a machine-local folder would lose data, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[[^\]]*\])?$", sc.master):
            raise ValueError("spark.checkpoint.dir must name storage that all executors share")
        configured = tempfile.mkdtemp(prefix="lakecurate-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused location below the checkpoint root for one job's intermediate output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it read back.

    The result has a short lineage and known size, and survives lost executors.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utc_instant(moment: dt.datetime) -> dt.datetime:
    """A timestamp parameter as an aware UTC instant; naive values are taken to be UTC."""
    return moment if moment.tzinfo is not None else moment.replace(tzinfo=dt.timezone.utc)
