"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every barlake job relies on. Bar times carry no zone and are read
# as UTC, so the session zone must be UTC for parsing and calendar dates.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# On a local disk, Hadoop adds a checksum file to each file and starts several processes for
# the pair. Tables by day and landed fetches have thousands of small files, and that takes
# longer than writing their rows. Other filesystems aren't concerned.
LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
}

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(app_name: str = "barlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings barlake expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings that every job needs, whoever made the session.

    The zone is UTC, because bar times are zone-less wall-clock text. Tables by day have
    thousands of folders, and Spark would start a task to list each; a few tasks per core
    list them much faster. A number of listing tasks that was set by hand stays.
    """
    settings = dict(REQUIRED_CONF)
    if spark.conf.get(LISTING_TASKS) == "10000":  # Spark's default
        settings[LISTING_TASKS] = str(min(10_000, 4 * spark.sparkContext.defaultParallelism))
    if not any(spark.conf.get(f"{prefix}{key}", None) for prefix in ("", "spark.hadoop.") for key in LOCAL_FILES):
        settings.update(LOCAL_FILES)
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared filesystem; barlake never falls
    back to a machine-local folder there. In local mode, when it is unset, a
    fresh temporary folder is used and registered as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so that barlake jobs can write working tables")
    root = tempfile.mkdtemp(prefix="barlake-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/barlake/{job}-{uuid.uuid4().hex}"


def share_package(spark: SparkSession) -> SparkSession:
    """Let local Python workers import this package, for operators that run Python in tasks.

    A cluster gets the package as usual (``--py-files`` or an installed wheel).
    """
    here = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(":") if p]
    if here not in paths:
        environment["PYTHONPATH"] = ":".join([*paths, here])
    return spark
