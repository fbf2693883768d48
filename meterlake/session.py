"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Run the session in UTC.

    Reading times are UTC instants.  Day boundaries, text rendering and
    parsing of zone-less timestamp text all follow the session time zone,
    so every job pins it to UTC before it builds a plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return use_micros(spark)


def use_micros(spark: SparkSession) -> SparkSession:
    """Write Parquet timestamps as microseconds, which carry the min/max
    statistics that let a time filter skip files and row groups."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.
    A local session without the setting gets a fresh temporary folder,
    which is then also registered as the checkpoint folder.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that all executors can reach"
        )
    local_dir = tempfile.mkdtemp(prefix="meterlake-")
    spark.sparkContext.setCheckpointDir(local_dir)
    spark.conf.set("spark.checkpoint.dir", local_dir)
    return local_dir


def stable_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder under the checkpoint root that is the same for every run
    with the same ``purpose`` and ``key`` (for a stream's checkpoint and
    sinks, so that a rerun resumes instead of starting over)."""
    root = checkpoint_root(spark)
    name = f"{purpose}-{hashlib.sha1(key.encode('utf-8')).hexdigest()[:16]}"
    if "://" in root:
        return f"{root}/{name}"
    return os.path.join(root, name)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    root = checkpoint_root(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" in root:
        return f"{root}/{name}"
    return os.path.join(root, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any file system Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def folder_names(spark: SparkSession, path: str, holding: str = "") -> list[str]:
    """Names of the folders in ``path``, in ascending order; with ``holding``, of those
    that hold a file or folder of that name.  There are none where ``path`` does not exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        return []
    names = [f.getPath().getName() for f in files.listStatus(target) if f.isDirectory()]
    return sorted(n for n in names if not holding or path_exists(spark, f"{path}/{n}/{holding}"))


def newest_version(spark: SparkSession, path: str) -> str:
    """The newest complete folder ``v=<version>`` in ``path``; versions sort as text."""
    for name in reversed(folder_names(spark, path)):
        if name.startswith("v=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    raise FileNotFoundError(f"no complete version in {path}")


def file_listing(spark: SparkSession, path: str) -> set[str]:
    """Name, size and modification time of the data files at ``path``: itself, or
    those in the folder, without the marks that writers leave and renew there."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return {f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files
            if f.getPath().getName()[0] not in "_."}
