"""Where jobs keep intermediate tables, checkpoints and models.

Everything lives under the shared folder named by the session setting
`spark.checkpoint.dir` (falling back to the context's checkpoint folder), so
every executor of a cluster can read what another wrote. Jobs never pick a
machine-local temporary folder themselves.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class StorageNotConfiguredError(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise StorageNotConfiguredError(
            "set spark.checkpoint.dir to a folder shared by the driver and all executors")
    return root.rstrip("/")


# Session setting naming a workspace, so separate runs or teams sharing one
# checkpoint folder keep separate intermediate tables and models.
WORKSPACE_CONF = "spark.tarmac.workspace"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under `<shared root>/tarmac/<workspace>/`."""
    workspace = spark.conf.get(WORKSPACE_CONF, None) or "default"
    return "/".join([shared_root(spark), "tarmac", workspace, *parts])


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def is_complete_output(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def input_fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """Short digest of input locations, sizes and modification times.

    Intermediate tables are stored under this digest, so a changed input
    never reuses results derived from its earlier version.
    """
    h = hashlib.sha256(extra.encode())
    for p in paths:
        fs, hpath = _fs_and_path(spark, p)
        h.update(os.path.abspath(p).encode() if "://" not in p else p.encode())
        if fs.exists(hpath):
            summary = fs.getContentSummary(hpath)
            status = fs.getFileStatus(hpath)
            h.update(f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def frame_fingerprint(spark: SparkSession, frames: list[DataFrame]) -> str:
    """Short digest of what the frames compute, and of the files they read by size and time."""
    files: set[str] = set()
    plans = []
    for df in frames:
        own = df.inputFiles()
        files.update(own)
        plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString())
        plans.append(plan if own else f"{plan} {df.semanticHash()}")
    return input_fingerprint(spark, sorted(files), "\n".join(plans))


# Outputs are written as versions: every write goes to a new folder
# `<path>/v-<millis>-<id>` and readers take the newest committed one. A new
# write thus replaces what readers see without deleting anything; old
# versions stay until a retention policy outside this library removes them.
# The names are no partition values, so a plain read of `<path>` fails instead
# of returning all versions at once.
VERSION_PREFIX = "v-"
# Marker written once a multi-job save (such as a model) has fully completed.
COMMITTED = "_COMMITTED"


def mark_committed(spark: SparkSession, path: str) -> None:
    """Record that everything under `path` has been written."""
    fs, hpath = _fs_and_path(spark, path.rstrip("/") + "/" + COMMITTED)
    fs.create(hpath, False).close()


def new_version(path: str) -> str:
    """A fresh version folder under `path`; names sort by creation time."""
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder under `path`, or None."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath)
                    if s.isDirectory() and s.getPath().getName().startswith(VERSION_PREFIX)), reverse=True)
    for name in names:
        candidate = f"{path.rstrip('/')}/{name}"
        if is_complete_output(spark, candidate) or path_exists(spark, candidate + "/" + COMMITTED):
            return candidate
    return None


def has_version(spark: SparkSession, path: str) -> bool:
    return latest_version(spark, path) is not None


def read_latest(spark: SparkSession, path: str):
    """The newest committed version of the Parquet table at `path`."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(version)
