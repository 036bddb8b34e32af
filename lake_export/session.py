"""Session helpers: building a session, shipping this package to Python
workers, and choosing a shared working directory for jobs with file effects.

Jobs that write archives, move partitions or record receipts need a folder
that every executor can reach. They use the folder the cluster names in
``spark.checkpoint.dir``; only when that is unset (local runs and tests) is a
fresh local folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_ship_lock = threading.Lock()
_shipped: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "lake-export", extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE with skew handling, UI off, UTC."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_shipped(spark: SparkSession) -> None:
    """Make ``lake_export`` importable in Python workers (once per context).

    Task functions live in this package; workers started by Spark do not see
    the driver's ``sys.path``, so the package is zipped and added with
    ``addPyFile``, the same mechanism as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    with _ship_lock:
        if key in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="lake-export-pkg-")
        zip_path = os.path.join(out_dir, "lake_export.zip")
        with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, dirs, files in os.walk(pkg_dir):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(base, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(zip_path)
        _shipped.add(key)


def shuffle_tasks(spark: SparkSession) -> int:
    """As many tasks as the session shuffles to, at least one per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt over as many tasks as the session shuffles to, at least one per core.

    For small rows that stand for large files: adaptive execution would merge them
    into one task. With ``keys``, rows with equal keys share a task.
    """
    return rows.repartition(shuffle_tasks(rows.sparkSession), *keys)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session. A session on one machine that has none gets a
    local one; on a cluster ``spark.checkpoint.dir`` has to name a folder that all executors reach."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors reach")
    local = tempfile.mkdtemp(prefix="lake-export-checkpoint-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run."""
    base = checkpoint_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
