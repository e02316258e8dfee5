"""Spark session settings and the shared work folder that jobs write into.

Jobs that write tables, workbooks, stream state or lookup tables put them under
one shared folder: the cluster's ``spark.checkpoint.dir``.  That folder must be
visible to every executor, so a job never falls back to a machine-local
temporary folder when the setting is present.  Only when the session has no
checkpoint folder at all (a laptop or a test) does :func:`work_root` create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# and partition counts from runtime sizes, and splits skewed join partitions
# (the null student number is one such hot key).
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "admitledger",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SCALE_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one is created only if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="admitledger-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: a sibling area inside the checkpoint folder."""
    root = checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or clear folders."""
    return f"{work_root(spark)}/admitledger/{job}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, job: str) -> str:
    """The folder of ``job`` that later runs and sessions find again."""
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    return f"{root.removeprefix('file://').removeprefix('file:').rstrip('/')}/admitledger/{job}/lasting"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def ensure_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Operators that run Python on executors (workbook parsing, JSON rendering,
    object writes) call this; it zips the installed package and registers the
    archive with ``addPyFile`` so every executor receives it.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="admitledger-pyfiles-"), "admitledger.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df, job: str, compression: str = "snappy"):
    """Write ``df`` as a Parquet table in a fresh folder of the shared work area and read it back.

    This cuts lineage in one columnar pass (an RDD checkpoint computes its
    input twice), and the written table survives the loss of any executor.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._made_at = path
    return table


def discard(table) -> None:
    """Delete the files of a table that :func:`materialize` wrote in this process.

    For tables that nothing will read again; other DataFrames are left alone.
    """
    path = getattr(table, "_made_at", None)
    if path is None:
        return
    jvm = table.sparkSession._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
