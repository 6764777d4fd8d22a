"""Readers for landed tables and the shared scratch location of a session.

A *tables directory* holds one parquet dataset per table, named
``<table>.parquet``. Column pruning and filters reach the parquet scan because
the readers only name the path; callers select what they need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ORDER_DOCS = "order_docs"
PACKAGE_EVENTS = "package_events"
ORDER_JSON = "order_json"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def order_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order documents: ``batch_id``, ``received_at`` and the nested document."""
    return read_table(spark, tables_dir, ORDER_DOCS)


def package_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package status events as delivered by carriers and the shop."""
    return read_table(spark, tables_dir, PACKAGE_EVENTS)


def order_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON lines of the order feed, one row per landed line."""
    return read_table(spark, tables_dir, ORDER_JSON)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    On a cluster this must be a shared folder named by ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh scratch folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for jobs that cut lineage"
            )
        configured = tempfile.mkdtemp(prefix="dimforge-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever file system its path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def data_files(spark: SparkSession, path: str) -> set[tuple[str, str]]:
    """(folder name, file name) of every parquet file under ``path``; none if it doesn't exist."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = set(), fs.listFiles(target, True) if fs.exists(target) else None
    while files and files.hasNext():
        file = files.next().getPath()
        if file.getName().endswith(".parquet"):
            found.add((file.getParent().getName(), file.getName()))
    return found


def work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder for one run's written tables; the first write creates it.

    It lies in ``spark.dimforge.workDir`` when set, otherwise in the session's
    checkpoint folder, which all executors share.
    """
    root = spark.conf.get("spark.dimforge.workDir", None) or f"{checkpoint_dir(spark).rstrip('/')}/work"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
