"""Session settings, shared work folders and file-system steps used by the jobs.

Jobs that stage output (stream targets, checkpoints, rewritten tables) put it under the shared
folder the cluster names in ``spark.checkpoint.dir``, so every executor sees the same files and
the data survives the loss of any one machine. Only when that setting is absent, as in a local
test session, is a private folder created and registered in its place.
"""

from __future__ import annotations

import logging
import math
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Rows of a table that one task holds or orders at a time.
ROWS_PER_TASK = 250_000


def build_session(app_name: str = "eventflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE, Arrow, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private one is set only when none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="eventflow-")
        log.warning("spark.checkpoint.dir is not set; using the local folder %s", base)
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks share ``rows``, so that the memory of one task does not grow with the table."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/eventflow/{name}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------------------
# Hadoop file-system steps, so the same code works on local disks, HDFS and object stores.


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` in one step; false if it could not be done."""
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def move_into_place(spark: SparkSession, staging: str, final: str) -> bool:
    """Rename a finished folder to ``final``; false if another attempt put its own there first.

    Raises if the rename fails for any other reason, so a batch is never committed without its rows.
    """
    if not path_exists(spark, final) and rename_path(spark, staging, final):
        return True
    if not path_exists(spark, final):
        raise OSError(f"could not move {staging} to {final}")
    delete_own_path(spark, staging)
    return False


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging output only)."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Paths of the files directly in ``folder`` whose names end with ``suffix``."""
    fs, jpath = _fs_and_path(spark, folder)
    return [
        st.getPath().toString()
        for st in fs.listStatus(jpath)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    ]


def write_once(df, final_dir: str, staging_root: str | None = None, fmt: str = "parquet", keep_empty: bool = True) -> bool:
    """Write ``df`` to ``final_dir`` so that readers see all of it or nothing.

    The rows go to a staging folder first and are moved into place with one rename. If
    ``final_dir`` already exists, the earlier write of the same output stands and nothing is
    written (this makes per-batch writes idempotent on replay). With ``keep_empty=False`` nothing is
    left of a ``df`` without rows; that is seen in what was written, so ``df`` is computed once.
    Returns whether it wrote.
    """
    spark = df.sparkSession
    if path_exists(spark, final_dir):
        return False
    parent, name = final_dir.rstrip("/").rsplit("/", 1)
    staging = f"{staging_root or parent + '/_staging'}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).save(staging)
    if not keep_empty and spark.read.format(fmt).load(staging).isEmpty():
        delete_own_path(spark, staging)
        return False
    return move_into_place(spark, staging, final_dir)
