"""Where jobs keep what they write, and how they replace earlier output.

Jobs write under the shared folder the session names in ``spark.checkpoint.dir``
(the same folder ``DataFrame.checkpoint()`` uses), so every executor of a
cluster sees the same files.  Only a local session may leave it unset: the
warehouse folder is then used and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = ("error", "errorifexists", "overwrite", "ignore")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_textnb"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job (not created until written)."""
    return f"{work_root(spark)}/textnb/{name}-{uuid.uuid4().hex}"


def check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    return mode


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later stages start from
    the stored files, not from a recomputation of ``df``.  Earlier output is
    replaced only when ``mode="overwrite"``.
    """
    df.write.mode(check_mode(mode)).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_folder(spark: SparkSession, new: str, path: str) -> str:
    """Move folder ``new`` to ``path``; what was there is kept beside it, at the path returned."""
    parent, _, name = path.rstrip("/").rpartition("/")
    kept = f"{parent}/.{name}.replaced-{uuid.uuid4().hex}" if parent or path.startswith("/") else f".{name}.replaced-{uuid.uuid4().hex}"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for source, target in ((path, kept), (new, path)):
        if not fs.rename(hadoop_path(source), hadoop_path(target)):
            raise OSError(f"could not move {source} to {target}")
    return kept


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
