"""Where jobs keep the tables and checkpoints they create.

A cluster names a shared folder in ``spark.checkpoint.dir``; every table,
checkpoint and landing folder a job creates for itself lives below it, so
executors on any node see the same files and a lost executor loses nothing.
Only a local-mode session without that setting gets a private scratch
folder, which is then registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (its checkpoint directory)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for job state"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, stem: str) -> str:
    """A fresh, unique folder path below the work root (not yet created)."""
    return f"{work_root(spark)}/{stem}-{uuid.uuid4().hex[:12]}"


def quote_identifier(name: str) -> str:
    """Back-quote one SQL identifier part."""
    return "`" + name.replace("`", "``") + "`"


def fresh_database(spark: SparkSession, stem: str = "wayline") -> str:
    """Create a uniquely named database located under the work root."""
    name = f"{stem}_{uuid.uuid4().hex[:12]}"
    location = f"{work_root(spark)}/warehouse/{name}.db"
    literal = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION '{literal}'")
    return name


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem object and qualified Path for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the (possibly remote) file system."""
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as the scheme-qualified URI string Spark reports for files."""
    _, hpath = hadoop_fs(spark, path)
    return hpath.toString()
