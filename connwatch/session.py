"""Session settings the jobs rely on, and the shared folder they write to.

Jobs that write tables, state or streaming checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  The setting is
read from the session; only a local session without it gets a private folder,
so a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "connwatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="connwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh path for one run of a job, under the shared folder; the job's writers make it."""
    return f"{checkpoint_root(spark)}/{APP_FOLDER}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a settings record) atomically enough for a commit flag."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that appears whole or not at all; False when the path is already taken."""
    jvm = spark.sparkContext._jvm
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, draft, text)
    source, target = jvm.org.apache.hadoop.fs.Path(draft), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = not fs.exists(target) and bool(fs.rename(source, target))
    if not done:
        fs.delete(source, False)
    return done


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by write_text."""
    return "\n".join(r.value for r in spark.read.text(path).collect())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs that run Python on the executors (``mapInPandas``) pickle references
    to the package's functions; the package is zipped once on the driver and
    added with ``addPyFile`` so Spark distributes it to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_connwatch_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="connwatch-pkg-"), "connwatch.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join("connwatch", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(target)
    sc._connwatch_shipped = True
