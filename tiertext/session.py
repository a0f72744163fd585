"""Session helpers: shipping the package to Python workers and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHIPPED: set[str] = set()
# Rows of the fullest split, as a multiple of the mean, up to which a table counts as evenly split.
MOST_UNEVEN = 4


def ship_package(spark: SparkSession) -> None:
    """Make ``tiertext`` importable on every Python worker of a local session.

    UDFs defined in this package are pickled by reference, so workers must be
    able to import it.  In local mode the package is zipped once per
    SparkContext and added with ``addPyFile``.  A cluster deployment installs
    the package on its executors or passes it with ``--py-files``, so nothing
    is built on a machine-local folder there.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tiertext-pkg-")
    archive = os.path.join(out_dir, "tiertext.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` is used when the context has
    none yet.  Only a local-mode session without any setting gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiertext-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, not yet existing path under ``base``, by default the shared checkpoint folder."""
    base = (base or checkpoint_dir(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    What is built on it starts from the written table: nothing before it is
    computed again, also when an executor is lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Hadoop-compatible path exists (works for local and cluster file systems)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the calling job wrote itself in the same run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def spread(df: DataFrame) -> DataFrame:
    """Spread an unevenly split table over the cores before per-row Python work.

    A row group is read by one task, however many splits Spark plans for its file,
    so a table in few large row groups would be stemmed or parsed on few cores.
    Counting the rows of each split reads no column.  Tables with rows in enough splits,
    none of which has much more than its share, are returned unchanged.
    """
    target, planned = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if planned >= target:
        sizes = df.groupBy(F.spark_partition_id().alias("split")).agg(F.count("*").alias("n"))
        filled, most, rows = sizes.agg(F.count("*"), F.max("n"), F.sum("n")).first()
        if not rows or (filled >= target and most * planned <= MOST_UNEVEN * rows):
            return df
    return df.repartition(max(target, planned))
