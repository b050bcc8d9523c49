"""Small file-system operations through Hadoop's FileSystem API.

They work on any file system Spark is configured for (local, HDFS, object
stores) and touch only the paths a job names explicitly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from marquee.session import temporary_conf

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def listing_tasks_per_core(spark: SparkSession, per_core: int = 4):
    """List many folders with a few tasks per core instead of one task per folder.

    A log with one folder per window has thousands of small folders; Spark's
    parallel file listing would otherwise launch a task for each of them.
    The setting is restored when the block ends.
    """
    tasks = max(1, spark.sparkContext.defaultParallelism * per_core)
    return temporary_conf(spark, _LISTING_PARALLELISM, str(tasks))


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_files(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the plain files directly inside ``folder`` starting with ``prefix``."""
    fs, hpath = _fs_and_path(spark, folder)
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isFile() and st.getPath().getName().startswith(prefix)
    )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``; none if it doesn't exist."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``; raise if the file system refuses."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this job created itself during the same run."""
    fs, hpath = _fs_and_path(spark, folder)
    fs.delete(hpath, True)
