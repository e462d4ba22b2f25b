"""File operations that work on any file system Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, with its file system and the Hadoop settings."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(conf), conf


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    found, fs, _ = _path(spark, path)
    return fs.exists(found)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark wrote to the end."""
    found, fs, _ = _path(spark, path)
    if not fs.exists(found):
        return []
    folders = [s.getPath() for s in fs.listStatus(found) if s.isDirectory()]
    return [f.getName() for f in folders if path_exists(spark, f"{f.toString()}/_SUCCESS")]


def read_beginning(spark: SparkSession, path: str, size: int = 1 << 16) -> bytes:
    """The first bytes of a file, ``size`` at most."""
    found, fs, _ = _path(spark, path)
    stream = fs.open(found)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def move_file(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> None:
    """Rename one finished file into place in a single step.

    Readers see the old state or the new one. Without ``overwrite`` the move fails
    when ``target`` exists. The rename is atomic on HDFS and local disks; object
    stores copy the file.
    """
    to, fs, conf = _path(spark, target)
    fs.mkdirs(to.getParent())
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = hadoop.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1 if overwrite else 0)
    if overwrite:
        options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(to.toUri(), conf).rename(hadoop.Path(source), to, options)
