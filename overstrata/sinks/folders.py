"""Non-destructive directory helpers for any Hadoop file system that Spark is configured for."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write option that enables the _SUCCESS marker, which a cluster's configuration may disable.
MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_subfolder_entries(
    spark: SparkSession, parent: str, pattern: str
) -> list[tuple[str, str]]:
    """List (subdirectory, entry) name pairs for the subdirectory entries that match the glob."""
    fs, glob_path = resolve_hadoop_path(spark, f"{parent}/*/{pattern}")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(glob_path)
    )
    # Concatenate the paths in the JVM to avoid one Py4J round trip per path.
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [tuple(path.split("/")[-2:]) for path in joined_paths.split("\n") if path]


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the subdirectories that contain a ``_SUCCESS`` marker."""
    return [folder for folder, _ in list_subfolder_entries(spark, parent, "_SUCCESS")]
