"""Folder utilities for any Hadoop file system that Spark is configured to use."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textwarden.session import overriding

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, folder: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap listing tasks; by default Spark runs one per subfolder or streamed file."""
    max_tasks = min(
        int(spark.conf.get(_LISTING_PARALLELISM_KEY)),
        spark.sparkContext.defaultParallelism,
    )
    return overriding(spark, {_LISTING_PARALLELISM_KEY: max_tasks})


def get_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI, with the scheme and authority Spark would use."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file_smaller_than(spark: SparkSession, location: str, size: int) -> bool:
    """Return whether ``location`` is a single file smaller than ``size`` bytes."""
    file_system, path = _get_filesystem_and_path(spark, location)
    status = file_system.getFileStatus(path)
    return status.isFile() and status.getLen() < size


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of two per name.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = _get_jvm_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return [
        entry.rpartition("/")[2]
        for entry in listing.mkString("\0").split("\0")
        if entry
    ]


def rename(spark: SparkSession, folder: str, target: str) -> None:
    """Rename a folder, raising ``OSError`` if ``target`` exists or the rename fails."""
    file_system, source = _get_filesystem_and_path(spark, folder)
    _, destination = _get_filesystem_and_path(spark, target)
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"could not rename {folder} to {target}")


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders created by the current run."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema``, for reading a folder that doesn't exist yet."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)
