"""Shared storage utilities for intermediate results and recovery journals."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """This library's corner of the folder that the cluster names in ``spark.checkpoint.dir``.

    Without that setting it lies in the context's checkpoint folder, or else in the warehouse.
    """
    sc = spark.sparkContext
    # Strip the per-application subfolder that Spark adds, as journals must survive restarts.
    checkpoint_root = posixpath.dirname(sc.getCheckpointDir() or "")
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or checkpoint_root
    if not root:
        root = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
        if root.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
    return f"{root.rstrip('/')}/trackfeed"


def generate_unique_name(label: str) -> str:
    """Generate a folder or table name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_root(spark)}/scratch/{generate_unique_name(label)}"
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage once and return a DataFrame backed by that copy.

    Unlike a cache, the copy survives executor loss and is unaffected by changes to the source
    tables. Its location comes from :func:`create_temp_folder`.
    """
    return _store(rows, create_temp_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the copy on exit."""
    folder = create_temp_folder(rows.sparkSession, "rows")
    try:
        yield _store(rows, folder)
    finally:
        filesystem, path = resolve_hadoop_path(rows.sparkSession, folder)
        filesystem.delete(path, True)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_local_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` fully qualified with the scheme and authority that Spark would use."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    filesystem, path = resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Create or replace a small text file."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def task_filesystem(location: str):
    """Return the Arrow file system and path for a :func:`qualify_path` URI, for use in tasks."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def tasks_can_open(location: str) -> bool:
    """Return whether :func:`task_filesystem` can open a location without Spark's Hadoop config."""
    try:
        filesystem, path = task_filesystem(location)
        if filesystem.get_file_info(path).type != fs.FileType.Directory:
            filesystem.open_input_file(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True
