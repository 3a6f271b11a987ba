"""Versioned, path-based tables with atomic overwrites.

Uses a Delta table if the session supports Delta Lake. Otherwise each version is written to its own
Parquet folder and, once complete, committed by a numbered file in ``_commits`` that points to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfeed.storage import (
    exists,
    resolve_hadoop_path,
    read_text_file,
    generate_unique_name,
    write_note,
)


def overwrite_versioned(df: DataFrame, folder: str) -> None:
    """Commit ``df`` as the next version; earlier versions stay readable."""
    spark = df.sparkSession
    if _is_delta(spark, folder):
        df.write.format("delta").mode("overwrite").save(folder)
        return
    data_folder = generate_unique_name("data")
    df.write.parquet(f"{folder}/{data_folder}")
    temp_file = f"{folder}/_commits/{data_folder}.draft"
    write_note(spark, temp_file, data_folder)
    commit_file = _commit_file_path(folder, _count_versions(spark, folder))
    filesystem, temp_path = resolve_hadoop_path(spark, temp_file)
    if exists(spark, commit_file) or not filesystem.rename(
        temp_path, resolve_hadoop_path(spark, commit_file)[1]
    ):
        raise OSError(f"another writer committed {commit_file} first")


def read_versioned(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Read the given zero-based ``version``, or the latest version by default."""
    if _is_delta(spark, folder):
        options = {} if version is None else {"versionAsOf": version}
        return spark.read.format("delta").options(**options).load(folder)
    if version is None:
        version = _count_versions(spark, folder) - 1
    data_folder = read_text_file(spark, _commit_file_path(folder, version))
    if data_folder is None:
        raise FileNotFoundError(f"{folder} has no such committed version")
    return spark.read.parquet(f"{folder}/{data_folder}")


def _is_delta(spark: SparkSession, folder: str) -> bool:
    delta_enabled = "DeltaSparkSessionExtension" in (
        spark.conf.get("spark.sql.extensions", None) or ""
    )
    return exists(spark, f"{folder}/_delta_log") or (
        delta_enabled and not exists(spark, f"{folder}/_commits")
    )


def _commit_file_path(folder: str, version: int) -> str:
    return f"{folder}/_commits/{version:012d}.commit"


def _count_versions(spark: SparkSession, folder: str) -> int:
    filesystem, pattern = resolve_hadoop_path(spark, f"{folder}/_commits/*.commit")
    commits = filesystem.globStatus(pattern)
    return int(commits[-1].getPath().getName().partition(".")[0]) + 1 if commits else 0
