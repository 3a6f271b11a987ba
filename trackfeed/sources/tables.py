"""Crash-recoverable writes to catalog tables.

Plain Parquet and Hive tables have no transactions. A change that must not remain partially applied
is therefore staged in the table's journal first. If it is interrupted, the next job to prepare the
table for writing completes it. Each table must have only one writer at a time.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackfeed.functions.columns import backticked
from trackfeed.functions.times import seconds_between, time_literal
from trackfeed.operators.conform import conform_to_schema
from trackfeed.operators.ids import (
    high_water_mark,
    assign_ids_from_positions,
    with_row_positions,
)
from trackfeed.operators.narrowing import collect_bounded
from trackfeed.operators.sets import except_distinct
from trackfeed.session import in_private_session, using_settings
from trackfeed.sources.catalog import (
    check_columns,
    check_partitioning,
    get_partition_columns,
    read_table,
    recover_partitions,
    get_table_detail,
    get_table_id,
)
from trackfeed.sources.journal import PendingChange, Journal
from trackfeed.sources.layouts import create_table

logger = logging.getLogger(__name__)

ID_COLUMN = "record_id"
LOAD_TIME_COLUMN = "ingestion_timestamp"
LOAD_DATE_COLUMN = "load_date"
FILE_COLUMN = "_file"


def prepare_target_table(
    spark: SparkSession, name: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Prepare a table for writes with ``schema`` and return its current contents.

    Creates a missing table in the session's default format, recovers any interrupted write, and
    rejects mismatched columns. Other errors fail the run rather than being treated as an initial
    load. The table may have an extra ``load_date`` column, which writes derive from the load time.
    """
    if spark.catalog.tableExists(name):
        recover_interrupted_write(spark, name)
    else:
        create_table(spark, name, schema, partition_by)
    target_df = read_table(spark, name)
    if _lacks_load_date(schema):
        target_df = target_df.drop(LOAD_DATE_COLUMN)
    check_columns(name, target_df.schema, schema)
    return conform_to_schema(target_df, schema)


def append_rows(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Append by column name, creating the table if it is missing."""
    prepare_target_table(df.sparkSession, name, df.schema, partition_by)
    _insert(
        _rebalance_by_partition(_with_load_date(df, partition_by), partition_by), name
    )


def append_with_sequential_ids(
    df: DataFrame, name: str, column: str, order_by: Sequence[str]
) -> None:
    """Append to a prepared table, continuing the IDs in ``column`` in ``order_by`` order."""
    mark = high_water_mark(read_table(df.sparkSession, name), column)
    _stage_and_apply(
        with_row_positions(df, order_by), name, append={"column": column, "mark": mark}
    )


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Overwrite the table and return its new contents. ``df`` must not depend on the table."""
    prepare_target_table(df.sparkSession, name, df.schema)
    _overwrite(df, name, "static")
    return read_table(df.sparkSession, name, df.schema)


def overwrite_partitions(df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, which must not depend on the table."""
    prepare_target_table(df.sparkSession, name, df.schema, partition_by)
    check_partitioning(df.sparkSession, name, partition_by)
    _overwrite(df, name, "dynamic")


def rewrite_table(df: DataFrame, name: str, unstored: Sequence[str] = ()) -> DataFrame:
    """Overwrite a prepared table with rows derived from it, and return those rows.

    ``unstored`` lists columns of ``df`` that are not in the table and are returned but not written.
    """
    journal = get_table_journal(df.sparkSession, name)
    change = journal.begin(df, overwrite={"mode": "static"}, unstored=unstored)
    _apply_change(change, name, resumed=False)
    journal.finish(keep_rows=bool(unstored))
    return change.rows if unstored else read_table(df.sparkSession, name, df.schema)


def rewrite_partitions(
    df: DataFrame, name: str, partition_by: Sequence[str], files: int | None = None
) -> None:
    """Like :func:`overwrite_partitions`, but for a ``df`` derived from the prepared table itself.

    With ``files``, an extra ``FILE_COLUMN`` in ``df`` assigns each row to one of that many write
    tasks, which controls the number of files per partition.
    """
    check_partitioning(df.sparkSession, name, partition_by)
    _stage_and_apply(df, name, overwrite={"mode": "dynamic", "files": files})


def truncate_partitions(name: str, partitions_df: DataFrame) -> None:
    """Truncate the partitions in ``partitions_df``, which has one row of values per partition."""
    spark = partitions_df.sparkSession
    spec = ", ".join(
        f"{backticked(key)} = :p{n}" for n, key in enumerate(partitions_df.columns)
    )
    nulls = ", ".join(
        ["NULL"] * (len(spark.table(name).columns) - len(partitions_df.columns))
    )
    for values in collect_bounded(partitions_df):
        spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({spec}) SELECT {nulls} WHERE false",
            args={"name": name, **{f"p{n}": value for n, value in enumerate(values)}},
        )


@dataclass(frozen=True)
class LoadBatch:
    """An append with IDs above the high-water mark ``mark`` and the load time ``loaded_at``."""

    table: str
    mark: int
    loaded_at: str

    @classmethod
    def following(
        cls, table: str, target_df: DataFrame, known_id: int | None = None
    ) -> LoadBatch:
        """Create the next load for a table containing ``target_df``, using the current UTC time."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        return cls(
            table, high_water_mark(target_df, ID_COLUMN, known_id), now.isoformat()
        )

    def append(
        self, df: DataFrame, order_by: Sequence[str] = (), columns: Sequence[str] = ()
    ) -> None:
        """Append ``df`` with consecutive IDs; a crash never loses or duplicates rows or IDs.

        IDs are assigned in ``order_by`` order. ``columns`` lists those to write (default: all).
        """
        excluded_columns = [
            name for name in df.columns if columns and name not in columns
        ]
        indexed_df = with_row_positions(df, order_by).drop(*excluded_columns)
        id_options = {"column": ID_COLUMN, "mark": self.mark}
        _stage_and_apply(self.stamp(indexed_df), self.table, append=id_options)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the load time as a literal, so it stays the same when ``df`` is recomputed."""
        return df.withColumn(LOAD_TIME_COLUMN, time_literal(self.loaded_at))

    def has_rows(self, spark: SparkSession) -> bool:
        """Return whether the table contains any rows from this load."""
        return not self.stored_rows(spark).isEmpty()

    def stored_rows(
        self, spark: SparkSession, schema: StructType | None = None
    ) -> DataFrame:
        """Read this load's rows back from the table."""
        target_df = read_table(spark, self.table, schema)
        return target_df.filter(
            (F.col(ID_COLUMN) > self.mark) & was_loaded_at(self.loaded_at)
        )


def was_loaded_at(load_time: datetime | str) -> Column:
    """Return a predicate that matches rows loaded at ``load_time``.

    A range of one second either side is pushed down so the scan skips files from other loads. With
    plain equality, the ORC reader would skip matching files if the timestamp has microseconds.
    """
    timestamp = time_literal(load_time)
    one_second = F.expr("INTERVAL 1 SECOND")
    in_range = F.col(LOAD_TIME_COLUMN).between(
        timestamp - one_second, timestamp + one_second
    )
    return in_range & (seconds_between(timestamp, LOAD_TIME_COLUMN) == 0)


def get_table_journal(spark: SparkSession, name: str, job: str = "table") -> Journal:
    """Return a table's journal for ``job``, keyed by the normalized, fully qualified table name."""
    parts = name.replace("`", "").lower().split(".")
    if len(parts) == 1:
        parts.insert(0, spark.catalog.currentDatabase())
    if len(parts) == 2:
        parts.insert(0, spark.catalog.currentCatalog())
    return Journal(spark, f"{'.'.join(parts)}-{job}", lambda: get_table_id(spark, name))


def recover_interrupted_write(spark: SparkSession, name: str) -> None:
    """Complete any write to this table left pending by an interrupted run."""
    journal = get_table_journal(spark, name)
    if change := journal.pending():
        logger.warning("%s: completing the change of a stopped run", name)
        _apply_change(change, name, resumed=True)
        journal.finish()


def _stage_and_apply(df: DataFrame, name: str, **notes) -> None:
    journal = get_table_journal(df.sparkSession, name)
    _apply_change(journal.begin(df, **notes), name, resumed=False)
    journal.finish()


def _apply_change(change: PendingChange, name: str, resumed: bool) -> None:
    notes = change.notes
    if "append" in notes:
        _append_staged(change.rows, name, resumed, **notes["append"])
    else:
        _overwrite(
            change.rows.drop(*notes.get("unstored", ())), name, **notes["overwrite"]
        )


def _append_staged(
    staged_df: DataFrame, name: str, resumed: bool, column: str, mark: int
) -> None:
    df, row_count = assign_ids_from_positions(staged_df, column, mark)
    if resumed:
        recover_partitions(staged_df.sparkSession, name)
        written_df = read_table(staged_df.sparkSession, name).filter(
            F.col(column) > mark
        )
        df = df.join(written_df.select(column), column, "left_anti")
    if row_count:
        _insert(df, name)
    logger.info("%s: loaded %d rows after id %d", name, row_count, mark)


def _overwrite(df: DataFrame, name: str, mode: str, files: int | None = None) -> None:
    def write(source_df: DataFrame) -> None:
        if files:
            repartitioned_df = source_df.repartitionById(files, FILE_COLUMN).drop(
                FILE_COLUMN
            )
        else:
            repartitioned_df = _rebalance_by_partition(source_df, partition_by)
        _insert(repartitioned_df, name, overwrite=True)

    partition_by = get_partition_columns(df.sparkSession, name)
    if not partition_by:
        write(df)
        return
    # For catalog tables the overwrite mode is a session setting, and the wrong mode drops
    # partitions. Rebalancing requires adaptive query execution, which stateful streams disable.
    settings = {
        "spark.sql.sources.partitionOverwriteMode": mode,
        "spark.sql.adaptive.enabled": "true",
    }
    with in_private_session(df, settings) as isolated_df:
        write(isolated_df)
    target_df = read_table(df.sparkSession, name)
    if (
        mode == "static"
        and get_table_detail(df.sparkSession, name, "Provider") == "hive"
    ):
        # Hive tables ignore the overwrite mode and retain partitions that received no rows.
        truncate_partitions(name, except_distinct(target_df.select(*partition_by), df))


def _rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting large partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _lacks_load_date(schema: StructType) -> bool:
    return LOAD_TIME_COLUMN in schema.names and LOAD_DATE_COLUMN not in schema.names


def _with_load_date(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    if LOAD_DATE_COLUMN in wanted and _lacks_load_date(df.schema):
        return df.withColumn(LOAD_DATE_COLUMN, F.to_date(LOAD_TIME_COLUMN))
    return df


def _insert(df: DataFrame, name: str, overwrite: bool = False) -> None:
    spark = df.sparkSession
    target_schema = spark.table(name).schema
    df = _with_load_date(df, target_schema.names)
    check_columns(name, target_schema, df.schema)
    # A killed write leaves completed task output in the table's "_temporary/<attempt>" folder, and
    # Hadoop would commit it along with the next write that has the same attempt ID.
    attempt_settings = {
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
    }
    with using_settings(spark, attempt_settings):
        conform_to_schema(df, target_schema).write.insertInto(name, overwrite=overwrite)
