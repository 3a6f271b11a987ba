"""Isolated copies of snapshot tables, staged as sources and targets for jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackfeed import schemas
from trackfeed.functions.columns import sql_string_literal
from trackfeed.plans.loads import create_target
from trackfeed.sources.csv_files import write_csv_texts
from trackfeed.sources.database import (
    SETTINGS_PREFIX,
    Database,
    DatabaseTable,
    temporary_table,
)
from trackfeed.sources.tables import LOAD_DATE_COLUMN, append_rows
from trackfeed.storage import (
    resolve_hadoop_path,
    qualify_path,
    get_shared_root,
    get_size_bytes,
    generate_unique_name,
)
from trackfeed.streaming.runs import (
    StreamConfig,
    get_max_batch_bytes,
    read_folder_stream,
)

SNAPSHOT_TABLES = {
    "status_feed": schemas.STATUS_FEED,
    "status_history": schemas.STATUS_HISTORY,
    "sync_feed": schemas.SYNC_FEED,
    "db_status": schemas.TIMED_REPORT,
    "mirror_status": schemas.TIMED_REPORT,
    "csv_exports": schemas.CSV_EXPORTS,
    "arrival_polls": schemas.ARRIVAL_POLLS,
    "arrivals": schemas.ARRIVALS,
    "arrival_topic": schemas.TOPIC_MESSAGES,
    "line_lookup": schemas.LINE_LOOKUP,
    "station_offsets": schemas.STATION_OFFSETS,
    "junk_literals": schemas.JUNK_LITERALS,
}

StartStream = Callable[[DataFrame, StreamConfig], StreamingQuery]


def read_snapshot_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(SNAPSHOT_TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


class Sandbox:
    """An isolated directory and catalog database in shared storage for a single job run."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._name = generate_unique_name("sandbox")

    def read(self, table: str) -> DataFrame:
        """Read a snapshot table."""
        return read_snapshot_table(self.spark, self.data_dir, table)

    def path(self, name: str) -> str:
        """Return the path of the named directory in the sandbox."""
        return f"{get_shared_root(self.spark)}/{self._name}/{name}"

    @cached_property
    def database(self) -> str:
        """The name of the catalog database, which is created on first access."""
        self.spark.sql(
            f"CREATE DATABASE {self._name} LOCATION {sql_string_literal(self.path('warehouse'))}"
        )
        return self._name

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the sandbox database."""
        return f"{self.database}.{name}"

    def source_table(self, table: str) -> str:
        """Register a snapshot table as an external table, intended for reading only."""
        location = qualify_path(self.spark, f"{self.data_dir}/{table}.parquet")
        self.spark.catalog.createTable(
            self.table(table), location, "parquet", SNAPSHOT_TABLES[table]
        )
        return self.table(table)

    def target_table(self, table: str) -> str:
        """Copy a snapshot table into the catalog as a writable target."""
        append_rows(self.read(table), self.table(table))
        return self.table(table)

    def history_by_load_date(self) -> str:
        """Copy ``status_history``, partitioned by load date so days can be rewritten separately."""
        table = self.table("status_history")
        create_target(self.spark, table, partition_by=[LOAD_DATE_COLUMN])
        append_rows(self.read("status_history"), table, [LOAD_DATE_COLUMN])
        return table

    def csv_folder(self) -> str:
        """Write ``csv_exports`` to a landing directory as ``<file_id>.csv`` files."""
        files_df = self.read("csv_exports").selectExpr(
            "file_id || '.csv' AS file_name", "csv_text"
        )
        write_csv_texts(files_df, self.path("csv"))
        return self.path("csv")

    @contextmanager
    def database_table(self, df: DataFrame) -> Iterator[DatabaseTable]:
        """Yield a temporary JDBC table that holds ``df`` until the context exits.

        Uses the database configured on the session, falling back to an embedded Derby database,
        which is only accessible from a local session's own process.
        """
        database = Database.from_settings(self.spark) or self._embedded_database()
        with temporary_table(database, df) as table:
            yield table

    def stream(self, table: str, start_query: StartStream) -> None:
        """Stream a table's files in place, in bounded micro-batches with no ordering guarantee."""
        # The file stream source rejects a single file path but accepts a glob that matches one.
        pattern = f"{self.data_dir}/{{{table}.parquet}}"
        self._work_off(
            read_folder_stream(self.spark, pattern, SNAPSHOT_TABLES[table]), start_query
        )

    def stream_in_order(
        self, table: str, sort_key: Column, start_query: StartStream
    ) -> None:
        """Stream a table in micro-batches ordered by a numeric ``sort_key``.

        Jobs are responsible for ordering rows within a batch. A table that needs several batches
        is range-partitioned by ``sort_key``, and the partitions are processed sequentially.
        """
        size_bytes = get_size_bytes(self.spark, f"{self.data_dir}/{table}.parquet")
        num_batches = math.ceil(size_bytes / get_max_batch_bytes(self.spark))
        if num_batches <= 1:
            self.stream(table, start_query)
            return
        df = self.read(table).withColumn("delivery", sort_key.cast("double"))
        probabilities = [i / num_batches for i in range(1, num_batches)]
        bounds = df.approxQuantile("delivery", probabilities, 0.1 / num_batches)
        batch_index_expr = F.size(
            F.filter(F.lit(bounds), lambda bound: bound < F.col("delivery"))
        )
        batched_df = df.withColumn("delivery", batch_index_expr).hint(
            "rebalance", "delivery"
        )
        batched_df.write.partitionBy("delivery").parquet(self.path("due"))
        for batch_index in range(num_batches):
            filesystem, staged_path = resolve_hadoop_path(
                self.spark, self.path(f"due/delivery={batch_index}")
            )
            if filesystem.exists(staged_path):
                filesystem.rename(
                    staged_path,
                    resolve_hadoop_path(self.spark, self.path(f"landed_{batch_index}"))[
                        1
                    ],
                )
                reader = self.spark.readStream.schema(SNAPSHOT_TABLES[table])
                self._work_off(reader.parquet(self.path("landed_*")), start_query)

    def _work_off(self, stream_df: DataFrame, start_query: StartStream) -> None:
        start_query(
            stream_df, StreamConfig(self.path("checkpoint"), interval=None)
        ).awaitTermination()

    def _embedded_database(self) -> Database:
        sc = self.spark.sparkContext
        root = qualify_path(self.spark, get_shared_root(self.spark))
        if sc.master.partition("[")[0] != "local" or not root.startswith("file:"):
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        database_dir = f"{root.removeprefix('file:')}/database_{sc.applicationId}"
        return Database(f"jdbc:derby:{database_dir};create=true")
