"""Parallel reads and transactional writes for relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from trackfeed.operators.conform import SchemaMismatch, conform_to_schema
from trackfeed.operators.narrowing import TimeSpan, collect_bounded, time_spans
from trackfeed.session import get_settings_by_prefix
from trackfeed.storage import create_local_dataframe, generate_unique_name

SETTINGS_PREFIX = "spark.trackfeed.jdbc."
MAX_UPLOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are Spark JDBC options such as user and password."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build from the ``spark.trackfeed.jdbc.*`` settings, or return None if no URL is set."""
        options = get_settings_by_prefix(spark, SETTINGS_PREFIX)
        url = options.pop("url", None)
        connections = options.pop("connections", cls.connections)
        return cls(url, options, int(connections)) if url else None

    @property
    def options(self) -> dict[str, str]:
        """JDBC options applied to every read and write."""
        batch_options = {"fetchsize": "10000", "batchsize": "10000"}
        return {**batch_options, "preferTimestampNTZ": "true", **self.properties}


class DatabaseTable:
    """A database table accessed over JDBC.

    Spark commits JDBC writes per task, so an interrupted job leaves a partial write and a retried
    task may write duplicates. Rows are therefore uploaded to a staging table, verified by row
    count, and moved to the target table in a single transaction.
    """

    def __init__(self, spark: SparkSession, database: Database, name: str) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self._check_time_zone()

    def read(
        self,
        schema: StructType,
        partition_column: str,
        spans: Sequence[TimeSpan] | None = None,
    ) -> DataFrame:
        """Read the table in non-overlapping partitions, within the configured connection limit.

        Partitions are time ranges of ``partition_column`` with roughly equal row counts.
        ``spans`` limits the read to those inclusive time ranges and is pushed down to the database.
        """
        column = self._column(partition_column)
        span_filter = (
            "1 = 1" if spans is None else _build_range_predicate(column, spans)
        )
        daily_stats = self._select(
            f"SELECT MIN({column}) AS earliest, MAX({column}) AS latest, COUNT(*) AS held"
            f" FROM {self.name} WHERE {span_filter} GROUP BY CAST({column} AS DATE)"
        )
        predicates = build_time_partition_predicates(
            column, daily_stats, self.database.connections
        )
        return self._read_shares(
            schema, [f"({predicate}) AND {span_filter}" for predicate in predicates]
        )

    def read_texts(self, schema: StructType, partition_column: str) -> DataFrame:
        """Like :meth:`read`, but for timestamps stored as text, partitioned by their last digit."""
        column = self._column(partition_column)
        connections = min(self.database.connections, 10)
        predicates = [
            " OR ".join(
                f"{column} LIKE '%{digit}'"
                for digit in range(partition_id, 10, connections)
            )
            for partition_id in range(1, connections)
        ]
        catch_all_predicate = (
            f"{column} IS NULL OR NOT ({' OR '.join(predicates) or '1 = 0'})"
        )
        return self._read_shares(schema, [catch_all_predicate, *predicates])

    def is_empty(self) -> bool:
        """Return whether the table is empty, fetching at most one row."""
        with self._transaction() as statement:
            statement.setMaxRows(1)
            return not statement.executeQuery(f"SELECT 1 FROM {self.name}").next()

    def count(self) -> int:
        """Return the row count, computed in the database."""
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {self.name}")
            result.next()
            return result.getLong(1)

    def create(self, schema: StructType) -> None:
        """Create the table, which must not exist."""
        empty_df = create_local_dataframe(self.spark, [], schema)
        empty_df.write.jdbc(
            self.database.url, self.name, "errorifexists", self.database.options
        )

    def fill(self, rows: DataFrame) -> None:
        """Upload ``rows`` to the table, which must be empty, retrying on a row count mismatch."""
        expected_count = rows.count()
        options = {
            **self.database.options,
            "numPartitions": str(self.database.connections),
        }
        for _ in range(MAX_UPLOAD_ATTEMPTS):
            rows.write.jdbc(self.database.url, self.name, "append", options)
            if self.count() == expected_count:
                return
            self.execute(f"DELETE FROM {self.name}")
        raise OSError(
            f"retried tasks wrote rows twice in each of {MAX_UPLOAD_ATTEMPTS} uploads"
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` atomically."""
        with temporary_table(self.database, rows) as staging:
            self.execute(self._insert_from(staging, rows.columns))

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows, preserving the table's definition, indexes and grants.

        Existing rows are replaced atomically. An empty table has no data to protect, so it is
        loaded without staging, which halves the work of an initial load.
        """
        if self.is_empty():
            self.fill(rows)
            return
        with temporary_table(self.database, rows) as staging:
            self.execute(
                f"DELETE FROM {self.name}", self._insert_from(staging, rows.columns)
            )

    def upsert(
        self, rows: DataFrame, stale_keys_df: DataFrame, time_column: str
    ) -> None:
        """Delete the rows matching ``stale_keys_df`` and insert ``rows`` in one transaction.

        ``time_column`` is a timestamp column of the key; the delete is limited to its time ranges.
        """
        spans = time_spans(stale_keys_df.select(time_column))
        if not spans:
            self.append(rows)
            return
        with (
            temporary_table(self.database, rows) as staging,
            temporary_table(self.database, stale_keys_df) as keys_table,
        ):
            index_column = keys_table._column(time_column)
            self.execute(
                f"CREATE INDEX {keys_table.name}_i ON {keys_table.name} ({index_column})"
            )
            join_condition = " AND ".join(
                self._equal(
                    f"k.{keys_table._column(name)}",
                    f"{self.name}.{self._column(name)}",
                    dtype,
                )
                for name, dtype in stale_keys_df.dtypes
            )
            self.execute(
                f"DELETE FROM {self.name} WHERE {_build_range_predicate(self._column(time_column), spans)}"
                f" AND EXISTS (SELECT 1 FROM {keys_table.name} k WHERE {join_condition})",
                self._insert_from(staging, rows.columns),
            )

    def delete_junk(self, column: str, header: str | None = None) -> None:
        """Atomically delete the rows where ``column`` is null or exactly equals ``header``."""
        column = self._column(column)
        predicates = [f"{column} IS NULL"]
        if header is not None:
            predicates.append(
                self._equal(self._dialect.compileValue(header), column, "string")
            )
        self.execute(f"DELETE FROM {self.name} WHERE {' OR '.join(predicates)}")

    def execute(self, *statements: str) -> None:
        """Run SQL statements in a single transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    @contextmanager
    def _transaction(self):
        jvm = self.spark._jvm
        settings = {
            **self.database.options,
            "url": self.database.url,
            "dbtable": self.name,
        }
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(jvm.PythonUtils.toScalaMap(settings))
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @cached_property
    def _dialect(self):
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.database.url)

    @cached_property
    def _quoted_columns(self) -> dict[str, str]:
        table_df = self.spark.read.jdbc(
            self.database.url, self.name, properties=self.database.options
        )
        return {
            name.lower(): self._dialect.quoteIdentifier(name)
            for name in table_df.columns
        }

    def _column(self, name: str) -> str:
        if name.lower() not in self._quoted_columns:
            raise SchemaMismatch(f"{self.name} lacks the column {name}")
        return self._quoted_columns[name.lower()]

    def _check_time_zone(self) -> None:
        """Raise if the JVM time zone would shift written timestamps relative to SQL literals."""
        local_datetime_cls = getattr(self.spark._jvm, "java.time.LocalDateTime")
        for sample_time in ("2025-01-01T12:00", "2025-07-01T12:00"):
            jdbc_timestamp = self._dialect.convertTimestampNTZToJavaTimestamp(
                local_datetime_cls.parse(sample_time)
            )
            if jdbc_timestamp.toLocalDateTime().toString() != sample_time:
                raise ValueError(
                    "this database needs -Duser.timezone=UTC in all of Spark's JVMs"
                )

    def _read_shares(self, schema: StructType, predicates: list[str]) -> DataFrame:
        url = self.database.url
        options = self.database.options
        df = self.spark.read.jdbc(
            url, self.name, predicates=predicates, properties=options
        )
        return conform_to_schema(df, schema)

    def _select(self, query: str) -> list[Row]:
        reader = self.spark.read.format("jdbc").options(**self.database.options)
        return collect_bounded(
            reader.options(url=self.database.url, query=query).load()
        )

    def _insert_from(self, staging: DatabaseTable, columns: Sequence[str]) -> str:
        return (
            f"INSERT INTO {self.name} ({', '.join(map(self._column, columns))})"
            f" SELECT {', '.join(map(staging._column, columns))} FROM {staging.name}"
        )

    def _equal(self, left: str, right: str, dtype: str) -> str:
        if dtype == "string" and self.database.url.startswith("jdbc:derby:"):
            # Derby cannot compare CLOBs with "=", and ignores trailing spaces in VARCHARs.
            return f"LENGTH({left}) = LENGTH({right}) AND LOCATE({left}, {right}) = 1"
        return f"{left} = {right}"


@contextmanager
def temporary_table(database: Database, rows: DataFrame) -> Iterator[DatabaseTable]:
    """Yield a uniquely named table loaded with ``rows``, and drop it on exit."""
    table = DatabaseTable(
        rows.sparkSession, database, generate_unique_name("trackfeed")
    )
    table.create(rows.schema)
    try:
        table.fill(rows)
        yield table
    finally:
        table.execute(f"DROP TABLE {table.name}")


def build_time_partition_predicates(
    column: str, daily_stats: Sequence[tuple], connections: int
) -> list[str]:
    """Build at most ``connections`` SQL predicates that partition all rows roughly evenly.

    ``daily_stats`` holds each day's min timestamp, max timestamp and row count, plus a
    ``(None, None, count)`` entry for null timestamps. Splitting by row count rather than into
    equal-width time ranges prevents an outlier date from skewing all rows into one partition.
    """
    sorted_days = sorted(
        (min_ts, max_ts, int(count))
        for min_ts, max_ts, count in daily_stats
        if min_ts is not None
    )
    non_null_count = sum(count for *_, count in sorted_days)
    null_count = sum(int(count) for min_ts, _, count in daily_stats if min_ts is None)
    use_null_partition = (
        connections > 1 and 2 * null_count * connections > non_null_count + null_count
    )
    num_ranges = connections - use_null_partition

    bounds, running_count = [], 0
    for min_ts, max_ts, count in sorted_days:
        while (
            len(bounds) < num_ranges - 1
            and (target_count := non_null_count * (len(bounds) + 1) / num_ranges)
            < running_count + count
        ):
            bounds.append(
                _format_jdbc_timestamp(
                    min_ts
                    + (max_ts - min_ts) * ((target_count - running_count) / count)
                )
            )
        running_count += count

    predicates = [f"{column} IS NOT NULL"]
    if bounds:
        inner_predicates = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        predicates = [
            f"{column} < {bounds[0]}",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]
    if use_null_partition:
        return [f"{column} IS NULL", *predicates]
    return [f"{column} IS NULL OR {predicates[0]}", *predicates[1:]]


def _build_range_predicate(column: str, spans: Sequence[TimeSpan]) -> str:
    predicates = [
        f"{column} BETWEEN {_format_jdbc_timestamp(start)} AND {_format_jdbc_timestamp(end)}"
        for start, end in spans
    ]
    return f"({' OR '.join(predicates) or '1 = 0'})"


def _format_jdbc_timestamp(timestamp: datetime) -> str:
    """Format a timestamp literal in JDBC escape syntax, which is portable across databases."""
    return f"{{ts '{timestamp.isoformat(sep=' ')}'}}"
