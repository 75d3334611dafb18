"""Read and write relational database tables over JDBC.

Data is transferred between the database and the executors. The driver's connection only executes
SQL statements, which apply the contents of a staging table in a single transaction.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, reflect
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from subtally.functions.periods import ONE_DAY, DayRange
from subtally.session import is_local_mode

logger = logging.getLogger(__name__)

_SETTINGS_PREFIX = "spark.subtally.jdbc."
_DEFAULT_CONNECTIONS = 8
_WRITE_ATTEMPTS = 3
_UTC_NAMES = {"UTC", "GMT", "UCT", "Z", "Zulu", "Universal"}
_DERBY_DECIMAL_DIGITS = 31


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `options` holds the Spark JDBC options, including `url` and any
    credentials, and `connections` is the maximum number of concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = _DEFAULT_CONNECTIONS

    def read(
        self, table: str, split_by: str | None = None, predicate: str = "1 = 1"
    ) -> DataFrame:
        """Read the rows matching the SQL `predicate` in parallel, using equal-width ranges of the
        numeric or temporal column `split_by`. Rows where it is null are included. Omit `split_by`
        only for small tables."""
        range_predicates = ["1 = 1"]
        if split_by is not None:
            column = self.columns(table)[split_by.lower()]
            bounds_query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table} WHERE {predicate}"
            low, high = self._ask(bounds_query)
            steps = range(1, self.connections if low is not None else 1)
            range_predicates = _build_partition_predicates(
                column, [low + (high - low) * n // self.connections for n in steps]
            )
        return self._read_each(
            table, [f"({predicate}) AND ({p})" for p in range_predicates]
        )

    def read_days(self, table: str, time_column: str, days: DayRange) -> DataFrame:
        """Read the rows whose `time_column` falls within `days`."""
        column = self.columns(table)[time_column.lower()]
        predicate = f"{column} >= {_to_jdbc_literal(days.first)} AND {column} < {_to_jdbc_literal(days.last + ONE_DAY)}"
        return self.read(table, time_column, predicate)

    def columns(self, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to their quoted SQL identifiers."""
        dialect = self._java("org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.options["url"]
        )
        names = self._reader().load(dbtable=table).columns
        return {name.lower(): dialect.quoteIdentifier(name) for name in names}

    def create(
        self,
        table: str,
        schema: StructType,
        primary_key: str | None = None,
        index: str | None = None,
    ) -> None:
        """Create a table if it does not exist, with an optional single-column primary key or index."""
        if self._exists(table):
            return
        varchar_columns = self._too_wide(schema)
        columns = [
            StructField(
                c.name,
                StringType() if c.name in varchar_columns else c.dataType,
                c.name != primary_key,
            )
            for c in schema
        ]
        writer = self._writer(
            table, self.spark.createDataFrame([], StructType(columns)).limit(0)
        )
        if varchar_columns:
            writer = writer.option(
                "createTableColumnTypes",
                ",".join(f"{n} VARCHAR(41)" for n in varchar_columns),
            )
        writer.save()
        if primary_key:
            self.commit(
                [
                    f"ALTER TABLE {table} ADD PRIMARY KEY ({self.columns(table)[primary_key]})"
                ]
            )
        if index:
            index_name = f"{table.rpartition('.')[2]}_by_{index}"
            self.commit(
                [f"CREATE INDEX {index_name} ON {table} ({self.columns(table)[index]})"]
            )

    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite a table with `df`. An existing table keeps its schema, keys and
        indexes, and is left unchanged if the new rows violate them."""
        self.create(table, df.schema)
        with self.staged(f"{table}_staging", df) as staging_table:
            target = self.columns(table)
            source = self.columns(staging_table)
            insert_list, select_list = (
                ", ".join(columns[name] for name in source)
                for columns in (target, source)
            )
            insert = f"INSERT INTO {table} ({insert_list}) SELECT {select_list} FROM {staging_table}"
            self.commit([f"DELETE FROM {table}", insert])

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows with at-least-once semantics. Use a primary key if duplicates are unacceptable."""
        self._require_utc(df.schema)
        df = df.withColumns(
            {n: col(n).cast("string") for n in self._too_wide(df.schema)}
        )
        self._writer(table, df.repartition(self.connections)).mode("append").save()

    @contextmanager
    def staged(
        self, staging_table: str, df: DataFrame, index: str | None = None
    ) -> Iterator[str]:
        """Load exactly the rows of `df` into `staging_table`, and truncate it when the block succeeds.

        Each task commits independently, so a task retried after an executor failure can insert
        duplicates. The row count is therefore validated, and the write is retried on a mismatch.
        """
        self.create(staging_table, df.schema, index=index)
        expected_count = df.count()
        truncate = [f"TRUNCATE TABLE {staging_table}"]
        for _ in range(_WRITE_ATTEMPTS):
            self.commit(truncate)
            self.append(staging_table, df)
            (actual_count,) = self._ask(f"SELECT COUNT(*) AS n FROM {staging_table}")
            if actual_count == expected_count:
                break
            logger.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                actual_count,
                expected_count,
            )
        else:
            raise RuntimeError(
                f"could not write exactly {expected_count} rows to {staging_table}"
            )
        yield staging_table
        self.commit(truncate)

    def commit(self, statements: Sequence[str]) -> None:
        """Execute SQL statements in a single transaction."""
        properties = self._java("java.util.Properties")()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = self._java("java.sql.DriverManager").getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def round_trip(self, table: str, df: DataFrame, split_by: str) -> DataFrame:
        """Overwrite a table with `df` and read it back, partitioned by approximate quantiles of the
        temporal column `split_by`. A newly created table is indexed on that column."""
        self.create(table, df.schema, index=split_by)
        self.replace(table, df)
        percentiles = [n / self.connections for n in range(self.connections)]
        (split_points,) = df.select(percentile_approx(split_by, percentiles)).first()
        return self._read_each(
            table,
            _build_partition_predicates(
                self.columns(table)[split_by], (split_points or [])[1:]
            ),
        )

    def _read_each(self, table: str, predicates: list[str]) -> DataFrame:
        df = self._reader().jdbc(self.options["url"], table, predicates=predicates)
        self._require_utc(df.schema)
        return df

    def _exists(self, table: str) -> bool:
        """Treat any failure as a missing table, as Spark does. Other errors surface on creation."""
        try:
            return bool(self.columns(table))
        except (Py4JJavaError, PySparkException):
            return False

    def _too_wide(self, schema: StructType) -> list[str]:
        """Return the decimal columns that Derby would round. These are stored losslessly as strings."""
        if not self.options["url"].startswith("jdbc:derby:"):
            return []
        decimals = (c for c in schema if isinstance(c.dataType, DecimalType))
        return [
            c.name for c in decimals if c.dataType.precision > _DERBY_DECIMAL_DIGITS
        ]

    def _require_utc(self, schema: StructType) -> None:
        """Require UTC for TimestampNTZ columns, which JDBC would shift using the JVM's time zone."""
        if not any(isinstance(c.dataType, TimestampNTZType) for c in schema):
            return
        zone = reflect(lit("java.time.ZoneId"), lit("systemDefault"))
        zones = {
            name
            for (name,) in self.spark.range(self.connections).select(zone).collect()
        }
        zones.add(self._java("java.time.ZoneId").systemDefault().getId())
        if non_utc_zones := sorted(
            name for name in zones if name.removeprefix("Etc/") not in _UTC_NAMES
        ):
            raise RuntimeError(
                f"start all JVMs with -Duser.timezone=UTC, not in {non_utc_zones[0]}"
            )

    def _ask(self, query: str) -> tuple:
        return self._reader().load(query=query).first()

    def _reader(self) -> DataFrameReader:
        """Build a reader. Predicate pushdown defaults to off because database collations differ."""
        defaults = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "pushDownPredicate": "false",
        }
        return self.spark.read.format("jdbc").options(**{**defaults, **self.options})

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self.options, dbtable=table)

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database named by the session's `spark.subtally.jdbc.<option>` settings, if any. The
    option `connections` says how many it can take at once."""
    options = {
        name.removeprefix(_SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(_SETTINGS_PREFIX)
    }
    options.pop("connections", None)
    return (
        Database(spark, options, _get_max_connections(spark))
        if "url" in options
        else None
    )


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database for local testing. It opens no port, so it is only
    accessible from the driver process and cannot be used on a cluster."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {_SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:subtally{uuid4().hex};create=true"
    return Database(spark, {"url": url}, _get_max_connections(spark))


def _get_max_connections(spark: SparkSession) -> int:
    return int(
        spark.conf.get(f"{_SETTINGS_PREFIX}connections", str(_DEFAULT_CONNECTIONS))
    )


def _build_partition_predicates(column: str, split_points: Sequence) -> list[str]:
    """Build range predicates such that every row matches exactly one."""
    bounds = [_to_jdbc_literal(point) for point in sorted(set(split_points))]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def _to_jdbc_literal(value: object) -> str:
    """Format a SQL literal, using the portable JDBC escape syntax for dates and timestamps."""
    if not isinstance(value, date):
        return str(value)
    timestamp = (
        value
        if isinstance(value, datetime)
        else datetime.combine(value, datetime.min.time())
    )
    return f"{{ts '{timestamp.isoformat(' ')}'}}"
