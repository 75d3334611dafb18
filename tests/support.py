"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtally.schemas import INPUT_TABLES, SUBSCRIPTION_EVENTS
from subtally.storage.filesystem import FileSystem

parse_ts = datetime.fromisoformat


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_event(
    event_id, ts, action, subscriber=1, service="A", channel="APP", amount=None
) -> tuple:
    """Build an event log row whose `received_at` equals its event time."""
    decimal_amount = None if amount is None else Decimal(amount)
    return (
        event_id,
        parse_ts(ts),
        subscriber,
        service,
        channel,
        action,
        decimal_amount,
        parse_ts(ts),
    )


def make_event_log(spark: SparkSession, *events: tuple) -> DataFrame:
    return make_df(spark, events, SUBSCRIPTION_EVENTS)


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, excluding floats from the sort key because they are inexact."""

    def sort_key(row: tuple) -> list:
        return [
            (v is None, 0 if v is None else v) for v in row if not isinstance(v, float)
        ]

    return sorted(rows, key=sort_key)


def collect_sorted(table: DataFrame | pa.Table) -> list[tuple]:
    return sort_nulls_last(collect_tuples(table))


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, ignoring row order."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def read_csv_files(directory: Path) -> list[list[list[str]]]:
    """Recursively read CSV files with a standard parser and return each file's rows, header first."""
    contents = (path.read_bytes().decode() for path in sorted(directory.rglob("*.csv")))
    return [list(csv.reader(io.StringIO(content, newline=""))) for content in contents]


def corrupt_parquet_files(directory: str) -> None:
    """Zero out the Parquet files under `directory`, preserving their sizes and timestamps."""
    for path in Path(directory.removeprefix("file:")).rglob("*.parquet"):
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_change(table: str, skip: int = 0) -> Iterator[None]:
    """Allow `skip` commits to the table whose directory is named `table`, then raise `Stopped` before
    the next one. Its data files are already written, as if the job were killed just before committing.
    """
    create_text = FileSystem.create_text
    commit_paths = []

    def failing_create_text(fs: FileSystem, path: str, text: str) -> None:
        if f"/{table}/versions/" in path:
            commit_paths.append(path)
            if len(commit_paths) > skip:
                raise Stopped(table)
        create_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "create_text", failing_create_text)
        yield


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
