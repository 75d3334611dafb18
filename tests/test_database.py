"""Test JDBC reads and commits against an embedded, in-memory Derby database."""

import re
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit, spark_partition_id

from subtally import schemas
from subtally.cli import main
from subtally.functions.periods import DayRange
from subtally.operators.pruning import filter_by_days
from subtally.plans.employees_sql import EMPLOYEES_AFTER_UPSERT
from subtally.sources.database import (
    Database,
    get_configured_database,
    create_embedded_database,
)
from subtally.sources.inputs import Inputs
from tests.support import (
    parse_ts,
    make_df,
    settings,
    collect_sorted,
    corrupt_parquet_files,
)


@pytest.fixture
def database(spark):
    embedded_db = create_embedded_database(spark)
    with settings(spark, {"spark.subtally.jdbc.url": embedded_db.options["url"]}):
        yield embedded_db


def test_replace_append_and_parallel_read(spark, database):
    for count in (5, 100):
        database.replace("numbers", make_df(spark, zip(range(count)), "N bigint"))
    database.append("numbers", make_df(spark, [(None,), (7,)], "N bigint"))
    df = database.read("numbers", split_by="N")
    assert collect_sorted(df) == [*sorted((n,) for n in [*range(100), 7]), (None,)]
    assert df.select(spark_partition_id()).distinct().count() == database.connections


def test_replace_preserves_schema_and_rolls_back_on_failure(spark, database):
    database.commit(
        ["CREATE TABLE copy (created_at TIMESTAMP, n BIGINT NOT NULL PRIMARY KEY)"]
    )
    rows = [
        (parse_ts("2024-03-10 02:30:00.000001"), 1),
        (parse_ts("2024-11-03 01:30"), 2),
        (None, 3),
    ]
    valid_df = make_df(spark, rows, "created_at timestamp_ntz, n bigint")
    assert collect_sorted(database.round_trip("copy", valid_df, "created_at")) == rows
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace("copy", valid_df.withColumn("n", lit(1).cast("bigint")))
    assert collect_sorted(database.read("copy")) == rows


def test_replace_rewrites_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_append, writes = Database.append, []

    def duplicate_first_append(self, table, df):
        original_append(self, table, df if writes else df.union(df))
        writes.append(table)

    monkeypatch.setattr(Database, "append", duplicate_first_append)
    database.replace("numbers", spark.range(10))
    assert (len(writes), database.read("numbers").count()) == (2, 10)


def test_rejects_timestamp_ntz_in_non_utc_jvm(spark, database):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Asia/Tokyo"))
    try:
        with pytest.raises(RuntimeError, match=re.escape("-Duser.timezone=UTC")):
            database.append(
                "times", make_df(spark, [(parse_ts("2024-01-01"),)], "t timestamp_ntz")
            )
    finally:
        timezone_class.setDefault(original_timezone)


def test_database_uses_session_config_and_hides_credentials(spark):
    assert get_configured_database(spark) is None
    # The URL and password are fake test values.
    options = {"url": "jdbc:derby:memory:unused", "password": "not-a-secret"}
    jdbc_conf = {**options, "connections": "3"}
    with settings(
        spark, {f"spark.subtally.jdbc.{name}": v for name, v in jdbc_conf.items()}
    ):
        database = get_configured_database(spark)
    assert (database.options, database.connections) == (options, 3)
    assert "not-a-secret" not in repr(database)


def test_import_overwrites_only_requested_date_partitions(spark, database, tmp_path):
    def make_postings(quantity: int, *days: int) -> list[tuple]:
        return [
            ("APP", quantity, parse_ts(f"2024-11-0{day} 23:59:59.999999"))
            for day in days
        ]

    undated_rows = [("APP", 9, None)]
    command = [
        "import-table",
        "--data",
        str(tmp_path),
        "--table",
        "channel_daily",
        "--source",
        "sales",
    ]
    database.replace(
        "sales",
        make_df(spark, make_postings(1, 1, 2, 3) + undated_rows, schemas.CHANNEL_DAILY),
    )
    main(command)
    database.replace(
        "sales", make_df(spark, make_postings(2, 1, 3, 4, 5), schemas.CHANNEL_DAILY)
    )
    inputs = Inputs(spark, str(tmp_path))
    for _ in range(2):
        main([*command, "--first", "2024-11-02", "--last", "2024-11-04"])
        imported_df = inputs.read("channel_daily").select(schemas.CHANNEL_DAILY.names)
        assert (
            collect_sorted(imported_df)
            == make_postings(1, 1) + make_postings(2, 3, 4) + undated_rows
        )

    corrupt_parquet_files(
        next(
            path
            for path in inputs.paths("channel_daily")
            if path.endswith("2024-11-01")
        )
    )
    pruned_df = filter_by_days(
        inputs.read("channel_daily"), "created_at", DayRange.of(date(2024, 11, 3))
    )
    assert pruned_df.count() == 1


def test_push_table_writes_only_columns_in_target_schema(spark, database, table):
    database.commit(
        ["CREATE TABLE numbers (id BIGINT)", "INSERT INTO numbers VALUES (7)"]
    )
    table("numbers").replace(spark.range(2).withColumn("extra", lit(1)))
    main(["push-table", "--stored", table("numbers").folder, "--target", "numbers"])
    assert collect_sorted(database.read("numbers")) == [(0,), (1,)]
