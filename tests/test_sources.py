import csv
import io
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from subtally.jobs.exports import export_csv
from subtally.schemas import EMPLOYEES
from subtally.sources.sql_text import run_sql
from subtally.sources.strict_csv import parse_records, read_csv, read_records
from subtally.storage.filesystem import FileSystem
from subtally.storage.published import read_published
from tests.awkward_tables import TEXTS
from tests.support import (
    Stopped,
    read_csv_files,
    make_df,
    settings,
    collect_sorted,
    collect_tuples,
)


def test_parse_records_distinguishes_null_empty_and_quoted_fields(spark):
    records = {
        '1,"a,b","say ""hi""","two\nlines",5': (1, "a,b", 'say "hi"', "two\nlines", 5),
        '2,,"",NULL,': (2, None, "", "NULL", None),
        '" +007.50 ", a ,\\,"\\","-01"': (Decimal("7.5"), " a ", "\\", "\\", -1),
        ",,,,": (None,) * 5,
    }
    parsed_df = parse_records(
        make_df(spark, zip(records), "raw_record string"), EMPLOYEES
    )
    assert collect_tuples(parsed_df) == [
        (raw, *values, None) for raw, values in records.items()
    ]


def test_parse_records_reports_first_error_per_record(spark):
    # These records are intentionally malformed.
    expected_errors = {
        "1,a,b,c": "fields",
        "1,a,b,c,1,": "fields",
        '1,a"a,b,c,1': "fields",
        '1,"a" ,b,c,1': "fields",
        "1,a,b,c,1\n": "fields",
        "x,a,b,c,x": "serial_number",
        '"",a,b,c,1': "serial_number",
        "0.12345678901,a,b,c,1": "serial_number",
        "1,a,b,c,2147483648": "leave",
        "1,a,b,c,1.0": "leave",
    }
    parsed_df = parse_records(
        make_df(spark, zip(expected_errors), "raw_record string"), EMPLOYEES
    )
    assert (
        dict(collect_tuples(parsed_df.select("raw_record", "fault"))) == expected_errors
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_handles_multiline_records_across_splits(spark, tmp_path, line_end):
    rows = [(str(n), text, "x\n" * (n % 7)) for n, text in enumerate(TEXTS[:-1] * 20)]
    content = io.StringIO()
    writer = csv.writer(content, quoting=csv.QUOTE_NOTNULL, lineterminator=line_end)
    writer.writerows([("n", "a\nheader", "b"), *rows])
    (tmp_path / "big.csv").write_bytes(content.getvalue().encode())
    (tmp_path / "small.csv").write_text("n,a,b\nlast,no,line end")

    schema = StructType.fromDDL("n string, a string, b string")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        parsed_df = read_csv(spark, [str(tmp_path)], schema)
        result = collect_tuples(parsed_df.select("n", "a", "b", "fault"))
    assert sorted(result) == sorted(
        (*row, None) for row in [*rows, ("last", "no", "line end")]
    )


@pytest.mark.parametrize("block_bytes", ["128m", "2000"])
def test_malformed_quotes_do_not_consume_subsequent_records(
    spark, tmp_path, block_bytes
):
    # These records are intentionally malformed.
    invalid = [
        '1,disk 5",b,c,1',
        '1,"ends badly,b,c,1',
        '1,a,"b"b,c,1',
        '1,"never closed,b,c,1',
    ]
    valid = ['2,"a\n"",\n","b\n",c,1', *["2,a,b,c,1"] * 300]
    lines = [
        invalid[0],
        *valid,
        invalid[1],
        *valid[1:],
        invalid[2],
        *valid,
        invalid[3],
        *valid[1:],
    ]
    (tmp_path / "staff.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        parsed_df = parse_records(read_records(spark, [str(tmp_path)]), EMPLOYEES)
        result = collect_sorted(parsed_df.select("offset", "raw_record", "fault"))
    assert [row[1:] for row in result] == [
        (x, "fields" if x in invalid else None) for x in lines
    ]


def read_exported_ids(directory: Path) -> list[int]:
    files = read_csv_files(directory)
    assert all(rows[0] == ["id"] for rows in files)
    return sorted(int(value) for rows in files for (value,) in rows[1:])


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    assert export_csv(spark.range(0, 9, numPartitions=3), str(tmp_path)) == 9
    assert export_csv(spark.range(10, 14, numPartitions=2), str(tmp_path)) == 4
    assert read_exported_ids(tmp_path) == [10, 11, 12, 13]
    assert spark.read.csv(f"{tmp_path}/*.csv", header=True).count() == 4
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_interrupted_export_never_exposes_duplicate_rows(spark, tmp_path, monkeypatch):
    df = spark.range(0, 6, numPartitions=3)
    move_over = FileSystem.move_over
    snapshots = []
    export_csv(df, str(tmp_path))

    def failing_move_over(fs, source, target):
        snapshots.append(read_exported_ids(tmp_path))
        if source.endswith(".tmp") and target.endswith("part-00001.csv"):
            raise Stopped
        move_over(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileSystem, "move_over", failing_move_over)
        export_csv(df.selectExpr("5 - id AS id"), str(tmp_path))
    assert snapshots[0] == list(range(6)) and all(
        len(ids) == len(set(ids)) for ids in snapshots
    )
    with pytest.raises(RuntimeError, match="did not finish"):
        read_published(spark, str(tmp_path), df.schema)
    export_csv(df, str(tmp_path))
    assert read_exported_ids(tmp_path) == list(range(6))


def test_export_rejects_empty_dataframe(spark, tmp_path):
    with pytest.raises(ValueError, match="no rows"):
        export_csv(spark.range(0), str(tmp_path / "export"))
    assert not (tmp_path / "export").exists()


def test_bound_parameters_prevent_sql_injection(spark):
    # Sample SQL injection payload.
    value = "x' OR '1'='1"
    df = make_df(spark, [("x",), (value,)], "name string")
    result_df = run_sql(
        spark, "FROM names SELECT * WHERE name = :v", {"v": value}, {"names": df}
    )
    assert collect_tuples(result_df) == [(value,)]
    assert not spark.catalog.tableExists("names")


def test_run_sql_raises_on_unbound_parameter_or_invalid_date(spark):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_sql(spark, "SELECT :a, :b", {"a": 1})
    with pytest.raises(ValueError):
        run_sql(spark, "SELECT :input_date", {"input_date": "2024-13-06"})


def test_run_sql_preserves_existing_temp_views(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    assert (
        run_sql(spark, "FROM numbers", tables={"numbers": spark.range(5)}).count() == 5
    )
    assert spark.table("numbers").count() == 1
    spark.catalog.dropTempView("numbers")
