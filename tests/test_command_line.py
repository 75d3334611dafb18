from decimal import Decimal

import pytest

from subtally.cli import main
from subtally.plans.catalog import all_queries
from subtally.plans.employees_sql import EMPLOYEES_AFTER_UPSERT
from subtally.schemas import ACCOUNTS, CUSTOMERS
from subtally.sources.database import create_embedded_database
from subtally.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    make_df,
    settings,
    collect_sorted,
    write_parquet,
)

DATE_RANGE_ARGS = ["--first", "2024-11-05", "--last", "2024-11-06"]


def test_list_queries_prints_every_query_with_description(capsys):
    assert main(["list-queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (["refresh-rollups", *DATE_RANGE_ARGS], "rollups/accumulated"),
        (["backfill-channels", *DATE_RANGE_ARGS], "channel_reports"),
        (["publish-charges", *DATE_RANGE_ARGS], "charge_reports"),
        (["validate-events"], "clean_events"),
        (["merge-state"], "subscription_state"),
        (
            ["export-service-revenue", "--report-date", "2024-11-06"],
            "exports/service_revenue",
        ),
        (["merge-employees"], "employees"),
        (["activate"], "customers"),
        (["profile-customers", "--report-date", "2024-11-06"], "customer_profiles"),
        (["clean-accounts"], "quarantined_accounts"),
        (["stream", "--job", "channel_report"], "streams/channel_report/result"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_jobs_write_to_the_warehouse(table, awkward_dir, tmp_path, command, written):
    assert main([*command, "--data", awkward_dir, "--warehouse", str(tmp_path)]) == 0
    assert not table(written).read().isEmpty()


def test_employee_commands_seed_target_with_existing_employees(inputs, table, tmp_path):
    main(["merge-employees", "--data", inputs.folder, "--warehouse", str(tmp_path)])
    assert_matches_sql(table("employees").read(), EMPLOYEES_AFTER_UPSERT, inputs.folder)
    (tmp_path / "staff.csv").write_text("header\n123456,A,b,c,1\n")
    path_args = ["--data", inputs.folder, "--warehouse", str(tmp_path / "other")]
    main(["load-employees", *path_args, "--files", str(tmp_path / "staff.csv")])
    assert (
        table("other/employees").read().count() == inputs.read("employees").count() + 1
    )


def test_activate_rerun_ingests_new_customers_exactly_once(table, tmp_path):
    write_parquet(tmp_path / "accounts.parquet", [], ACCOUNTS)
    for ids in ([1], [1, 1, 2], [1, 1, 2]):
        write_parquet(
            tmp_path / "crm_customers.parquet",
            [(n, "0", *[None] * 6) for n in ids],
            CUSTOMERS,
        )
        main(["activate", "--data", str(tmp_path), "--warehouse", str(tmp_path)])
        assert collect_sorted(table("accounts").read()) == [(n, None) for n in ids]
        assert collect_sorted(table("customers").read().select("id", "status")) == [
            (n, "1") for n in ids
        ]


def test_query_accepts_custom_report_date(table, awkward_dir):
    output_table = table("result")
    args = [
        "--data",
        awkward_dir,
        "--report-date",
        "2023-02-01",
        "--output",
        output_table.folder,
    ]
    main(["query", "--name", "service_day_matrix", *args])
    assert output_table.read().columns[-1] == "d28"


def test_sql_command_can_query_input_tables(table, awkward_dir):
    sql = "SELECT channel FROM channels WHERE status = :status"
    output_table = table("result")
    args = [
        "--data",
        awkward_dir,
        "--values",
        '{"status": 0}',
        "--output",
        output_table.folder,
    ]
    main(["sql", "--text", sql, *args])
    assert collect_sorted(output_table.read()) == [("SMS",)]


def test_import_table_creates_input_table_from_jdbc_source(spark, tmp_path):
    database = create_embedded_database(spark)
    rows = [(Decimal(1), "APP", "x"), (Decimal(9), "SMS", "x"), (None, None, "x")]
    schema = "STATUS decimal(9,2), CHANNEL string, NOTE string"
    database.replace("sales", make_df(spark, rows, schema))
    command = ["import-table", "--data", str(tmp_path), "--table", "channels"]
    with settings(spark, {"spark.subtally.jdbc.url": database.options["url"]}):
        main([*command, "--source", "sales", "--split-by", "STATUS"])
    imported_df = Inputs(spark, str(tmp_path)).read("channels")
    assert collect_sorted(imported_df) == [("APP", 1), ("SMS", 9), (None, None)]


def test_rejected_delivery_returns_nonzero_exit_code(table, tmp_path):
    csv_path = tmp_path / "staff.csv"
    csv_path.write_text("header\n1,too,few\n")
    assert (
        main(["load-employees", "--warehouse", str(tmp_path), "--files", str(csv_path)])
        == 1
    )
    assert table("employees").read().isEmpty()


def test_rejects_invalid_date_before_execution():
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "--name",
                "daily_revenue",
                "--data",
                "x",
                "--report-date",
                "6/11/2024",
            ]
        )
