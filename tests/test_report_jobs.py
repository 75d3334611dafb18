"""Test the output of reporting jobs after reruns, failures and interruptions."""

from datetime import date

import pytest

from subtally.functions.periods import DayRange
from subtally.jobs import dated_reports, reporting
from subtally.jobs.rollup_tables import RollupTables
from subtally.operators.reshape import column_labels, transpose
from subtally.plans.runs_sql import DAILY_REPORT_CELLS
from subtally.reports import pack
from subtally.schemas import SUBSCRIPTION_EVENTS
from tests.support import (
    Stopped,
    assert_matches_sql,
    read_csv_files,
    make_event,
    make_event_log,
    collect_sorted,
    corrupt_parquet_files,
    stop_before_change,
    write_parquet,
)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "warehouse"), str(tmp_path / "out")


def test_interrupted_daily_report_publishes_nothing_and_can_be_retried(
    inputs, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(reporting, "yesterday", lambda: date(2024, 11, 6))
    with pytest.raises(Stopped), stop_before_change("channel"):
        reporting.run_daily_report(inputs, *folders)
    assert (
        not (tmp_path / "out").exists()
        and not (tmp_path / "warehouse/exports").exists()
    )

    sheets = reporting.run_daily_report(inputs, *folders)
    assert_matches_sql(pack.unpivot_measures(sheets), DAILY_REPORT_CELLS, inputs.folder)
    published = sorted(path.name for path in (tmp_path / "out").iterdir())
    assert published == [f"PL0{number}_06112024" for number in (1, 2, 3, 4)]


def test_backfill_excludes_days_after_report_date(inputs, folders):
    reporting.run_daily_report(inputs, *folders, "2024-11-20")
    sheets = reporting.run_daily_report(inputs, *folders, "2024-11-06")
    assert_matches_sql(pack.unpivot_measures(sheets), DAILY_REPORT_CELLS, inputs.folder)


def test_rerun_overwrites_only_its_date_and_preserves_row_order(
    inputs, folders, tmp_path
):
    def read_sheet_rows(sheet: str) -> list[list[str]]:
        (rows,) = read_csv_files(tmp_path / "out" / sheet)
        return rows

    reporting.export_report_pack(inputs, *folders, "2024-02-29")
    reporting.export_report_pack(inputs, *folders, "2024-01-01")
    before = read_csv_files(tmp_path / "out")
    january_file = tmp_path / "out/PL01_01012024/PL01/part-00000.csv"
    original_mtime = january_file.stat().st_mtime_ns
    reporting.export_report_pack(inputs, *folders, "2024-02-29")

    assert (
        read_csv_files(tmp_path / "out") == before
        and january_file.stat().st_mtime_ns == original_mtime
    )
    assert read_sheet_rows("PL03_29022024/PL03_new")[0][-1] == "d29"
    month_rows = read_sheet_rows("PL01_29022024/PL01")
    assert [row[:2] for row in month_rows[:2] + month_rows[-1:]] == [
        ["year", "month"],
        ["2024", "1"],
        ["2023", "12"],
    ]
    labels = [row[1] for row in read_sheet_rows("PL02_29022024/PL02")[1:34]]
    assert labels == [*map(str, range(1, 32)), "Lũy kế Tháng", "Lũy kế tới ngày"]


def test_manual_report_publishes_transposed_exports_without_date_suffix(
    inputs, folders, table, tmp_path
):
    sheets = reporting.run_manual_report(inputs, *folders, "2024-10-31")
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "PL01",
        "PL02",
        "PL03",
        "PL04",
    }
    export = table("warehouse/exports/new_by_day").read()
    restored = transpose(
        sheets["PL03_new"], "service_name", column_labels(export, "day"), "day"
    )
    assert (restored.columns, collect_sorted(restored)) == (
        export.columns,
        collect_sorted(export),
    )


def test_refresh_overwrites_and_clears_only_requested_days(spark, tmp_path):
    days = DayRange.of("2024-01-01", "2024-01-03")
    tables = RollupTables(spark, str(tmp_path))
    initial = [
        make_event(n, str(day), "charge", amount=1) for n, day in enumerate(days)
    ]
    tables.refresh(make_event_log(spark, *initial), days)
    corrected = make_event_log(spark, make_event(9, "2024-01-03", "charge", amount=5))
    tables.refresh(corrected, DayRange.of("2024-01-02", "2024-01-03"))
    assert collect_sorted(tables.all_rows()) == [
        ("revenue", date(2024, 1, 1), None, 1, 1),
        ("revenue", date(2024, 1, 3), None, 1, 5),
        ("service_revenue", date(2024, 1, 1), "A", None, 1),
        ("service_revenue", date(2024, 1, 3), "A", None, 5),
    ]


def test_reconcile_recomputes_only_changed_days(spark, tmp_path, table):
    unchanged = [
        make_event(1, "2024-01-10", "charge", amount=1),
        make_event(2, "2024-02-10", "charge", amount=2),
    ]
    to_delete = make_event(3, "2024-03-01", "cancel")
    to_update = make_event(4, "2024-03-02", "charge")
    tables = RollupTables(spark, str(tmp_path))
    events = make_event_log(spark, *unchanged, to_delete, to_update)
    tables.reconcile(events, DayRange.of("2024-01-01", "2024-03-09"))
    february_paths = [
        path for path in table("rollups/revenue").paths() if path.endswith("2024-02")
    ]

    late = [
        make_event(5, "2024-01-11", "charge", amount=5),
        make_event(6, "2020-01-01", "register"),
    ]
    events = make_event_log(
        spark, *unchanged, *late, make_event(4, "2024-03-02", "charge", amount=4)
    )
    days = DayRange.of("2024-01-01", "2024-03-10")
    recomputed_days = sorted(map(str, tables.reconcile(events, days)))
    assert recomputed_days == ["2024-01-11", "2024-03-01", "2024-03-02", "2024-03-10"]
    assert february_paths[0] in table("rollups/revenue").paths()
    assert not tables.reconcile(events, days)

    rebuilt = RollupTables(spark, str(tmp_path / "rebuilt"))
    rebuilt.refresh(events, days)
    assert collect_sorted(tables.all_rows()) == collect_sorted(rebuilt.all_rows())


@pytest.fixture
def log(tmp_path):
    """Return a function that writes one event file per date partition, under a path with special characters."""
    log_dir = tmp_path / "the log+1"

    def write_events(file_stem: str, *events: tuple) -> list[str]:
        for day in {row[1].date() for row in events}:
            day_events = [row for row in events if row[1].date() == day]
            write_parquet(
                log_dir / f"ts_date={day}" / f"{file_stem}.parquet",
                day_events,
                SUBSCRIPTION_EVENTS,
            )
        return [str(log_dir)]

    return write_events


def rebuild_and_collect(
    spark, warehouse_dir, days: DayRange, *events: tuple
) -> list[tuple]:
    tables = RollupTables(spark, str(warehouse_dir))
    tables.refresh(make_event_log(spark, *events), days)
    return collect_sorted(tables.all_rows())


@pytest.mark.parametrize("stop_at", ["service_steps", "log_files"])
def test_catch_up_does_not_reread_unchanged_partitions(
    spark, tmp_path, table, log, stop_at
):
    initial = [
        make_event(1, "2024-01-10", "charge", amount=1),
        make_event(2, "2024-01-11", "charge", amount=2),
        make_event(3, "2024-01-20", "cancel"),
        make_event(4, "2024-01-20", "register", subscriber=2),
    ]
    tables = RollupTables(spark, str(tmp_path))
    tables.catch_up(log("first", *initial), DayRange.of("2024-01-01", "2024-02-09"))
    (january_path,) = table("rollups/revenue").paths()
    for day in ("2024-01-10", "2024-01-20"):
        corrupt_parquet_files(f"{log('none')[0]}/ts_date={day}")

    late = [
        make_event(5, "2024-01-11", "charge", amount=5),
        make_event(6, "2024-01-15", "register"),
        initial[1],
    ]
    paths = log("late", *late)
    days = DayRange.of("2024-01-01", "2024-02-10")
    with pytest.raises(Stopped), stop_before_change(stop_at):
        tables.catch_up(paths, days)
    assert sorted(map(str, tables.catch_up(paths, days))) == [
        "2024-01-11",
        "2024-01-15",
        "2024-02-10",
    ]
    assert not tables.catch_up(paths, days)
    assert january_path in table("rollups/revenue").paths()
    assert collect_sorted(tables.all_rows()) == rebuild_and_collect(
        spark, tmp_path / "new", days, *initial, *late
    )


def test_catch_up_detects_overwritten_and_deleted_files(spark, tmp_path, log):
    days = DayRange.of("2024-01-01", "2024-01-05")
    tables = RollupTables(spark, str(tmp_path))
    registered = make_event(1, "2020-01-01", "register")
    corrected = make_event(3, "2024-01-03", "charge", amount=4)
    initial = [
        registered,
        make_event(2, "2024-01-02", "cancel"),
        make_event(3, "2024-01-03", "charge"),
    ]
    tables.catch_up(log("events", *initial), days)
    next(tmp_path.glob("*/ts_date=2024-01-02/events.parquet")).unlink()
    assert len(tables.catch_up(log("events", corrected), days)) == 2
    expected = rebuild_and_collect(spark, tmp_path / "new", days, registered, corrected)
    assert collect_sorted(tables.all_rows()) == expected


def test_republishing_empty_report_drops_date_partition(spark, table):
    days = DayRange.of("2024-01-01", "2024-01-02")
    reports = table("reports")
    charges = [
        make_event(n, str(day), "charge", amount=1) for n, day in enumerate(days)
    ]
    dated_reports.publish_charge_reports(
        make_event_log(spark, *charges), reports, days, run_no=1
    )
    first_day_path, _ = reports.paths()
    last_day = DayRange.of(days.last)
    dated_reports.publish_charge_reports(
        make_event_log(spark), reports, last_day, run_no=2
    )
    assert collect_sorted(reports.read()) == [(days.first, "A", 1, 1, 1)]
    assert reports.paths() == [first_day_path]
