"""Test table maintenance jobs for idempotency, invalid input handling and crash recovery."""

from datetime import date

import pytest

from subtally import schemas
from subtally.analytics import staff
from subtally.functions.periods import DayRange
from subtally.jobs import employees, event_log
from subtally.plans.rollups_sql import SUBSCRIPTION_STATES
from subtally.reports.rollups import count_daily_active_subscribers
from subtally.sources.staff_records import get_invalid_records
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_df,
    collect_sorted,
    stop_before_change,
)

HEADER = "Serial Number,Company Name,Employee Markme,Description,Leave\n"
ACTIVATED = [(1, "1"), (1, "1"), (2, "1"), (3, None), (4, "1"), (4, "1"), (None, "0")]


@pytest.fixture
def load(tmp_path, table):
    """Provide a function that loads a delivery (one CSV file per argument) and returns the employee rows."""

    def load_delivery(*file_contents: str) -> list[tuple]:
        paths = [tmp_path / f"staff_{index}.csv" for index in range(len(file_contents))]
        for path, records in zip(paths, file_contents, strict=True):
            path.write_text(HEADER + records)
        employees.load_delivery(
            list(map(str, paths)), table("employees"), table("staging")
        )
        return collect_sorted(table("employees").read())

    return load_delivery


def test_interrupted_load_can_be_retried(load):
    unchanged_row = (2, "Keep", "c", "y", 3)
    assert load("1,Old,a,x,1\n", "2,Keep,c,y,3\n") == [
        (1, "Old", "a", "x", 1),
        unchanged_row,
    ]
    delivery = '01.0,New,b,,2\n3,Fresh,"","two\nlines",\n'
    with pytest.raises(Stopped), stop_before_change("employees"):
        load(delivery)
    expected = [
        (1, "Old", "b", None, 2),
        unchanged_row,
        (3, "Fresh", "", "two\nlines", None),
    ]
    assert load(delivery) == expected
    assert load(delivery) == expected


# The second file of each delivery is intentionally invalid.
@pytest.mark.parametrize(
    ("records", "faults"),
    [
        ("2.00,B,b,b,2\n", {"repeated_key": 2}),
        (
            ",C,c,c,3\n3,C,c,c,many\nx,C,c,c,3\n",
            {"null_key": 1, "bad_leave": 1, "bad_serial": 1},
        ),
        ('\n3,"C,c,c,3\n4,D,d,d,4\n', {"bad_fields": 2}),
    ],
)
def test_any_invalid_record_rejects_entire_delivery(load, table, records, faults):
    original_rows = load("1,A,a,a,1\n")
    with pytest.raises(employees.DeliveryRejected) as exc_info:
        load("1,A,changed,a,1\n2,B,b,b,2\n", records)
    assert exc_info.value.faults == faults
    assert collect_sorted(table("employees").read()) == original_rows


@pytest.mark.parametrize("files", ["aa", "ab"])
def test_adjacent_malformed_records_are_not_parsed_as_one_valid_record(
    spark, table, files
):
    # These records are intentionally malformed; each delivery has them in a different order.
    malformed_records = ['1,A,x,"open,5', '2,B,y,disk 5",7']
    rows = [
        (
            2 * delivery + n,
            delivery,
            files[n],
            2 + n,
            malformed_records[(n + delivery) % 2],
        )
        for delivery in (0, 1)
        for n in (0, 1)
    ]
    archive_df = make_df(spark, rows, schemas.EMPLOYEE_RECORDS).coalesce(1)
    rejections = employees.replay_deliveries(archive_df, table("employees"))
    assert [rejection.faults for rejection in rejections.values()] == [
        {"bad_fields": 2}
    ] * 2
    employees_df = table("employees").read()
    assert (
        employees_df.isEmpty()
        and staff.build_employee_history(archive_df, employees_df).isEmpty()
    )
    assert get_invalid_records(archive_df).filter("reason = 'bad_fields'").count() == 4
    assert (
        staff.summarize_deliveries(archive_df, employees_df)
        .filter("accepted")
        .isEmpty()
    )


def test_small_upsert_rewrites_few_target_files(spark, table):
    def make_employees(count: int, leave: int):
        return make_df(
            spark, [(n, "C", "m", "d", leave) for n in range(count)], schemas.EMPLOYEES
        )

    employees.merge_batch(make_employees(1000, 1), table("employees"), table("rejects"))
    original_files = set(table("employees").read().inputFiles())
    employees.merge_batch(make_employees(10, 2), table("employees"), table("rejects"))
    merged_df = table("employees").read()
    assert (
        len(original_files - set(merged_df.inputFiles()))
        <= 10
        < len(original_files) / 3
    )
    assert collect_sorted(merged_df.groupBy("leave").count()) == [(1, 990), (2, 10)]


def test_unparseable_records_are_counted_and_quarantined(inputs, table):
    archive_df = inputs.read("employee_csv")
    unparseable_count = employees.load_parseable_records(
        archive_df, table("loaded"), table("unreadable")
    )
    assert unparseable_count == table("unreadable").read().count() == 17
    assert (
        unparseable_count + table("loaded").read().count()
        == archive_df.filter("record_no > 1").count()
    )


def test_merge_batch_is_idempotent(inputs, table):
    target = inputs.as_stored("employees", table("employees").folder)
    employees.merge_batch(inputs.read("employees_staged"), target, table("rejects"))
    merged = collect_sorted(target.read())
    rejected = collect_sorted(table("rejects").read())
    employees.merge_batch(inputs.read("employees_staged"), target, table("rejects"))
    assert (collect_sorted(target.read()), collect_sorted(table("rejects").read())) == (
        merged,
        rejected,
    )
    assert {row[-1] for row in rejected} == {"null_key", "repeated_key"}


def test_validation_stores_each_event_once_and_unchanged(inputs, table):
    clean = table("clean")
    quarantine = table("quarantine")
    for _ in range(2):
        event_log.validate_events(
            inputs.events(), inputs.read("services"), clean, quarantine
        )
        assert clean.read().schema == schemas.SUBSCRIPTION_EVENTS
        assert inputs.spark.read.parquet(*clean.paths()).columns == clean.read().columns
        assert all(path.startswith(quarantine.folder) for path in quarantine.paths())
        assert quarantine.read().filter("verdict = 'accepted'").isEmpty()
        combined_df = clean.read().union(quarantine.read().drop("verdict"))
        assert collect_sorted(combined_df) == collect_sorted(inputs.events().distinct())


def test_state_merge_is_order_independent_and_idempotent(inputs, table):
    recent_df, older_df = (
        inputs.events().filter(f"ts {op} '2024-03-01'") for op in (">=", "<")
    )
    for batch_df in (recent_df, older_df, older_df):
        event_log.merge_subscription_state(batch_df, table("state"))
    assert_matches_sql(table("state").read(), SUBSCRIPTION_STATES, inputs.folder)


def test_daily_ingestion_loads_events_exactly_once(inputs, table):
    events_df = inputs.events().filter("ts >= '2024-10-30' AND ts < '2024-11-10'")
    for day in (1, 1, 6):
        event_log.ingest_arrivals(events_df, table("log"), date(2024, 11, day))
    expected_df = events_df.filter("received_at < '2024-11-07 09:00:00'")
    assert collect_sorted(table("log").read()) == collect_sorted(expected_df) != []
    with pytest.raises(ValueError, match="already holds"):
        event_log.ingest_arrivals(events_df, table("log"), date(2024, 11, 5))


def test_archiving_preserves_events_and_active_counts_after_cutoff(inputs, table):
    log = inputs.as_stored("subscription_events", table("log").folder)
    cutoff = date(2024, 1, 1)
    with pytest.raises(Stopped), stop_before_change("log"):
        event_log.archive_events(log, table("archive"), cutoff)
    for _ in range(2):
        event_log.archive_events(log, table("archive"), cutoff)
        assert (log.version(), table("archive").version()) == (
            2,
            2,
        ), "each is created, then changed once"
    expected_df = inputs.events().filter("ts < '2024-01-01'").distinct()
    assert collect_sorted(table("archive").read()) == collect_sorted(expected_df)
    active_counts = (
        count_daily_active_subscribers(df, DayRange.year(2024))
        for df in (log.read(), inputs.events())
    )
    assert collect_sorted(next(active_counts)) == collect_sorted(next(active_counts))
