"""Test rollups and report sheets against worked examples on non-default report dates."""

from datetime import date
from decimal import Decimal

import pytest

from subtally import schemas
from subtally.functions.periods import DayRange
from subtally.reports import channels, revenue, rollups, service_revenue, subscribers
from tests.support import (
    parse_ts,
    make_event,
    make_event_log,
    make_df,
    collect_sorted,
    collect_tuples,
)


@pytest.fixture
def postings(spark):
    rows = [
        (parse_ts("2023-12-31 23:59:59"), Decimal(999), 9),
        (parse_ts("2024-01-01 00:00:00"), Decimal(100), 1),
        (parse_ts("2024-01-01 23:59:59"), Decimal(50), 3),
        (parse_ts("2024-02-29 12:00:00"), Decimal(30), 0),
        (parse_ts("2024-03-10 08:00:00"), None, 5),
        (None, Decimal(7), 7),
    ]
    return make_df(spark, rows, schemas.REVENUE_POSTINGS)


def test_daily_revenue_covers_every_day_of_year_in_order(postings):
    rows = collect_tuples(revenue.daily_revenue(postings, DayRange.year(2024)))
    assert [day for day, _, _ in rows] == list(DayRange.year(2024))
    assert [row for row in rows if row[2]] == [
        (date(2024, 1, 1), "01", 150),
        (date(2024, 2, 29), "02", 30),
    ]


def test_arpu_is_a_ratio_of_sums_and_zero_without_subscriptions(postings):
    rows = collect_tuples(revenue.monthly_revenue_arpu(postings, DayRange.year(2024)))
    assert [row[1:] for row in rows] == [(150, 37.5), (30, 0)] + [(0, 0)] * 10


def test_calendar_uses_zero_for_empty_days_and_null_for_invalid_dates(postings):
    rows = revenue.revenue_calendar(postings, date(2024, 1, 15)).collect()
    assert [(r.year, r.month) for r in rows] == [
        (y, m) for y in (2024, 2023) for m in range(1, 13)
    ]
    assert (rows[1].d28, rows[1].d29, rows[1].d30) == (0, 30, None)
    assert (rows[13].d28, rows[13].d29) == (0, None)
    assert (rows[23].d31, rows[23].revenue, rows[23].arpu) == (999, 999, 111)


def test_month_to_date_clamps_to_end_of_shorter_month(postings):
    summary = revenue.month_to_date_summary(
        postings, DayRange.of("2024-03-28", "2024-03-31")
    )
    assert [row[2:] for row in collect_sorted(summary)] == [(0, 0, 0)] + [
        (30, -30, -100)
    ] * 3


def test_service_grid_sums_all_aliases_when_one_is_active(spark):
    services = make_df(
        spark, [("A1", 1), ("A2", 0), ("B", 1), ("B", 1), ("C", 0)], schemas.SERVICES
    )
    counts = [
        ("A1", 2, parse_ts("2024-02-01 09:00"), "new"),
        ("A2", 3, parse_ts("2024-02-01 10:00"), "new"),
        ("B", 7, parse_ts("2024-02-29 23:59:59"), "new"),
        ("B", 9, parse_ts("2024-03-01"), "new"),
        ("B", 8, parse_ts("2024-02-02"), "cancelled"),
        ("C", 4, parse_ts("2024-02-02"), "new"),
        ("Z", 5, parse_ts("2024-02-02"), "new"),
    ]
    grid = subscribers.service_day_grid(
        make_df(spark, counts, schemas.SUBSCRIBER_COUNTS),
        services,
        date(2024, 2, 10),
        aliases={"A1": "A", "A2": "A"},
        kinds=["new"],
    )
    rows = collect_tuples(grid)
    assert [row[1:3] for row in rows] == [
        (f"{d:02d}", s) for d in range(1, 30) for s in "AB"
    ]
    assert [row[1:] for row in rows if row[3]] == [("01", "A", 5), ("29", "B", 7)]
    assert collect_sorted(subscribers.service_day_matrix(grid, date(2024, 2, 10))) == [
        ("new", "A", 5, *[0] * 28),
        ("new", "B", *[0] * 28, 7),
    ]


@pytest.mark.parametrize("month_from_zero", [0, 100])
def test_channel_comparison_on_new_years_day(spark, month_from_zero):
    channel_rows = [("WEB", 1), (None, 1), ("APP", 1), ("APP", 1), ("OLD", 0)]
    daily_rows = [
        ("APP", 33, parse_ts("2024-01-01 23:00")),
        ("APP", 32, parse_ts("2023-12-31")),
        ("APP", 8, parse_ts("2023-12-01")),
        ("APP", 7, parse_ts("2024-01-31")),
        ("WEB", 5, parse_ts("2024-01-01")),
        (None, 5, parse_ts("2024-01-01")),
    ]
    sheet = channels.build_channel_comparison(
        make_df(spark, daily_rows, schemas.CHANNEL_DAILY),
        make_df(spark, channel_rows, schemas.CHANNELS),
        date(2024, 1, 1),
        month_from_zero,
    )
    assert collect_tuples(sheet) == [
        (1, "APP", 33, 32, 1, Decimal("3.13"), 40, 40, 0, 0),
        (2, "APP", 33, 32, 1, Decimal("3.13"), 40, 40, 0, 0),
        (3, "WEB", 5, 0, 5, 100, 5, 0, 5, month_from_zero),
        (4, None, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_january_service_revenue_is_compared_with_previous_december(spark):
    amounts = {"2023-01-02": 40, "2023-12-02": 20, "2023-12-03": 5}
    amounts |= {"2024-01-02": 30, "2024-01-03": 9}
    daily = make_df(
        spark,
        [("A", Decimal(amount), parse_ts(day)) for day, amount in amounts.items()],
        "service_name string, revenue decimal(28,2), created_at timestamp_ntz",
    )
    grid = service_revenue.service_label_grid(
        make_df(spark, [("A", 1)], schemas.SERVICES)
    )
    export = service_revenue.service_revenue_export(daily, grid, date(2024, 1, 2))
    comparisons = {row[1]: row[2:6] for row in collect_tuples(export)}
    assert len(comparisons) == 33
    assert comparisons["2"] == comparisons["Lũy kế tới ngày"] == (10, 50, -10, -25)
    assert comparisons["3"] == (-5, -100, 0, 0)
    assert comparisons["Lũy kế Tháng"] == (5, 20, -10, -25)


def test_listing_sorts_days_then_subtotals_then_other_labels(spark):
    labels = ["1", "02", "10", "Lũy kế Tháng", "Lũy kế tới ngày", "33", "-1", "x"]
    rows = [(service, label) for service in ("B", "a", None) for label in labels]
    export = make_df(spark, reversed(rows), "service_name string, specific_day string")
    listing = collect_tuples(service_revenue.service_revenue_listing(export))
    assert [row[:3] for row in listing] == [
        (n, *row) for n, row in enumerate(rows, start=1)
    ]


def test_active_subscriber_counts_use_latest_event(spark):
    events = make_event_log(
        spark,
        make_event(1, "2024-01-01 08:00", "register", subscriber=1),
        make_event(2, "2024-01-01 09:00", "register", subscriber=1),
        make_event(3, "2024-01-02", "register", subscriber=2),
        make_event(4, "2024-01-02", "cancel", subscriber=3),
        make_event(6, "2024-01-04", "cancel", subscriber=1),
        make_event(5, "2024-01-04", "register", subscriber=1),
        make_event(7, "2020-01-01", "register", service="EARLY"),
        make_event(8, "2024-01-04", "register", service="LATE"),
        make_event(9, "2024-01-05", "register", service="TOO_LATE"),
    )
    active_counts = rollups.count_daily_active_subscribers(
        events, DayRange.of("2024-01-01", "2024-01-04")
    )
    pivoted = active_counts.toPandas().pivot(
        index="created_at", columns="service_name", values="quantity"
    )
    assert pivoted.to_dict("list") == {
        "A": [1, 2, 2, 1],
        "EARLY": [1] * 4,
        "LATE": [0, 0, 0, 1],
    }
