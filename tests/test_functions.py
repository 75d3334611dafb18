from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.functions.measures import percent_change, safe_ratio
from subtally.functions.names import canonical, day_label_rank
from subtally.functions.periods import DayRange, as_date, first_of_month
from subtally.operators.spines import day_spine, month_spine
from tests.support import parse_ts, make_df, collect_tuples

AMOUNT_PAIRS_SCHEMA = "current decimal(28,2), previous decimal(28,2)"


def test_percent_change_handles_zero_baselines_and_rounding_ties(spark):
    cases = [
        (15, 10, "50", "50"),
        (None, 10, "-100", "-100"),
        (5, None, "100", "0"),
        (-5, 0, "100", "0"),
        (None, None, "0", "0"),
        (33, 32, "3.13", "3.13"),
        (31, 32, "-3.13", "-3.13"),
        (-31, -32, "-3.13", "-3.13"),
        (20_201, 20_000, "1.01", "1.01"),
        (20_201 * 10**9 - 1, 20_000 * 10**9, "1.00", "1.00"),
    ]
    pairs_df = make_df(
        spark, [case[:2] for case in cases], "current bigint, previous bigint"
    )
    result_df = pairs_df.select(
        percent_change("current", "previous").alias("day"),
        percent_change("current", "previous", from_zero=0).alias("month"),
    )
    assert collect_tuples(result_df) == [
        (Decimal(day), Decimal(month)) for _, _, day, month in cases
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**22), 10**22), st.integers(-(10**22), 10**22).filter(bool)
        ),
        min_size=50,
    )
)
def test_percent_change_is_exact(spark, cents):
    pairs = [
        (Decimal(current).scaleb(-2), Decimal(previous).scaleb(-2))
        for current, previous in cents
    ]
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        expected = [((100 * (a - b) / b).quantize(Decimal("0.01")),) for a, b in pairs]
    result_df = make_df(spark, pairs, AMOUNT_PAIRS_SCHEMA).select(
        percent_change("current", "previous")
    )
    assert collect_tuples(result_df) == expected


def test_safe_ratio_returns_zero_for_nulls_or_zero_divisor(spark):
    pairs_df = make_df(spark, [(3, 2), (3, 0), (3, None), (None, 2)], "a int, b int")
    assert collect_tuples(pairs_df.select(safe_ratio("a", "b"))) == [
        (1.5,),
        (0.0,),
        (0.0,),
        (0.0,),
    ]


def test_aliases_match_exactly(spark):
    names_df = make_df(
        spark, [("A1",), ("A2",), ("a1",), ("A1 ",), (None,)], "name string"
    )
    canonical_df = names_df.select(canonical("name", {"A1": "A", "A2": "A"}))
    assert collect_tuples(canonical_df) == [("A",), ("A",), ("a1",), ("A1 ",), (None,)]


def test_only_numeric_and_subtotal_labels_are_ranked(spark):
    ranks = {"1": 1, "02": 2, "33": 33, "Lũy kế Tháng": 32, "Lũy kế tới ngày": 32}
    ranks |= dict.fromkeys(["-1", "x", "", " 1", "1\n", None])
    labels_df = make_df(spark, [(label,) for label in ranks], "label string")
    assert (
        dict(collect_tuples(labels_df.select("label", day_label_rank("label"))))
        == ranks
    )


@pytest.mark.parametrize(
    "text", ["2024-02-30", "06-11-2024", "20241106", "2024-11-6", "", None]
)
def test_only_iso_dates_are_accepted(text):
    with pytest.raises(ValueError):
        as_date(text)


def test_month_arithmetic_crosses_year_boundaries():
    assert first_of_month(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert first_of_month(date(2024, 12, 31), 1) == date(2025, 1, 1)
    assert DayRange.month_of(date(2024, 3, 31), -1) == DayRange.of(
        "2024-02-01", "2024-02-29"
    )
    assert DayRange.finished_months(date(2024, 1, 1)) == DayRange.year(2023)


def test_rejects_reversed_day_range():
    with pytest.raises(ValueError, match="reversed"):
        DayRange.of("2024-01-02", "2024-01-01")


def test_day_range_includes_last_microsecond_of_end_date(spark):
    timestamps = [
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
    ]
    df = make_df(spark, [(parse_ts(ts),) for ts in timestamps], "ts timestamp_ntz")
    result_df = df.select(DayRange.month_of(date(2024, 2, 10)).contains("ts"))
    assert collect_tuples(result_df) == [(False,), (True,), (True,), (False,)]


def test_date_spines_cover_calendar_days_and_months(spark):
    assert collect_tuples(day_spine(spark, DayRange.year(2024))) == [
        (d,) for d in DayRange.year(2024)
    ]
    assert [day_spine(spark, DayRange.year(year)).count() for year in (2024, 2100)] == [
        366,
        365,
    ]
    assert collect_tuples(
        month_spine(spark, DayRange.of("2023-12-31", "2024-02-01"))
    ) == [
        (date(2023, 12, 1),),
        (date(2024, 1, 1),),
        (date(2024, 2, 1),),
    ]
