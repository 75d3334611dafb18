"""Arithmetic on report measures. Nulls are treated as zero, and money uses exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(value: Column | str) -> Column:
    """Cast an amount to `MONEY_TYPE`, replacing null with 0."""
    return zero_if_null(value).cast(MONEY_TYPE)


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over rows matching `where`, returning 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if where is None else when(where, value)))


def sum_money(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate with `sum_or_zero` and cast the result to `MONEY_TYPE`."""
    return sum_or_zero(value, where).cast(MONEY_TYPE)


def delta(current: Column | str, previous: Column | str) -> Column:
    """Return `current` minus `previous`, treating nulls as 0."""
    return zero_if_null(current) - zero_if_null(previous)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio as a double, or 0 if the denominator is 0 or null."""
    return zero_if_null(
        try_divide(
            zero_if_null(numerator).cast("double"),
            zero_if_null(denominator).cast("double"),
        )
    )


def percent_change(
    current: Column | str, previous: Column | str, from_zero: int = 100
) -> Column:
    """Return the percent change, rounded half away from zero to two decimal places.

    Any change from a base of 0 returns `from_zero`. Decimal division already rounds, and double
    rounding can make the last digit off by one, so the remainder is subtracted before dividing.
    """
    current = to_money(current)
    previous = to_money(previous)
    change = current - previous
    dividend = F.abs(change) * 20_000 + F.abs(previous)
    divisor = F.abs(previous) * 2
    abs_percent = (dividend - dividend % divisor) / (divisor * 100)
    return (
        when(change == 0, 0)
        .when(previous == 0, from_zero)
        .when((change < 0) == (previous < 0), abs_percent)
        .otherwise(-abs_percent)
        .cast(MONEY_TYPE)
    )
