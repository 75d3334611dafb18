"""Forecast daily revenue per service."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    weekday,
)

from subtally.functions.measures import to_money, safe_ratio, sum_or_zero
from subtally.functions.periods import ONE_DAY, DayRange, is_on_or_before
from subtally.operators.events import filter_charges, event_day, deduplicate_events
from subtally.operators.listings import active_services
from subtally.storage.scratch import pin

# Half-life of the observation weights for a service with one charge a day. Busier services are less
# noisy, so their half-life shrinks with the fifth root of volume, as is usual for a local linear fit.
_LONGEST_HALF_LIFE_DAYS = 70.0
_SHORTEST_HALF_LIFE_DAYS = 7.0

# A history spread over about this many days or fewer is too short to estimate a reliable trend.
_TREND_DAMPING_DAYS = 7.0


def forecast_revenue(
    events: DataFrame, services: DataFrame, days: DayRange
) -> DataFrame:
    """Return the `forecast` and `actual` revenue for each active service on each of `days`.

    The forecast is a recency-weighted linear trend per service, multiplied by a weekday factor
    shared by all services. It is fitted on all history before `days`.
    """
    daily_revenue = pin(
        deduplicate_events(
            filter_charges(events).filter(is_on_or_before("ts", days.last)),
            event_day(),
            "service_name",
            "amount",
        )
        .groupBy("service_name", "day")
        .agg(F.sum("amount").alias("revenue"), count("*").alias("charge_count"))
    )
    history_end = days.first - ONE_DAY
    history = daily_revenue.filter(is_on_or_before("day", history_end))
    weekday_factor = lit(_compute_weekday_factors(history))[weekday("day")]
    offset = datediff("day", lit(days.first))
    trends = _fit_trends(history, history_end, offset, weekday_factor)
    trend_value = col("level") + col("slope") * (offset - col("centre"))
    return (
        active_services(services)
        .dropna()
        .join(trends, "service_name", "left")
        .withColumn("day", days.each_day())
        .join(daily_revenue, ["service_name", "day"], "left")
        .select(
            "service_name",
            "day",
            to_money("revenue").alias("actual"),
            greatest(trend_value * weekday_factor, lit(0.0)).alias("forecast"),
        )
    )


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return each weekday's revenue relative to the average day, starting with Monday."""
    totals = history.agg(
        *(sum_or_zero("revenue", where=weekday("day") == n) for n in range(7))
    ).first()
    totals = [max(float(value), 0.0) for value in totals]
    return [7 * value / sum(totals) for value in totals] if any(totals) else [1.0] * 7


def _fit_trends(
    history: DataFrame, history_end: date, offset: Column, weekday_factor: Column
) -> DataFrame:
    """Fit a weighted least-squares line to each service's weekday-adjusted revenue, returning its
    `slope` and its `level` at the offset `centre`. Days without revenue since launch count as 0.
    """
    half_life = _LONGEST_HALF_LIFE_DAYS * F.pow("charges_per_day", -0.2)
    weight = (
        F.pow(2.0, offset / greatest(half_life, lit(_SHORTEST_HALF_LIFE_DAYS)))
        * weekday_factor
    )
    adjusted = safe_ratio("revenue", weekday_factor)

    def weighted_mean(value: Column) -> Column:
        return safe_ratio(F.sum(weight * value), F.sum(weight))

    covariance = weighted_mean(offset * adjusted) - weighted_mean(
        offset
    ) * weighted_mean(adjusted)
    variance = weighted_mean(offset * offset) - weighted_mean(offset) * weighted_mean(
        offset
    )
    return (
        history.groupBy("service_name")
        .agg(
            F.min("day").alias("launched"), avg("charge_count").alias("charges_per_day")
        )
        .withColumn("day", explode(sequence("launched", lit(history_end))))
        .join(history, ["service_name", "day"], "left")
        .groupBy("service_name")
        .agg(
            weighted_mean(adjusted).alias("level"),
            weighted_mean(offset).alias("centre"),
            (covariance / (variance + _TREND_DAMPING_DAYS**2)).alias("slope"),
        )
    )
