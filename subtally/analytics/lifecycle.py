"""Subscription lifecycle analytics. Events are ordered by timestamp, then by event id."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from subtally.conventions import CANCEL, CHARGE, REGISTER
from subtally.functions.measures import sum_money, safe_ratio, sum_or_zero
from subtally.functions.periods import (
    DayRange,
    to_interval,
    first_of_month,
    month_number,
    month_start,
    month_sequence,
    is_on_or_before,
)
from subtally.operators.events import (
    SUBSCRIPTION_KEYS,
    SUBSCRIPTION_TIMELINE,
    event_month,
    prepare_event_history,
    filter_identified_events,
    is_action,
    is_payment,
    compute_period_state_deltas,
    filter_state_events,
    with_subscription_state,
)
from subtally.operators.timeline import Timeline

# On equal timestamps, payments sort after registrations regardless of event id.
_REGISTRATION_PAYMENT_TIMELINE = Timeline(
    SUBSCRIPTION_KEYS, ("ts", "is_payment", "event_id")
)


def compute_subscriber_movement(events: DataFrame, months: DayRange) -> DataFrame:
    """Compute a monthly roll-forward per service: `opening` + `gained` - `lost` = `closing`.
    Only state transitions are counted. `churn_rate` is `lost` / (`opening` + `gained`).
    """
    state_events = filter_state_events(events).filter(
        is_on_or_before("ts", months.last)
    )
    effective_month = greatest(month_start("ts"), lit(first_of_month(months.first, -1)))
    is_before_month = col("happened") < col("month_start")
    is_in_month = col("happened") == col("month_start")
    at_risk_count = col("opening") + col("gained")
    return (
        with_subscription_state(prepare_event_history(state_events, "action"))
        .groupBy("service_name", effective_month.alias("happened"))
        .agg(count_if("opens").alias("opened"), count_if("closes").alias("closed"))
        .withColumn("month_start", months.each_month())
        .groupBy("month_start", "service_name")
        .agg(
            sum_or_zero(col("opened") - col("closed"), where=is_before_month).alias(
                "opening"
            ),
            sum_or_zero("opened", where=is_in_month).alias("gained"),
            sum_or_zero("closed", where=is_in_month).alias("lost"),
        )
        .withColumn("closing", at_risk_count - col("lost"))
        .withColumn("churn_rate", safe_ratio("lost", at_risk_count))
    )


def build_subscription_periods(events: DataFrame) -> DataFrame:
    """Return one row per active period of a subscription, numbered from 1, with its acquisition
    channel and charge totals. `ended_at` is null while the period is still open."""
    history = prepare_event_history(
        filter_identified_events(events).filter(is_action(REGISTER, CANCEL, CHARGE)),
        "action",
        when(is_action(REGISTER), col("channel")).alias("channel"),
        "amount",
    )
    is_period_start = col("opens")
    period_number = (col("earlier_spells") + is_period_start.cast("int")).cast("int")
    return (
        SUBSCRIPTION_TIMELINE.total_before(
            with_subscription_state(history), earlier_spells=is_period_start.cast("int")
        )
        .filter(is_period_start | col("was_active"))
        .groupBy(*SUBSCRIPTION_KEYS, period_number.alias("spell_no"))
        .agg(
            F.min("ts").alias("started_at"),
            F.max(when(col("closes"), col("ts"))).alias("ended_at"),
            F.max(when(is_period_start, col("channel"))).alias("channel"),
            count_if(is_action(CHARGE)).alias("charge_count"),
            sum_money("amount", where=is_action(CHARGE)).alias("revenue"),
        )
    )


def compute_cohort_retention(events: DataFrame, months: DayRange) -> DataFrame:
    """Compute month-end retention per service and cohort (month of first registration), from the
    cohort month onward. Reactivated subscribers count as retained again."""
    state_deltas = compute_period_state_deltas(
        events.filter(is_on_or_before("ts", months.last)),
        month_start("ts"),
        bool_or(is_action(REGISTER)).alias("registered"),
    )
    period = col("period")
    cohort = col("cohort_month")
    cumulative_window = Window.partitionBy(*SUBSCRIPTION_KEYS).orderBy("period")
    months_since = month_number("month_start") - month_number("cohort_month")
    return (
        state_deltas.withColumn(
            "cohort_month",
            F.min(when(col("registered"), period)).over(cumulative_window),
        )
        .filter(months.contains("cohort_month"))
        .groupBy("service_name", "cohort_month", "period")
        .agg(count_if(period == cohort).alias("joined"), F.sum("step").alias("step"))
        .withColumn("month_start", explode(month_sequence(period, lit(months.last))))
        .groupBy("service_name", "cohort_month", months_since.alias("months_since"))
        .agg(F.sum("joined").alias("cohort_size"), F.sum("step").alias("retained"))
        .withColumn("retention", safe_ratio("retained", "cohort_size"))
    )


def compute_channel_early_churn(events: DataFrame) -> DataFrame:
    """Count registrations per month and sales channel, and how many were cancelled within a day
    and within a week."""
    history = prepare_event_history(filter_state_events(events), "action", "channel")
    time_to_cancel = col("cancelled_at") - col("ts")
    return (
        SUBSCRIPTION_TIMELINE.first_after(
            history, cancelled_at=when(is_action(CANCEL), col("ts"))
        )
        .filter(is_action(REGISTER))
        .groupBy(event_month(), "channel")
        .agg(
            count("*").alias("registrations"),
            count_if(time_to_cancel <= to_interval(timedelta(days=1))).alias(
                "lost_in_day"
            ),
            count_if(time_to_cancel <= to_interval(timedelta(weeks=1))).alias(
                "lost_in_week"
            ),
        )
        .withColumn("week_loss_rate", safe_ratio("lost_in_week", "registrations"))
    )


def filter_registrations_and_payments(events: DataFrame) -> DataFrame:
    """Return the registration and payment events used by `match_first_payments`."""
    return filter_identified_events(events).filter(is_action(REGISTER) | is_payment())


def match_first_payments(events: DataFrame) -> DataFrame:
    """Match each registration to the subscription's first payment in the following 24 hours, both
    bounds inclusive. The payment columns are null if there is no match."""
    history = prepare_event_history(
        filter_registrations_and_payments(events).withColumn(
            "is_payment", is_action(CHARGE)
        ),
        "channel",
        "amount",
        timeline=_REGISTRATION_PAYMENT_TIMELINE,
    )
    payment = when(col("is_payment"), struct("event_id", "ts", "amount"))
    matched_payment = when(
        col("next.ts") <= col("ts") + to_interval(timedelta(days=1)), col("next")
    )
    return (
        _REGISTRATION_PAYMENT_TIMELINE.first_after(history, next=payment)
        .filter(~col("is_payment"))
        .select(
            "event_id",
            *SUBSCRIPTION_KEYS,
            "channel",
            col("ts").alias("registered_at"),
            matched_payment.event_id.alias("charge_event_id"),
            matched_payment.ts.alias("charged_at"),
            matched_payment.amount.alias("amount"),
        )
    )
