"""Revenue assurance checks for invalid charges, late-arriving events and revenue anomalies."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    dayofweek,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from subtally.conventions import CANCEL, CHARGE, REGISTER
from subtally.functions.measures import sum_money, safe_ratio
from subtally.functions.periods import (
    DayRange,
    to_interval,
    report_run_time,
    is_on_or_before,
)
from subtally.operators.events import (
    EVENT_ORDER,
    SUBSCRIPTION_KEYS,
    SUBSCRIPTION_TIMELINE,
    event_day,
    prepare_event_history,
    filter_identified_events,
    is_action,
    is_payment,
    deduplicate_events,
)
from subtally.operators.timeline import Timeline
from subtally.reports.revenue import daily_totals

_CHARGE_OUTPUT_COLUMNS = ("event_id", *SUBSCRIPTION_KEYS, "ts", "amount")
_SAME_AMOUNT_TIMELINE = Timeline((*SUBSCRIPTION_KEYS, "amount"), EVENT_ORDER)


def find_charges_without_subscription(events: DataFrame) -> DataFrame:
    """Return payments taken without an active subscription to the service. `reason` is either
    'after_cancel', with the cancellation time in `cancelled_at`, or 'no_history'."""
    is_state_event = is_action(REGISTER, CANCEL)
    history = prepare_event_history(
        filter_identified_events(events).filter(is_state_event | is_payment()),
        when(is_state_event, is_action(REGISTER)).alias("makes_active"),
        "amount",
    )
    makes_active = col("makes_active")
    was_active = col("was_active")
    reason = when(was_active.isNull(), "no_history").otherwise("after_cancel")
    return (
        SUBSCRIPTION_TIMELINE.latest_before(
            history,
            was_active=makes_active,
            cancelled_at=when(~makes_active, col("ts")),
        )
        .filter(makes_active.isNull() & ~was_active.eqNullSafe(True))
        .select(*_CHARGE_OUTPUT_COLUMNS, reason.alias("reason"), "cancelled_at")
    )


def find_double_charges(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return payments within `max_gap` of the previous one for the same subscription and amount,
    along with that payment. Redelivered rows are deduplicated, so they are not double charges.
    """
    payments = prepare_event_history(
        filter_identified_events(events).filter(is_payment()),
        timeline=_SAME_AMOUNT_TIMELINE,
    )
    previous = col("previous")
    return (
        _SAME_AMOUNT_TIMELINE.latest_before(payments, previous=struct(*EVENT_ORDER))
        .filter(col("ts") <= previous.ts + to_interval(max_gap))
        .select(
            *_CHARGE_OUTPUT_COLUMNS,
            previous.event_id.alias("previous_event_id"),
            previous.ts.alias("previous_ts"),
        )
    )


def find_dormant_subscriptions(
    events: DataFrame, report_date: date, max_idle_days: int = 30
) -> DataFrame:
    """Return subscriptions that are active as of `report_date` but have had no registration or
    payment for more than `max_idle_days`."""
    is_state_event = is_action(REGISTER, CANCEL)
    last_activity_date = to_date(greatest("registered_at", "last_paid_at"))
    return (
        filter_identified_events(events)
        .filter(is_on_or_before("ts", report_date) & (is_state_event | is_payment()))
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(
            F.max(when(is_state_event, struct(*EVENT_ORDER, "action"))).alias("state"),
            F.max(when(is_payment(), col("ts"))).alias("last_paid_at"),
        )
        .filter(col("state.action") == REGISTER)
        .select(
            *SUBSCRIPTION_KEYS, col("state.ts").alias("registered_at"), "last_paid_at"
        )
        .withColumn("silent_days", datediff(lit(report_date), last_activity_date))
        .filter(col("silent_days") > max_idle_days)
    )


def compute_late_event_restatement(events: DataFrame) -> DataFrame:
    """Return each day and service with events that arrived after the morning report run, with
    late event counts, published and restated revenue, and the last arrival time."""
    reportable_events = events.filter(
        is_action(REGISTER, CANCEL, CHARGE) & col("ts").isNotNull()
    )
    is_late = col("received_at") >= report_run_time("day")
    return (
        deduplicate_events(
            reportable_events,
            event_day(),
            "service_name",
            "action",
            "amount",
            "received_at",
        )
        .groupBy("day", "service_name")
        .agg(
            count_if(is_late & is_action(REGISTER)).alias("late_registers"),
            count_if(is_late & is_action(CANCEL)).alias("late_cancels"),
            count_if(is_late & is_action(CHARGE)).alias("late_charges"),
            sum_money("amount", where=~is_late & is_action(CHARGE)).alias(
                "revenue_published"
            ),
            sum_money("amount", where=is_action(CHARGE)).alias("revenue_final"),
            F.max("received_at").alias("complete_at"),
        )
        .filter(col("complete_at") >= report_run_time("day"))
    )


def compute_lateness_distribution(events: DataFrame) -> DataFrame:
    """Count events by arrival delay in calendar days, with the cumulative share received. This
    shows how long metrics keep changing, and therefore how long to wait for late data.
    """
    days_late = datediff(to_date("received_at"), to_date("ts")).alias("days_late")
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event_total = F.sum("event_count")
    return (
        deduplicate_events(events.filter(col("ts").isNotNull()), days_late)
        .groupBy("days_late")
        .agg(count("*").alias("event_count"))
        .withColumn(
            "arrived_share",
            safe_ratio(
                event_total.over(cumulative_window), event_total.over(total_window)
            ),
        )
    )


def detect_revenue_anomalies(
    postings: DataFrame, days: DayRange, lookback_weeks: int = 8, threshold: int = 5
) -> DataFrame:
    """Compare each day's revenue with the same weekday over the previous `lookback_weeks`.

    `usual` is the baseline median and `spread` its median absolute deviation (MAD), so an earlier
    outlier does not mask a later one. `verdict` is 'high' or 'low' when revenue is more than
    `threshold` MADs from the median, and 'normal' otherwise.
    """
    weekday_window = (
        Window.partitionBy(dayofweek("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    abs_deviations = transform("baseline", lambda value: F.abs(value - col("usual")))
    deviation = col("revenue") - col("usual")
    tolerance = col("spread") * threshold
    anomaly_label = (
        when(deviation > tolerance, "high")
        .when(-deviation > tolerance, "low")
        .otherwise("normal")
    )
    return (
        daily_totals(postings, days.with_days_before(7 * lookback_weeks))
        .withColumn("baseline", collect_list("revenue").over(weekday_window))
        .filter(days.contains("day"))
        .withColumn("usual", _exact_median(col("baseline"), lookback_weeks))
        .withColumn("spread", _exact_median(abs_deviations, lookback_weeks))
        .select(
            "day",
            "revenue",
            col("usual").cast("double"),
            col("spread").cast("double"),
            anomaly_label.alias("verdict"),
        )
    )


def _exact_median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (
        get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)
    ) * Decimal("0.5")
