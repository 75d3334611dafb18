"""Revenue breakdowns and payer metrics computed from charges in the event log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    bit_count,
    bit_or,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    explode,
    getbit,
    inline,
    lag,
    least,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from subtally.conventions import CHARGE, REGISTER, SERVICE_ALIASES
from subtally.functions.measures import to_money, sum_money, safe_ratio, sum_or_zero
from subtally.functions.names import canonical
from subtally.functions.periods import DayRange, day_bit, month_start, to_micros
from subtally.operators.events import (
    SUBSCRIPTION_TIMELINE,
    filter_charges,
    event_day,
    event_month,
    prepare_event_history,
    filter_identified_events,
    is_action,
    is_payment,
    deduplicate_events,
)
from subtally.operators.listings import active_services
from subtally.operators.pruning import filter_by_days
from subtally.operators.spines import day_spine, month_spine

_SCOPE = ("all_services", "service_name")


def compute_monthly_spend(events: DataFrame) -> DataFrame:
    """Compute monthly `spend` per subscriber, net of refunds, skipping null ids and amounts."""
    valid_charges = filter_charges(events).filter(
        col("subscriber_id").isNotNull() & col("amount").isNotNull()
    )
    return (
        deduplicate_events(valid_charges, event_month(), "subscriber_id", "amount")
        .groupBy("month_start", "subscriber_id")
        .agg(sum_money("amount").alias("spend"))
    )


def compute_revenue_bridge(events: DataFrame, months: DayRange) -> DataFrame:
    """Split the month-over-month revenue change into new, expansion, contraction and churned
    subscriber spend. `previous_revenue` plus these four components equals `revenue`."""
    spend = compute_monthly_spend(
        filter_by_days(events, "ts", months.with_month_before())
    )
    previous_spend = col("before")
    current_spend = col("now")
    aggregations = {
        "previous_revenue": F.sum(previous_spend),
        "from_started": sum_or_zero(current_spend, where=previous_spend.isNull()),
        "from_more": sum_or_zero(
            current_spend - previous_spend, where=current_spend > previous_spend
        ),
        "from_less": sum_or_zero(
            current_spend - previous_spend, where=current_spend < previous_spend
        ),
        "from_stopped": sum_or_zero(-previous_spend, where=current_spend.isNull()),
        "revenue": F.sum(current_spend),
    }
    bridge = (
        spend.withColumn("months_later", explode(lit([0, 1])))
        .groupBy(
            add_months("month_start", "months_later").alias("month_start"),
            "subscriber_id",
        )
        .agg(
            F.max(when(col("months_later") == 1, col("spend"))).alias("before"),
            F.max(when(col("months_later") == 0, col("spend"))).alias("now"),
        )
        .groupBy("month_start")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return (
        month_spine(events.sparkSession, months)
        .join(bridge, "month_start", "left")
        .withColumns({name: to_money(name) for name in aggregations})
    )


def count_rolling_payers(
    events: DataFrame, days: DayRange, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct payers per day over each trailing window length in `window_days`.

    On any given day, only a subscriber's latest payment is counted. This turns distinct counts
    into sums over payment dates and avoids exploding each payment into every window containing it.
    """
    max_window_days = max(window_days)
    payments = filter_by_days(
        events, "ts", days.with_days_before(max_window_days - 1)
    ).filter(is_payment() & col("subscriber_id").isNotNull())
    paid_days = col("paid_days")
    payment_date_pairs = arrays_zip(paid_days, F.slice(paid_days, 2, size(paid_days)))
    days_as_latest = least(datediff("next_paid_on", "paid_on"), lit(max_window_days))
    payer_counts = (
        payments.groupBy("subscriber_id")
        .agg(sort_array(collect_set(to_date("ts"))).alias("paid_days"))
        .select(inline(payment_date_pairs).alias("paid_on", "next_paid_on"))
        .groupBy("paid_on", days_as_latest.alias("latest_for"))
        .count()
        .withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
        .groupBy(date_add("paid_on", "age").alias("day"))
        .agg(
            *(
                sum_or_zero("count", where=col("age") < n).alias(f"payers_{n}")
                for n in window_days
            )
        )
    )
    return (
        day_spine(events.sparkSession, days).join(payer_counts, "day", "left").fillna(0)
    )


def attribute_revenue_to_channels(events: DataFrame) -> DataFrame:
    """Attribute each month's charges to the channel of the subscription's latest prior
    registration. Unmatched charges are kept with `attributed` set to false, so totals reconcile.
    """
    history = prepare_event_history(
        filter_identified_events(events).filter(is_action(REGISTER, CHARGE)),
        when(is_action(REGISTER), struct("channel")).alias("sale"),
        "amount",
    )
    identified_charges = (
        SUBSCRIPTION_TIMELINE.latest_before(history, last_sale=col("sale"))
        .filter(col("sale").isNull())
        .select("ts", "amount", "last_sale")
    )
    has_null_key = col("subscriber_id").isNull() | col("service_name").isNull()
    unidentified_charges = deduplicate_events(
        filter_charges(events).filter(has_null_key), "ts", "amount"
    ).drop("event_id")
    return (
        identified_charges.unionByName(unidentified_charges, allowMissingColumns=True)
        .groupBy(
            event_month(),
            col("last_sale").isNotNull().alias("attributed"),
            col("last_sale.channel").alias("channel"),
        )
        .agg(F.count("*").alias("charge_count"), sum_money("amount").alias("revenue"))
    )


def compute_monthly_service_arpu(
    events: DataFrame, services: DataFrame, aliases: Mapping[str, str] = SERVICE_ALIASES
) -> DataFrame:
    """Compute ARPU per active service and month. `arpu_daily` divides revenue by summed daily
    payers, as the revenue report does; `arpu_monthly` divides it by the month's distinct payers.
    """
    service = canonical("service_name", aliases).alias("service_name")
    has_subscriber_id = col("subscriber_id").isNotNull()
    return (
        deduplicate_events(
            filter_charges(events), event_day(), service, "subscriber_id", "amount"
        )
        .groupBy(
            month_start("day").alias("month_start"), "service_name", "subscriber_id"
        )
        .agg(F.sum("amount").alias("amount"), bit_or(day_bit("day")).alias("days"))
        .groupBy("month_start", "service_name")
        .agg(
            sum_money("amount").alias("revenue"),
            count_if(has_subscriber_id).alias("payers"),
            sum_or_zero(bit_count("days"), where=has_subscriber_id).alias("payer_days"),
        )
        .join(active_services(services, aliases), "service_name")
        .select(
            "month_start",
            "service_name",
            "revenue",
            "payers",
            "payer_days",
            safe_ratio("revenue", "payer_days").alias("arpu_daily"),
            safe_ratio("revenue", "payers").alias("arpu_monthly"),
        )
    )


def compute_monthly_region_revenue(
    events: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute monthly revenue, payers and ARPU by the region on each subscriber's latest customer
    record. Charges are pre-aggregated by subscriber and month so pooled lines don't skew the join.
    """
    created_at_desc = -to_micros("created_at")
    recency_sort_key = struct(
        created_at_desc.isNull(),
        created_at_desc,
        col("region_name").isNull(),
        "region_name",
    )
    regions = customers.groupBy(col("id").alias("subscriber_id")).agg(
        min_by("region_name", recency_sort_key).alias("region_name")
    )
    return (
        deduplicate_events(
            filter_charges(events), event_month(), "subscriber_id", "amount"
        )
        .groupBy("month_start", "subscriber_id")
        .agg(F.sum("amount").alias("amount"))
        .join(regions, "subscriber_id", "left")
        .groupBy("month_start", "region_name")
        .agg(
            sum_money("amount").alias("revenue"),
            F.count("subscriber_id").alias("payers"),
        )
        .withColumn("arpu", safe_ratio("revenue", "payers"))
    )


def compute_revenue_subtotals(events: DataFrame) -> DataFrame:
    """Compute charge counts, revenue and exact distinct payers by day, month, year and all time,
    both per service and across `all_services`.

    Grouping sets would shuffle every charge eight times. Instead, sums are rolled up from daily
    totals, and payer counts from one row per subscriber and month.
    """
    charge_totals = (
        deduplicate_events(
            filter_charges(events), event_day(), "service_name", "amount"
        )
        .groupBy("day", "service_name")
        .agg(F.count("*").alias("charge_count"), F.sum("amount").alias("revenue"))
        .transform(_explode_service_scopes)
        .withColumn("period_level", explode(lit(["day", "month", "year", "all"])))
    )
    level = col("period_level")
    period_start = (
        when(level == "day", col("day"))
        .when(level == "month", trunc("day", "month"))
        .when(level == "year", trunc("day", "year"))
    )
    return (
        charge_totals.unionByName(
            _count_payers_by_level(events), allowMissingColumns=True
        )
        .groupBy("period_level", period_start.alias("period_start"), *_SCOPE)
        .agg(
            sum_or_zero("charge_count").alias("charge_count"),
            sum_money("revenue").alias("revenue"),
            sum_or_zero("payers").alias("payers"),
        )
    )


def _explode_service_scopes(rows: DataFrame) -> DataFrame:
    """Emit each row twice: once for its own service and once for the all-services total."""
    return rows.withColumn("all_services", explode(lit([False, True]))).withColumn(
        "service_name", when(~col("all_services"), col("service_name"))
    )


def _count_payers_by_level(events: DataFrame) -> DataFrame:
    """Return partial `payers` counts, keyed by `day`, that sum to the distinct count at each
    `period_level`. Yearly and all-time counts use only a subscriber's first month in the period.
    """
    previous_paid_month = lag("month_start").over(
        Window.partitionBy("subscriber_id", *_SCOPE).orderBy("month_start")
    )
    is_first_in_year = ~year("paid_before").eqNullSafe(year("month_start"))
    level_counts = [
        *(("day", offset, F.sum(getbit("days", lit(offset)))) for offset in range(31)),
        ("month", 0, F.count("*")),
        ("year", 0, count_if(is_first_in_year)),
        ("all", 0, count_if(col("paid_before").isNull())),
    ]
    count_structs = (
        struct(lit(level), lit(offset), count) for level, offset, count in level_counts
    )
    return (
        filter_charges(events)
        .filter(col("subscriber_id").isNotNull())
        .groupBy("subscriber_id", "service_name", event_month())
        .agg(bit_or(day_bit("ts")).alias("days"))
        .repartition("subscriber_id")
        .transform(_explode_service_scopes)
        .groupBy("subscriber_id", *_SCOPE, "month_start")
        .agg(bit_or("days").alias("days"))
        .withColumn("paid_before", previous_paid_month)
        .groupBy(*_SCOPE, "month_start")
        .agg(array(*count_structs).alias("entries"))
        .select("*", inline("entries").alias("period_level", "offset", "payers"))
        .filter(col("payers") > 0)
        .select(
            *_SCOPE,
            "period_level",
            date_add("month_start", "offset").alias("day"),
            "payers",
        )
    )
