"""DuckDB SQL equivalents of the `revenue` queries that return exact results."""

from subtally.plans.common_sql import (
    CHARGES,
    EVENTS,
    EVENT_WINDOW_SPEC,
    JOINT_SERVICE_NAME,
    date_series,
    money_sum,
    month_of,
    ratio,
)

ROLLING_PAYERS = f"""
    SELECT day,
           count(DISTINCT subscriber_id) FILTER (paid_on = day) AS payers_1,
           count(DISTINCT subscriber_id) FILTER (paid_on > day - 7) AS payers_7,
           count(DISTINCT subscriber_id) AS payers_30
    FROM (SELECT {date_series("2023-01-01", "2024-11-06")} AS day)
    LEFT JOIN (SELECT subscriber_id, ts::DATE AS paid_on FROM {CHARGES} WHERE amount > 0)
      ON paid_on BETWEEN day - 29 AND day
    GROUP BY day
"""

CHANNEL_REVENUE_ATTRIBUTION = f"""
    WITH credited AS (
        SELECT *, lag(CASE WHEN action = 'register' AND subscriber_id IS NOT NULL
                            AND service_name IS NOT NULL THEN [channel] END IGNORE NULLS)
                      OVER ({EVENT_WINDOW_SPEC}) AS sale
        FROM {EVENTS} WHERE ts IS NOT NULL
    )
    SELECT {month_of("ts")} AS month_start, sale IS NOT NULL AS attributed, sale[1] AS channel,
           count(*) AS charge_count, {money_sum("amount")} AS revenue
    FROM credited WHERE action = 'charge'
    GROUP BY 1, 2, 3
"""

SERVICE_ARPU_MONTHLY = f"""
    SELECT {month_of("ts")} AS month_start, name AS service_name, {money_sum("amount")} AS revenue,
           count(DISTINCT subscriber_id) AS payers,
           count(DISTINCT (subscriber_id, ts::DATE)) FILTER (subscriber_id IS NOT NULL)
               AS payer_days,
           {ratio("revenue", "payer_days")} AS arpu_daily,
           {ratio("revenue", "payers")} AS arpu_monthly
    FROM (SELECT *, {JOINT_SERVICE_NAME} AS name FROM {CHARGES})
    WHERE name IN (SELECT {JOINT_SERVICE_NAME} FROM services WHERE status = 1)
    GROUP BY 1, 2
"""

REGION_REVENUE_MONTHLY = f"""
    WITH regions AS (
        SELECT DISTINCT ON (id) id, region_name FROM crm_customers
        ORDER BY id, created_at DESC NULLS LAST, region_name NULLS LAST
    )
    SELECT {month_of("ts")} AS month_start, region_name, {money_sum("amount")} AS revenue,
           count(DISTINCT subscriber_id) AS payers, {ratio("revenue", "payers")} AS arpu
    FROM {CHARGES} LEFT JOIN regions ON id = subscriber_id
    GROUP BY 1, 2
"""

REVENUE_SUBTOTALS = f"""
    WITH periods AS (
        SELECT *, unnest(['day', 'month', 'year', 'all']) AS period_level,
               unnest([ts::DATE, {month_of("ts")}, date_trunc('year', ts)::DATE, NULL])
                   AS period_start
        FROM {CHARGES}
    )
    SELECT period_level, period_start, grouping(service_name) = 1 AS all_services, service_name,
           count(*) AS charge_count, {money_sum("amount")} AS revenue,
           count(DISTINCT subscriber_id) AS payers
    FROM periods GROUP BY period_level, period_start, ROLLUP (service_name)
"""

MONTHLY_SPEND = f"""
    SELECT {month_of("ts")} AS month_start, subscriber_id, {money_sum("amount")} AS spend
    FROM {CHARGES} WHERE subscriber_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""

REVENUE_BRIDGE = f"""
    WITH pairs AS (
        SELECT month_start, earlier, spend
        FROM ({MONTHLY_SPEND})
        FULL JOIN (SELECT last_day(month_start) + 1 AS month_start, subscriber_id, spend AS earlier
                   FROM ({MONTHLY_SPEND})) USING (month_start, subscriber_id)
    )
    SELECT month_start, {money_sum("earlier")} AS previous_revenue,
           {money_sum("spend", "earlier IS NULL")} AS from_started,
           {money_sum("spend - earlier", "spend > earlier")} AS from_more,
           {money_sum("spend - earlier", "spend < earlier")} AS from_less,
           {money_sum("-earlier", "spend IS NULL")} AS from_stopped,
           {money_sum("spend")} AS revenue
    FROM (SELECT {date_series("2023-01-01", "2024-10-01", "MONTH")} AS month_start)
    LEFT JOIN pairs USING (month_start)
    GROUP BY month_start
"""

TOP_SERVICES_MONTHLY = f"""
    WITH sums AS (
        SELECT {month_of("ts")} AS month_start, service_name, {money_sum("amount")} AS revenue
        FROM {CHARGES} WHERE service_name IS NOT NULL GROUP BY ALL
    ), placed AS (
        SELECT month_start,
               row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, service_name)::INT
                   AS place,
               service_name, revenue,
               {ratio("revenue", "sum(revenue) OVER (PARTITION BY month_start)")} AS revenue_share
        FROM sums
    )
    SELECT p.*, q.place AS previous_place
    FROM placed p
    LEFT JOIN placed q
      ON q.service_name = p.service_name AND last_day(q.month_start) + 1 = p.month_start
    WHERE p.place <= 10
"""

HEAVY_SUBSCRIBERS = f"""
    SELECT service_name, subscriber_id,
           (sum(count(*)) OVER (PARTITION BY service_name))::BIGINT AS service_events,
           count(*) AS event_estimate
    FROM {EVENTS} WHERE subscriber_id IS NOT NULL AND service_name IS NOT NULL
    GROUP BY service_name, subscriber_id
    QUALIFY event_estimate * 100 >= service_events
"""
