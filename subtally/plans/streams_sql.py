"""DuckDB SQL for the expected output of the jobs in `streams` after all input is processed."""

from subtally.plans.common_sql import (
    CHARGES,
    EVENTS,
    IDENTIFIED_EVENTS,
    count_sum,
    money_sum,
    month_of,
    percent_change,
    ratio,
)
from subtally.plans.employees_sql import STAFF_RECORDS
from subtally.plans.rollups_sql import SUBSCRIPTION_STATES

ADDITIVE_DAILY_ROLLUPS = f"""
    SELECT rollup_name, ts::DATE AS day,
           if(rollup_name = 'channel', channel, service_name) AS member_name,
           count(*) AS quantity,
           if(rollup_name = 'service_revenue', {money_sum("amount")}, NULL) AS amount
    FROM {EVENTS}
    JOIN (VALUES ('new', 'register'), ('cancelled', 'cancel'), ('channel', 'register'),
                 ('service_revenue', 'charge')) rollups(rollup_name, action) USING (action)
    WHERE ts IS NOT NULL
    GROUP BY 1, 2, 3
"""

DAILY_ROLLUPS_WITHIN_LATENESS = f"""
    WITH judged AS (
        SELECT *, CASE WHEN received_at::DATE - ts::DATE > 7 THEN 'too_late'
                       WHEN ts > received_at + INTERVAL 1 HOUR THEN 'clock_ahead' END AS reason
        FROM {EVENTS} WHERE action IN ('register', 'cancel', 'charge')
    )
    FROM (WITH subscription_events AS (FROM judged WHERE reason IS NULL) {ADDITIVE_DAILY_ROLLUPS})
    UNION ALL
    SELECT reason, ts::DATE, NULL, count(*), NULL FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_CHARGES_AND_ARPU = f"""
    SELECT {month_of("day")} AS month_start, {money_sum("amount")} AS revenue,
           {count_sum("payers")} AS abonnement, {ratio("revenue", "abonnement")} AS arpu
    FROM (SELECT ts::DATE AS day, sum(amount) AS amount, count(DISTINCT subscriber_id) AS payers
          FROM {CHARGES} GROUP BY 1)
    GROUP BY 1
"""

CANCEL_BURSTS = f"""
    SELECT service_name, quarter - INTERVAL (back) MINUTE AS period_start,
           count(*) FILTER (action = 'cancel') AS cancel_count,
           count(*) FILTER (action = 'register') AS register_count,
           cancel_count >= 5 AND cancel_count > 3 * register_count AS is_burst
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, ts) AS quarter, unnest([0, 15, 30, 45]) AS back
          FROM {EVENTS} WHERE ts IS NOT NULL AND service_name IS NOT NULL)
    GROUP BY 1, 2 HAVING cancel_count > 0
"""

ACTIVE_SUBSCRIBERS = f"""
    SELECT service_name, count(*) FILTER (is_active) AS active_subscribers,
           count(*) FILTER (NOT is_active) AS former_subscribers,
           max(last_event_at) AS last_event_at
    FROM ({SUBSCRIPTION_STATES}) GROUP BY service_name
"""

FIRST_PAYMENTS = f"""
    SELECT DISTINCT ON (r.event_id)
           r.event_id, r.subscriber_id, r.service_name, r.channel, r.ts AS registered_at,
           c.event_id AS charge_event_id, c.ts AS charged_at, c.amount
    FROM (FROM {IDENTIFIED_EVENTS} WHERE action = 'register') r
    LEFT JOIN (FROM {CHARGES} WHERE amount > 0) c
      ON c.subscriber_id = r.subscriber_id AND c.service_name = r.service_name
     AND c.ts BETWEEN r.ts AND r.ts + INTERVAL 24 HOURS
    ORDER BY r.event_id, c.ts, c.event_id
"""

CHANNEL_MONTHS = f"""
    WITH months AS (
        SELECT channel, {month_of("created_at")} AS month_start,
               {count_sum("quantity")} AS quantity_month
        FROM channel_daily SEMI JOIN (FROM channels WHERE status = 1) USING (channel)
        WHERE created_at IS NOT NULL GROUP BY ALL
    )
    SELECT *,
           {percent_change("quantity_month", "quantity_month_minus_1", from_zero=0)}
               AS percent_change_month
    FROM (SELECT m.*, coalesce(p.quantity_month, 0) AS quantity_month_minus_1
          FROM months m LEFT JOIN months p
            ON p.channel = m.channel AND last_day(p.month_start) + 1 = m.month_start)
"""

CUSTOMERS_AND_ACCOUNTS = """
    SELECT id, count(*) AS customer_rows, count(*) FILTER (status IN ('0', '1')) AS active_rows,
           greatest((SELECT count(*) FROM accounts WHERE customer_id = c.id),
                    bool_or(status = '0')::BIGINT) AS account_count
    FROM crm_customers c WHERE id IS NOT NULL GROUP BY id
"""

EMPLOYEES_AFTER_RECORDS = f"""
    WITH changes AS (
        SELECT *, 0 AS place FROM employees
        UNION ALL
        SELECT serial_number, company_name, employee_markme, description, leave,
               row_number() OVER (ORDER BY delivery, record_id)
        FROM {STAFF_RECORDS} WHERE fault IS NULL
    )
    SELECT serial_number, first(company_name ORDER BY place) AS company_name,
           last(employee_markme ORDER BY place) AS employee_markme,
           last(description ORDER BY place) AS description, last(leave ORDER BY place) AS leave
    FROM changes GROUP BY serial_number
"""
