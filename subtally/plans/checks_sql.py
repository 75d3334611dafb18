"""DuckDB reference queries for `checks`."""

from subtally.plans.common_sql import (
    EVENTS,
    IDENTIFIED_EVENTS,
    EVENT_WINDOW_SPEC,
    JOINT_SERVICE_NAME,
    STATE_PERIODS,
    count_sum,
    date_series,
    money_sum,
)

UNREPORTED_FACTS = f"""
    WITH listed AS (
        SELECT 'services' AS list, {JOINT_SERVICE_NAME} AS name, status FROM services
        UNION ALL SELECT 'channels', channel, status FROM channels
    ), postings AS (
        SELECT 'services' AS list, kind AS feed, {JOINT_SERVICE_NAME} AS member_name,
               quantity, created_at
        FROM subscriber_counts
        UNION ALL SELECT 'channels', 'channel', channel, quantity, created_at FROM channel_daily
    ), judged AS (
        SELECT *, CASE
            WHEN created_at IS NULL THEN 'no_date'
            WHEN member_name IS NULL THEN 'no_name'
            WHEN NOT EXISTS (FROM listed l WHERE l.list = p.list AND name = member_name)
                THEN 'unknown'
            WHEN NOT EXISTS (FROM listed l WHERE l.list = p.list AND name = member_name
                             AND status = 1) THEN 'inactive' END AS reason
        FROM postings p
    )
    SELECT feed, member_name, reason, count(*) AS posting_count, {count_sum("quantity")} AS quantity
    FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""

FEED_GAPS = """
    WITH posted AS (
        SELECT 'revenue' AS feed, NULL::VARCHAR AS member_name, created_at::DATE AS day
        FROM revenue_postings
        UNION SELECT kind, service_name, created_at::DATE FROM subscriber_counts
        WHERE service_name IS NOT NULL
        UNION SELECT 'channel', channel, created_at::DATE FROM channel_daily
        WHERE channel IS NOT NULL
    )
    SELECT feed, member_name, earlier + 1 AS gap_start, day - 1 AS gap_end,
           (day - earlier - 1)::INT AS missing_days
    FROM (SELECT *, lag(day) OVER (PARTITION BY feed, member_name ORDER BY day) AS earlier
          FROM posted WHERE day IS NOT NULL)
    WHERE day - earlier > 1
"""


def _posted_quantity_sql(kind: str, day: str) -> str:
    return f"""(SELECT {count_sum("quantity")} FROM subscriber_counts c
        WHERE c.service_name = g.service_name AND kind = '{kind}' AND created_at::DATE = {day})"""


SUBSCRIBER_IMBALANCES = f"""
    WITH sums AS (
        SELECT service_name, day,
               {_posted_quantity_sql("accumulated", "day - 1")} AS opening, {_posted_quantity_sql("new", "day")} AS gained,
               {_posted_quantity_sql("cancelled", "day")} AS lost, {_posted_quantity_sql("accumulated", "day")} AS closing
        FROM (SELECT service_name, {date_series("2023-01-01", "2024-11-06")} AS day
              FROM (SELECT DISTINCT service_name FROM subscriber_counts)) g
    )
    SELECT *, closing - (opening + gained - lost) AS imbalance FROM sums WHERE imbalance <> 0
"""

REVENUE_ANOMALIES = f"""
    WITH daily AS (
        SELECT day, {money_sum("revenue")}::DECIMAL(30, 4) AS revenue
        FROM (SELECT {date_series("2022-12-01", "2024-11-06")} AS day)
        LEFT JOIN revenue_postings ON created_at::DATE = day
        GROUP BY day
    ), baselines AS (
        SELECT d.day, d.revenue, b.revenue AS earlier,
               median(b.revenue) OVER (PARTITION BY d.day) AS middle
        FROM daily d JOIN daily b ON d.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
        WHERE d.day >= DATE '2023-02-01'
    )
    SELECT day, revenue::DECIMAL(28, 2) AS revenue,
           middle::DOUBLE AS usual, width::DOUBLE AS spread,
           CASE WHEN revenue - middle > 5 * width THEN 'high'
                WHEN middle - revenue > 5 * width THEN 'low' ELSE 'normal' END AS verdict
    FROM (SELECT day, revenue, middle, median(abs(earlier - middle)) AS width
          FROM baselines GROUP BY ALL)
"""

LATE_EVENT_RESTATEMENT = f"""
    SELECT ts::DATE AS day, service_name,
           count(*) FILTER (late AND action = 'register') AS late_registers,
           count(*) FILTER (late AND action = 'cancel') AS late_cancels,
           count(*) FILTER (late AND action = 'charge') AS late_charges,
           {money_sum("amount", "action = 'charge' AND NOT late")} AS revenue_published,
           {money_sum("amount", "action = 'charge'")} AS revenue_final,
           max(received_at) AS complete_at
    FROM (SELECT *, received_at >= ts::DATE + INTERVAL 33 HOURS AS late FROM {EVENTS})
    WHERE action IN ('register', 'cancel', 'charge') AND ts IS NOT NULL
    GROUP BY 1, 2 HAVING bool_or(late)
"""

EVENT_LATENESS = f"""
    SELECT days_late, count(*) AS event_count, max(share) AS arrived_share
    FROM (SELECT (received_at::DATE - ts::DATE)::INT AS days_late,
                 cume_dist() OVER (ORDER BY days_late) AS share
          FROM {EVENTS} WHERE ts IS NOT NULL)
    GROUP BY days_late
"""

CHARGES_WITHOUT_SUBSCRIPTION = f"""
    SELECT event_id, subscriber_id, service_name, ts, amount,
           if(state IS NULL, 'no_history', 'after_cancel') AS reason, since AS cancelled_at
    FROM (
        SELECT *,
               lag(if(decides, action, NULL) IGNORE NULLS) OVER ({EVENT_WINDOW_SPEC}) AS state,
               lag(if(decides, ts, NULL) IGNORE NULLS) OVER ({EVENT_WINDOW_SPEC}) AS since
        FROM (SELECT *, action IN ('register', 'cancel') AS decides FROM {IDENTIFIED_EVENTS})
    )
    WHERE action = 'charge' AND amount > 0 AND state IS DISTINCT FROM 'register'
"""

DOUBLE_CHARGES = f"""
    SELECT event_id, subscriber_id, service_name, ts, amount,
           lag(event_id) OVER equal AS previous_event_id, lag(ts) OVER equal AS previous_ts
    FROM {IDENTIFIED_EVENTS} WHERE action = 'charge' AND amount > 0
    WINDOW equal AS (PARTITION BY subscriber_id, service_name, amount ORDER BY ts, event_id)
    QUALIFY epoch_us(ts) - epoch_us(previous_ts) <= 300000000
"""

SILENT_SUBSCRIPTIONS = f"""
    WITH active AS (
        SELECT subscriber_id, service_name, ts AS registered_at FROM {STATE_PERIODS}
        WHERE action = 'register' AND ts < DATE '2024-11-07' AND until >= DATE '2024-11-07'
    ), paid AS (
        SELECT subscriber_id, service_name, max(ts) AS last_paid_at FROM subscription_events
        WHERE action = 'charge' AND amount > 0 AND ts < DATE '2024-11-07' GROUP BY ALL
    )
    SELECT *, (DATE '2024-11-06' - greatest(registered_at, last_paid_at)::DATE)::INT AS silent_days
    FROM active LEFT JOIN paid USING (subscriber_id, service_name)
    WHERE silent_days > 30
"""
