"""DuckDB SQL equivalents of the queries in `rollups`."""

from subtally.plans.common_sql import (
    CHARGES,
    EVENTS,
    IN_REPORT_HISTORY,
    STATE_EVENTS,
    STATE_PERIODS,
    date_series,
    money_sum,
)

ROLLUP_ACCUMULATED = f"""
    WITH grid AS (
        SELECT service_name, {date_series("2023-01-01", "2024-11-06")} AS day
        FROM (SELECT DISTINCT service_name FROM {STATE_EVENTS} WHERE ts < DATE '2024-11-07')
    )
    SELECT g.service_name, count(subscriber_id) AS quantity, day::TIMESTAMP AS created_at
    FROM grid g
    LEFT JOIN (SELECT * FROM {STATE_PERIODS} WHERE action = 'register') p
      ON p.service_name = g.service_name AND ts::DATE <= day AND until::DATE > day
    GROUP BY g.service_name, day
"""

ROLLUP_NEW_AND_CANCELLED = f"""
    SELECT service_name, count(*) AS quantity, ts::DATE::TIMESTAMP AS created_at,
           if(action = 'register', 'new', 'cancelled') AS kind
    FROM {EVENTS} WHERE action IN ('register', 'cancel') AND {IN_REPORT_HISTORY}
    GROUP BY ALL
"""

ROLLUP_CHANNEL = f"""
    SELECT channel, count(*) AS quantity, ts::DATE::TIMESTAMP AS created_at
    FROM {EVENTS} WHERE action = 'register' AND {IN_REPORT_HISTORY}
    GROUP BY ALL
"""

ROLLUP_REVENUE = f"""
    SELECT ts::DATE::TIMESTAMP AS created_at, {money_sum("amount")} AS revenue,
           count(DISTINCT subscriber_id) AS abonnement
    FROM {CHARGES} WHERE {IN_REPORT_HISTORY}
    GROUP BY ALL
"""

ROLLUP_SERVICE_REVENUE = f"""
    SELECT service_name, {money_sum("amount")} AS revenue, ts::DATE::TIMESTAMP AS created_at
    FROM {CHARGES} WHERE {IN_REPORT_HISTORY}
    GROUP BY ALL
"""

STORED_DAILY_ROLLUPS = f"""
    SELECT 'revenue' AS rollup_name, created_at::DATE AS day, NULL::VARCHAR AS member_name,
           abonnement AS quantity, revenue AS amount
    FROM ({ROLLUP_REVENUE})
    UNION ALL SELECT 'service_revenue', created_at::DATE, service_name, NULL, revenue
    FROM ({ROLLUP_SERVICE_REVENUE})
    UNION ALL SELECT 'channel', created_at::DATE, channel, quantity, NULL
    FROM ({ROLLUP_CHANNEL})
    UNION ALL SELECT kind, created_at::DATE, service_name, quantity, NULL
    FROM ({ROLLUP_NEW_AND_CANCELLED})
    UNION ALL SELECT 'accumulated', created_at::DATE, service_name, quantity, NULL
    FROM ({ROLLUP_ACCUMULATED})
"""

ROLLUP_CORRECTIONS = f"""
    WITH in_time AS (FROM subscription_events WHERE received_at < TIMESTAMP '2024-11-07 09:00:00')
    SELECT a.rollup_name, a.day, a.member_name,
           b.quantity AS quantity_before, b.amount AS amount_before,
           a.quantity AS quantity_after, a.amount AS amount_after
    FROM ({STORED_DAILY_ROLLUPS}) a
    LEFT JOIN (WITH subscription_events AS (FROM in_time) {STORED_DAILY_ROLLUPS}) b
      ON b.rollup_name = a.rollup_name AND b.day = a.day
     AND b.member_name IS NOT DISTINCT FROM a.member_name
    WHERE a.quantity IS DISTINCT FROM b.quantity OR a.amount IS DISTINCT FROM b.amount
"""

EVENT_LOG_VALIDATION = """
    SELECT received_at::DATE AS received_day,
           CASE WHEN ts IS NULL THEN 'no_time'
                WHEN subscriber_id IS NULL THEN 'no_subscriber'
                WHEN (action IN ('register', 'cancel', 'charge')) IS NOT TRUE THEN 'bad_action'
                WHEN (service_name IN (SELECT service_name FROM services)) IS NOT TRUE
                    THEN 'unknown_service'
                WHEN action = 'charge' AND amount IS NULL THEN 'no_amount'
                ELSE 'accepted' END AS verdict,
           count(DISTINCT event_id) AS event_count,
           count(*) - count(DISTINCT event_id) AS repeats_dropped
    FROM subscription_events
    GROUP BY 1, 2
"""

SUBSCRIPTION_STATES = f"""
    SELECT subscriber_id, service_name,
           last(action ORDER BY ts, event_id) = 'register' AS is_active,
           last(event_id ORDER BY ts, event_id) AS last_event_id,
           max(ts) AS last_event_at,
           min(ts) FILTER (action = 'register') AS first_registered_at
    FROM {STATE_EVENTS}
    GROUP BY subscriber_id, service_name
"""

EVENT_LOCATIONS_AFTER_ARCHIVAL = f"""
    SELECT event_id, ts,
           CASE WHEN ts IS NULL OR ts >= DATE '2024-01-01' THEN 'live'
                WHEN event_id IN (SELECT event_id FROM {STATE_PERIODS}
                                  WHERE until >= DATE '2024-01-01') THEN 'both'
                ELSE 'archive' END AS place
    FROM {EVENTS}
"""
