"""DuckDB SQL equivalents of the queries in `subscribers`."""

from subtally.plans.common_sql import (
    IDENTIFIED_EVENTS,
    EVENT_WINDOW_SPEC,
    STATE_EVENTS,
    STATE_PERIODS,
    date_series,
    money_sum,
    month_of,
    ratio,
)

SUBSCRIBER_MOVEMENT = f"""
    WITH grid AS (
        SELECT service_name, {date_series("2023-01-01", "2024-10-01", "MONTH")} AS month_start
        FROM (SELECT DISTINCT service_name FROM {STATE_EVENTS} WHERE ts < DATE '2024-11-01')
    ), periods AS (
        SELECT *, action = 'register' AS active, last_day(month_start) + 1 AS next_month,
               action <> action_before AND {month_of("ts")} = month_start AS changes
        FROM grid JOIN {STATE_PERIODS} USING (service_name)
    )
    SELECT month_start, service_name,
           count(*) FILTER (active AND ts < month_start AND until >= month_start) AS opening,
           count(*) FILTER (changes AND active) AS gained,
           count(*) FILTER (changes AND NOT active) AS lost,
           count(*) FILTER (active AND ts < next_month AND until >= next_month) AS closing,
           {ratio("lost", "opening + gained")} AS churn_rate
    FROM periods GROUP BY month_start, service_name
"""

SUBSCRIPTION_SPELLS = f"""
    WITH spells AS (
        SELECT *, lead(ts) OVER ({EVENT_WINDOW_SPEC}) AS ended_at,
               lead(event_id) OVER ({EVENT_WINDOW_SPEC}) AS closing_id,
               (row_number() OVER ({EVENT_WINDOW_SPEC}) + 1) // 2 AS spell_no
        FROM {STATE_PERIODS} WHERE action <> action_before
        QUALIFY action = 'register'
    ), charged AS (
        SELECT s.event_id AS opening_id, c.amount AS charged_amount
        FROM spells s JOIN {IDENTIFIED_EVENTS} c USING (subscriber_id, service_name)
        WHERE c.action = 'charge' AND (c.ts, c.event_id) > (s.ts, s.event_id)
          AND (ended_at IS NULL OR (c.ts, c.event_id) < (ended_at, closing_id))
    )
    SELECT subscriber_id, service_name, spell_no::INT AS spell_no, ts AS started_at, ended_at,
           channel, count(opening_id) AS charge_count, {money_sum("charged_amount")} AS revenue
    FROM spells LEFT JOIN charged ON opening_id = event_id
    GROUP BY ALL
"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT subscriber_id, service_name, {month_of("min(ts)")} AS cohort_month
        FROM {STATE_EVENTS} WHERE action = 'register' GROUP BY ALL
    ), member_months AS (
        SELECT *, {date_series("2023-01-01", "2024-10-01", "MONTH")} AS month_start
        FROM members WHERE cohort_month >= DATE '2023-01-01'
    )
    SELECT m.service_name, cohort_month,
           date_diff('month', cohort_month, month_start)::INT AS months_since,
           count(*) AS cohort_size, count(*) FILTER (action = 'register') AS retained,
           retained / cohort_size AS retention
    FROM member_months m
    JOIN {STATE_PERIODS} p ON p.subscriber_id = m.subscriber_id AND p.service_name = m.service_name
     AND ts::DATE <= last_day(month_start) AND until::DATE > last_day(month_start)
    WHERE month_start >= cohort_month
    GROUP BY 1, 2, 3
"""

CHANNEL_EARLY_CHURN = f"""
    SELECT {month_of("ts")} AS month_start, channel, count(*) AS registrations,
           count(*) FILTER (cancelled_at <= ts + INTERVAL 24 HOURS) AS lost_in_day,
           count(*) FILTER (cancelled_at <= ts + INTERVAL 168 HOURS) AS lost_in_week,
           lost_in_week / registrations AS week_loss_rate
    FROM (SELECT *, lead(if(action = 'cancel', ts, NULL) IGNORE NULLS) OVER ({EVENT_WINDOW_SPEC})
                        AS cancelled_at
          FROM {STATE_EVENTS})
    WHERE action = 'register'
    GROUP BY 1, 2
"""

SERVICE_OVERLAP = f"""
    WITH active AS (
        SELECT subscriber_id, service_name, count(*) OVER (PARTITION BY service_name) AS size
        FROM {STATE_PERIODS}
        WHERE action = 'register' AND ts < DATE '2024-11-07' AND until >= DATE '2024-11-07'
    )
    SELECT a.service_name AS service_a, b.service_name AS service_b,
           a.size AS active_a, b.size AS active_b, count(*) AS active_both,
           count(*) / (a.size + b.size - count(*)) AS overlap_share
    FROM active a JOIN active b USING (subscriber_id)
    WHERE a.service_name < b.service_name
    GROUP BY 1, 2, 3, 4
"""
