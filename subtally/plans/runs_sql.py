"""DuckDB SQL equivalents of the queries in `runs`."""

import re

from subtally.plans import rollups_sql, sheets_sql
from subtally.plans.common_sql import (
    CHARGES,
    EVENTS,
    STATE_PERIODS,
    count_sum,
    date_series,
    money_sum,
    month_of,
    percent_change,
)

# The rollup CTEs shadow the posting tables, so the sheet queries read the rollups instead.
DAILY_REPORT_CELLS = f"""
    WITH revenue_postings AS ({rollups_sql.ROLLUP_REVENUE}),
    channel_daily AS ({rollups_sql.ROLLUP_CHANNEL}),
    subscriber_counts AS (
        SELECT *, 'accumulated' AS kind FROM ({rollups_sql.ROLLUP_ACCUMULATED})
        UNION ALL ({rollups_sql.ROLLUP_NEW_AND_CANCELLED})
    ), sheets AS (
        SELECT 'PL01' AS sheet, (2024 - year) * 12 + month AS row_no,
               printf('%d-%02d', year, month) AS row_name, * EXCLUDE (year, month)
        FROM ({sheets_sql.REVENUE_CALENDAR})
        UNION ALL BY NAME
        SELECT 'PL02' AS sheet, service_name AS row_name, specific_day AS day_label,
               * EXCLUDE (service_name, specific_day, day_rank)
        FROM ({sheets_sql.SERVICE_REVENUE_LISTING})
        UNION ALL BY NAME
        SELECT 'PL03_' || kind AS sheet,
               row_number() OVER (PARTITION BY kind ORDER BY service_name NULLS LAST) AS row_no,
               service_name AS row_name, * EXCLUDE (kind, service_name)
        FROM ({sheets_sql.SERVICE_DAY_MATRIX})
        UNION ALL BY NAME
        SELECT 'PL04' AS sheet, channel AS row_name, * EXCLUDE (channel)
        FROM ({sheets_sql.CHANNEL_COMPARISON})
    )
    SELECT sheet, row_no::INT AS row_no, column_name, row_name, day_label, cell_value
    FROM (SELECT sheet, row_no, row_name, day_label,
                 COLUMNS(* EXCLUDE (sheet, row_no, row_name, day_label))::DOUBLE
          FROM sheets)
    UNPIVOT (cell_value FOR column_name IN (* EXCLUDE (sheet, row_no, row_name, day_label)))
"""


def _daily_report_cells_sql(day: int) -> str:
    """Build `DAILY_REPORT_CELLS` for another November day, using events received before its run."""
    shifted_sql = re.sub(
        r"2024-11-0([567])",
        lambda match: f"2024-11-{int(match[1]) - 6 + day:02d}",
        DAILY_REPORT_CELLS,
    )
    return f"""(
        WITH subscription_events AS (
            FROM all_events WHERE received_at < TIMESTAMP '2024-11-{day + 1:02d} 09:00:00'
        )
        SELECT DATE '2024-11-{day:02d}' AS report_date, *
        FROM ({shifted_sql.replace("day(ts) <= 6", f"day(ts) <= {day}")})
    )"""


INCREMENTAL_RUN_CELLS = f"""
    WITH all_events AS (FROM subscription_events)
    FROM ({" UNION ALL ".join(map(_daily_report_cells_sql, (6, 7, 20)))})
"""

_YEAR_TOTAL = " + ".join(f"cur_{month:02d}" for month in range(1, 13))

REPORT_PACK_TOTALS = f"""
    SELECT 'PL01' AS sheet, 'PL01_06112024' AS output_name, count(*) AS row_count,
           {money_sum("revenue")} AS measure_total
    FROM ({sheets_sql.REVENUE_CALENDAR})
    UNION ALL
    SELECT 'PL02', 'PL02_06112024', count(*),
           {money_sum(_YEAR_TOTAL, "specific_day = 'Lũy kế Tháng'")}
    FROM ({sheets_sql.SERVICE_REVENUE_EXPORT})
    UNION ALL
    SELECT 'PL03_' || kind, 'PL03_06112024', count(*) FILTER (day = '01'), {money_sum("quantity")}
    FROM (VALUES ('accumulated'), ('new'), ('cancelled')) kinds(kind)
    LEFT JOIN ({sheets_sql.SERVICE_DAY_GRID}) USING (kind)
    GROUP BY kind
    UNION ALL
    SELECT 'PL04', 'PL04_06112024', count(*), {money_sum("quantity_month")}
    FROM ({sheets_sql.CHANNEL_COMPARISON})
"""

MANUAL_REPORT_CELLS = f"""
    SELECT kind, (6 + dense_rank() OVER (ORDER BY service_name))::INT AS sheet_row,
           day::INT + 1 AS sheet_column, service_name, quantity
    FROM ({sheets_sql.SERVICE_DAY_GRID}) WHERE service_name IS NOT NULL
"""

_IN_BUNDLE = "service_name IN ('FISH_BUY', 'FISH_HUNTER', 'FISH_BUY_HUNTER')"

BUNDLE_TOTAL = f"""
    SELECT 'FISH_BUY_HUNTER' AS bundle, DATE '2024-11-06' AS day,
           (SELECT count(DISTINCT subscriber_id) FROM {STATE_PERIODS}
            WHERE {_IN_BUNDLE} AND action = 'register'
              AND ts < DATE '2024-11-07' AND until >= DATE '2024-11-07') AS active_subscribers,
           count(*) FILTER (day(ts) = 6 AND action = 'register') AS registrations,
           count(*) FILTER (day(ts) = 6 AND action = 'cancel') AS cancellations,
           count(*) FILTER (day(ts) = 6 AND action = 'charge') AS charge_count,
           count(DISTINCT subscriber_id) FILTER (day(ts) = 6 AND action = 'charge') AS payers,
           {money_sum("amount", "day(ts) = 6 AND action = 'charge'")} AS revenue,
           {money_sum("amount", "action = 'charge'")} AS revenue_mtd
    FROM {EVENTS} WHERE {_IN_BUNDLE} AND ts::DATE BETWEEN DATE '2024-11-01' AND DATE '2024-11-06'
"""

BUNDLE_TOTALS = f"""
    WITH members AS (SELECT DISTINCT * FROM service_bundles WHERE bundle_name IS NOT NULL)
    SELECT bundle_name AS bundle, DATE '2024-11-06' AS day,
           (SELECT count(DISTINCT subscriber_id) FROM {STATE_PERIODS} JOIN members USING (service_name)
            WHERE bundle_name = m.bundle_name AND action = 'register'
              AND ts < DATE '2024-11-07' AND until >= DATE '2024-11-07') AS active_subscribers,
           count(*) FILTER (day(ts) = 6 AND action = 'register') AS registrations,
           count(*) FILTER (day(ts) = 6 AND action = 'cancel') AS cancellations,
           count(*) FILTER (day(ts) = 6 AND action = 'charge') AS charge_count,
           count(DISTINCT subscriber_id) FILTER (day(ts) = 6 AND action = 'charge') AS payers,
           {money_sum("amount", "day(ts) = 6 AND action = 'charge'")} AS revenue,
           {money_sum("amount", "action = 'charge'")} AS revenue_mtd
    FROM members m LEFT JOIN (
        FROM {EVENTS} WHERE ts::DATE BETWEEN DATE '2024-11-01' AND DATE '2024-11-06'
    ) USING (service_name)
    GROUP BY bundle_name
"""

CHANNEL_REPORT_BACKFILL = f"""
    WITH grid AS (
        SELECT DISTINCT channel, {date_series("2024-01-01", "2024-11-06")} AS report_date
        FROM channels WHERE status = 1 AND channel IS NOT NULL
    ), postings AS (
        SELECT channel, report_date, quantity,
               report_date - created_at::DATE AS days_ago,
               date_diff('month', {month_of("created_at")}, {month_of("report_date")}) AS months_ago
        FROM grid LEFT JOIN channel_daily USING (channel)
    )
    SELECT report_date, channel,
           today AS quantity_date, yesterday AS quantity_date_minus_1,
           {percent_change("today", "yesterday")} AS percent_change,
           this_month AS quantity_month, last_month AS quantity_month_minus_1,
           {percent_change("this_month", "last_month")} AS percent_change_month
    FROM (
        SELECT report_date, channel,
               {count_sum("quantity", "days_ago = 0")} AS today,
               {count_sum("quantity", "days_ago = 1")} AS yesterday,
               {count_sum("quantity", "months_ago = 0 AND days_ago >= 0")} AS this_month,
               {count_sum("quantity", "months_ago = 1")} AS last_month
        FROM postings GROUP BY ALL
    )
"""

REPUBLISHED_CHARGE_REPORTS = f"""
    SELECT report_date, service_name, count(*) AS charge_count,
           {money_sum("amount")} AS revenue, run_no
    FROM (SELECT *, ts::DATE AS report_date,
                 if(ts::DATE BETWEEN DATE '2024-10-15' AND DATE '2024-10-31', 2, 1) AS run_no
          FROM {CHARGES})
    WHERE report_date BETWEEN DATE '2024-10-01' AND DATE '2024-11-06'
      AND (run_no = 2 OR received_at < report_date + INTERVAL 33 HOURS)
    GROUP BY ALL
"""
