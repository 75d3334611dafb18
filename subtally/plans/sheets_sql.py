"""DuckDB SQL equivalents of the queries in `sheets`."""

from subtally.plans.common_sql import (
    CHARGES,
    IN_REPORT_HISTORY,
    JOINT_SERVICE_NAME,
    count_sum,
    date_series,
    money_sum,
    month_of,
    percent_change,
    ratio,
)

DAILY_REVENUE = f"""
    SELECT day, strftime(day, '%m') AS month, {money_sum("revenue")} AS revenue
    FROM (SELECT {date_series("2023-01-01", "2024-12-31")} AS day)
    LEFT JOIN revenue_postings ON created_at::DATE = day
    GROUP BY day
"""

MONTHLY_REVENUE_ARPU = f"""
    SELECT month_start,
           {money_sum("revenue")} AS revenue,
           {ratio("sum(revenue)", "sum(abonnement)")} AS arpu
    FROM (SELECT {date_series("2023-01-01", "2024-12-01", "MONTH")} AS month_start)
    LEFT JOIN revenue_postings ON {month_of("created_at")} = month_start
    GROUP BY month_start
"""

_REVENUE_BY_DAY = ", ".join(
    f"max(d.revenue) FILTER (day(d.day) = {day}) AS d{day:02d}" for day in range(1, 32)
)

REVENUE_CALENDAR = f"""
    SELECT year(month_start)::INT AS year, month(month_start)::INT AS month,
           {_REVENUE_BY_DAY}, m.revenue, m.arpu
    FROM ({MONTHLY_REVENUE_ARPU}) m
    JOIN ({DAILY_REVENUE}) d ON {month_of("d.day")} = month_start
    GROUP BY month_start, m.revenue, m.arpu
"""

REVENUE_MTD_SUMMARY = f"""
    WITH sums AS (
        SELECT report_date,
               (SELECT {money_sum("revenue")} FROM revenue_postings
                WHERE {month_of("created_at")} = {month_of("report_date")}
                  AND created_at::DATE <= report_date) AS revenue_mtd,
               (SELECT {money_sum("revenue")} FROM revenue_postings
                WHERE {month_of("created_at")} = {month_of("report_date - INTERVAL 1 MONTH")}
                  AND day(created_at) <= day(report_date)) AS revenue_previous
        FROM (SELECT {date_series("2024-01-01", "2024-11-06")} AS report_date)
    )
    SELECT *,
           (revenue_mtd - revenue_previous)::DECIMAL(28, 2) AS delta,
           {percent_change("revenue_mtd", "revenue_previous")} AS percent_change
    FROM sums
"""

_REVENUE_BY_MONTH = ", ".join(
    f"{money_sum('amount', f'year(ts) = {year} AND month(ts) = {month}')} AS {prefix}_{month:02d}"
    for prefix, year in (("cur", 2024), ("prev", 2023))
    for month in range(1, 13)
)

SERVICE_REVENUE_EXPORT = f"""
    WITH grid AS (
        SELECT DISTINCT service_name,
               unnest(range(1, 32)::VARCHAR[] || ['Lũy kế Tháng', 'Lũy kế tới ngày'])
                   AS specific_day
        FROM services WHERE status = 1 AND service_name IS NOT NULL
    ), cells AS (
        SELECT g.service_name, specific_day, {_REVENUE_BY_MONTH}
        FROM grid g
        LEFT JOIN (SELECT * FROM {CHARGES} WHERE {IN_REPORT_HISTORY}) c
          ON c.service_name = g.service_name
         AND (specific_day IN (day(ts)::VARCHAR, 'Lũy kế Tháng')
              OR specific_day = 'Lũy kế tới ngày' AND day(ts) <= 6)
        GROUP BY ALL
    )
    SELECT service_name, specific_day,
           (cur_11 - cur_10)::DECIMAL(28, 2) AS mom_delta,
           {percent_change("cur_11", "cur_10")} AS mom_pct,
           (cur_11 - prev_11)::DECIMAL(28, 2) AS yoy_delta,
           {percent_change("cur_11", "prev_11")} AS yoy_pct,
           * EXCLUDE (service_name, specific_day)
    FROM cells
"""

SERVICE_REVENUE_LISTING = f"""
    SELECT row_number() OVER (ORDER BY service_name, day_rank, specific_day)::INT AS row_no, *
    FROM (
        SELECT service_name, specific_day,
               coalesce(try_cast(specific_day AS INT), 32) AS day_rank,
               * EXCLUDE (service_name, specific_day)
        FROM ({SERVICE_REVENUE_EXPORT})
    )
"""

SERVICE_DAY_GRID = f"""
    WITH listed AS (
        SELECT DISTINCT {JOINT_SERVICE_NAME} AS name,
               unnest(['accumulated', 'new', 'cancelled']) AS feed
        FROM services WHERE status = 1
    )
    SELECT feed AS kind, strftime(date, '%d') AS day, name AS service_name,
           {count_sum("quantity")} AS quantity
    FROM (SELECT *, {date_series("2024-11-01", "2024-11-30")} AS date FROM listed)
    LEFT JOIN subscriber_counts
      ON kind = feed AND created_at::DATE = date AND {JOINT_SERVICE_NAME} = name
    GROUP BY feed, date, name
"""

_QUANTITY_BY_DAY = ", ".join(
    f"max(quantity) FILTER (day = '{day:02d}') AS d{day:02d}" for day in range(1, 31)
)

SERVICE_DAY_MATRIX = f"""
    SELECT kind, service_name, {_QUANTITY_BY_DAY} FROM ({SERVICE_DAY_GRID}) GROUP BY ALL
"""

DAY_BY_SERVICE = f"""
    SELECT kind, day,
           coalesce(list(service_name ORDER BY service_name) FILTER (named), []) AS service_names,
           coalesce(list(quantity ORDER BY service_name) FILTER (named), []) AS quantities
    FROM (SELECT kind, strftime({date_series("2024-11-01", "2024-11-30")}, '%d') AS day
          FROM (VALUES ('accumulated'), ('new'), ('cancelled')) kinds(kind))
    LEFT JOIN (SELECT *, service_name IS NOT NULL AS named FROM ({SERVICE_DAY_GRID}))
        USING (kind, day)
    GROUP BY kind, day
"""

CHANNEL_COMPARISON = f"""
    WITH sums AS (
        SELECT channel,
               (SELECT {count_sum("quantity")} FROM channel_daily p WHERE p.channel = c.channel
                AND created_at::DATE = DATE '2024-11-06') AS today,
               (SELECT {count_sum("quantity")} FROM channel_daily p WHERE p.channel = c.channel
                AND created_at::DATE = DATE '2024-11-05') AS yesterday,
               (SELECT {count_sum("quantity")} FROM channel_daily p WHERE p.channel = c.channel
                AND {month_of("created_at")} = DATE '2024-11-01') AS this_month,
               (SELECT {count_sum("quantity")} FROM channel_daily p WHERE p.channel = c.channel
                AND {month_of("created_at")} = DATE '2024-10-01') AS last_month
        FROM channels c WHERE status = 1
    )
    SELECT row_number() OVER (ORDER BY channel NULLS LAST)::INT AS row_no, channel,
           today AS quantity_date, yesterday AS quantity_date_minus_1,
           today - yesterday AS delta_quantity,
           {percent_change("today", "yesterday")} AS percent_change,
           this_month AS quantity_month, last_month AS quantity_month_minus_1,
           this_month - last_month AS delta_quantity_month,
           {percent_change("this_month", "last_month", from_zero=0)} AS percent_change_month
    FROM sums
"""

PERIOD_COLUMNS = f"""
    SELECT created_at, revenue, day,
           day - 1 AS previous_day,
           {month_of("day")} AS month_start,
           last_day(day) AS month_end,
           day(last_day(day))::INT AS days_in_month,
           (last_day(day) - day)::INT AS days_left,
           {month_of("day - INTERVAL 1 MONTH")} AS previous_month_start,
           {month_of("day - INTERVAL 1 YEAR")} AS year_ago_month_start,
           strftime(day, '%Y-%m-%d') AS day_label,
           strftime(day, '%Y-%m') AS month_label,
           strftime(day, '%d%m%Y') AS file_stamp
    FROM (SELECT *, created_at::DATE AS day FROM revenue_postings)
"""
