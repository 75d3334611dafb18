"""DuckDB SQL equivalents of the queries in `transfers`."""

from subtally.plans.common_sql import count_sum, month_of

EXPORTED_CUSTOMERS = "SELECT * FROM crm_customers"

COPIED_REVENUE_POSTINGS = "SELECT * FROM revenue_postings"

CHANNEL_DAYS_OF_MONTH = f"""
    SELECT created_at::DATE AS day, channel, count(*) AS posting_count,
           {count_sum("quantity")} AS quantity
    FROM channel_daily SEMI JOIN (FROM channels WHERE status = 1) USING (channel)
    WHERE {month_of("created_at")} = DATE '2024-11-01'
    GROUP BY ALL
"""
