"""DuckDB reference queries for `customers`."""

from subtally.plans.common_sql import EVENTS, money_sum

PENDING_IDS = "SELECT id FROM crm_customers WHERE status = '0' AND id IS NOT NULL"

ACTIVATED_CUSTOMERS = f"""
    SELECT id, CASE WHEN id IN ({PENDING_IDS}) THEN '1' ELSE status END AS status,
           (SELECT count(*) FROM accounts WHERE customer_id = c.id)
           + (SELECT count(*) FROM ({PENDING_IDS}) p WHERE p.id = c.id) AS account_count
    FROM crm_customers c
"""

RESTART_OUTCOMES = f"""
    WITH ids AS (
        SELECT id, id IN ({PENDING_IDS}) AS waiting,
               EXISTS (FROM activation_staging s WHERE s.id = i.id) AS was_staged,
               (SELECT count(*) FROM accounts WHERE customer_id = i.id) AS held
        FROM ({PENDING_IDS} UNION SELECT id FROM activation_staging WHERE id IS NOT NULL) i
    )
    SELECT id, was_staged,
           CASE WHEN NOT waiting THEN 'dropped' WHEN held > 0 THEN 'had_account'
                ELSE 'opened' END AS outcome,
           if(waiting, greatest(held, 1), held) AS account_count
    FROM ids
"""

ACCOUNTS_AFTER_APPEND = (
    "SELECT * FROM accounts UNION ALL SELECT id, NULL FROM activation_staging"
)

CUSTOMERS_AFTER_UPDATE = """
    SELECT * REPLACE (CASE WHEN id IN (FROM activation_staging) THEN '1' ELSE status END AS status)
    FROM crm_customers
"""

ACCOUNT_INTEGRITY_AUDIT = """
    WITH ids AS (
        SELECT id,
               (SELECT count(*) FROM crm_customers c WHERE c.id = i.id) AS customer_rows,
               (SELECT count(*) FROM accounts WHERE customer_id = i.id) AS account_count
        FROM (SELECT id FROM crm_customers UNION SELECT customer_id FROM accounts) i
        WHERE id IS NOT NULL
    ), problems AS (
        SELECT *, 'orphan_account' AS problem FROM ids WHERE customer_rows = 0
        UNION ALL SELECT *, 'active_without_account' FROM ids
        WHERE account_count = 0 AND id IN (SELECT id FROM crm_customers WHERE status = '1')
        UNION ALL SELECT *, 'waiting_with_account' FROM ids
        WHERE account_count > 0 AND id IN (SELECT id FROM crm_customers WHERE status = '0')
        UNION ALL SELECT *, 'several_accounts' FROM ids WHERE account_count > 1
        UNION ALL SELECT *, 'repeated_customer' FROM ids WHERE customer_rows > 1
    )
    SELECT id, problem, customer_rows, account_count FROM problems
"""

FIRST_ACCOUNTS = """
    SELECT customer_id, min(opened_at) AS opened_at, count(*) - 1 AS removed_rows
    FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_IDENTITY_GROUPS = """
    WITH RECURSIVE contacts AS (
        SELECT id, 'phone' AS kind, nullif(trim(phone, ' '), '') AS contact FROM crm_customers
        UNION
        SELECT id, 'email', translate(nullif(trim(email, ' '), ''),
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FROM crm_customers
    ), reached(id, other) AS (
        SELECT id, id FROM crm_customers WHERE id IS NOT NULL
        UNION
        SELECT b.id, r.other
        FROM reached r JOIN contacts a ON a.id = r.id JOIN contacts b USING (kind, contact)
        WHERE r.other < b.id
    )
    SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT id, min(other) AS group_id FROM reached GROUP BY id)
"""

CUSTOMERS_ACTIVATED_BY_DELIVERY = """
    WITH delivered AS (
        SELECT id, status,
               CASE WHEN created_at >= DATE '2024-11-07' THEN 3
                    WHEN created_at >= DATE '2024-10-01' THEN 2 ELSE 1 END AS delivery
        FROM crm_customers
    ), waiting AS (FROM delivered WHERE status = '0')
    SELECT id, delivery, if(activated_in IS NULL, status, '1') AS status, activated_in,
           (SELECT count(*) FROM accounts WHERE customer_id = c.id)
           + (SELECT count(*) FROM waiting w WHERE w.id = c.id) AS account_count
    FROM (SELECT *, (SELECT min(delivery) FROM waiting w
                     WHERE w.id = d.id AND w.delivery >= d.delivery
                       AND d.status IS DISTINCT FROM '1') AS activated_in
          FROM delivered d) c
"""

CUSTOMER_PROFILES = f"""
    WITH known AS (FROM {EVENTS} WHERE ts < DATE '2024-11-07'),
    first_registrations AS (
        SELECT subscriber_id AS id, ts, channel FROM known WHERE action = 'register'
        QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY ts, event_id) = 1
    ), states AS (
        FROM known WHERE action IN ('register', 'cancel') AND service_name IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY subscriber_id, service_name ORDER BY ts DESC, event_id DESC) = 1
    ), charges AS (FROM known WHERE action = 'charge')
    SELECT id, status, region_name,
           (SELECT count(*) FROM accounts WHERE customer_id = id) AS account_count,
           (SELECT count(*) FROM states WHERE subscriber_id = id AND action = 'register')
               AS active_services,
           ts AS first_registered_at, channel AS first_channel,
           (SELECT max(ts) FROM charges WHERE subscriber_id = id AND amount > 0) AS last_paid_at,
           (SELECT {money_sum("amount")} FROM charges WHERE subscriber_id = id) AS revenue,
           (SELECT service_name FROM charges WHERE subscriber_id = id AND service_name IS NOT NULL
            GROUP BY 1 HAVING sum(amount) > 0 ORDER BY sum(amount) DESC, 1 LIMIT 1) AS top_service
    FROM (FROM crm_customers WHERE id IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY id ORDER BY created_at DESC NULLS LAST, region_name, status) = 1)
    LEFT JOIN first_registrations USING (id)
"""
