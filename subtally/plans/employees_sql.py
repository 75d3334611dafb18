"""DuckDB reference queries for `employees`."""

_CSV_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * 5)

# Every non-header record with its typed fields and its first row-level validation error.
STAFF_RECORDS = rf"""(
    WITH split AS (
        SELECT *, regexp_full_match(raw_record, '{_CSV_RECORD_PATTERN}') AS well_formed,
               [if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
                FOR field IN [regexp_extract(raw_record, '^{_CSV_RECORD_PATTERN}$', 1),
                              regexp_extract(raw_record, '^{_CSV_RECORD_PATTERN}$', 2),
                              regexp_extract(raw_record, '^{_CSV_RECORD_PATTERN}$', 3),
                              regexp_extract(raw_record, '^{_CSV_RECORD_PATTERN}$', 4),
                              regexp_extract(raw_record, '^{_CSV_RECORD_PATTERN}$', 5)]] AS fields
        FROM employee_csv WHERE record_no <> 1
    ), typed AS (
        SELECT *,
               CASE WHEN regexp_full_match(fields[1], ' *[+-]?0*\d{{0,28}}(\.\d{{0,10}}0*)? *')
                     AND regexp_matches(fields[1], '\d')
                    THEN try_cast(trim(fields[1]) AS DECIMAL(38, 10)) END AS serial_number,
               fields[2] AS company_name, fields[3] AS employee_markme, fields[4] AS description,
               CASE WHEN regexp_full_match(fields[5], ' *[+-]?\d+ *')
                    THEN try_cast(trim(fields[5]) AS INT) END AS leave
        FROM split
    )
    SELECT * EXCLUDE (well_formed, fields),
           CASE WHEN NOT well_formed THEN 'bad_fields'
                WHEN fields[1] IS NOT NULL AND serial_number IS NULL THEN 'bad_serial'
                WHEN fields[5] IS NOT NULL AND leave IS NULL THEN 'bad_leave'
                WHEN serial_number IS NULL THEN 'null_key' END AS fault
    FROM typed
)"""

READABLE_STAFF_RECORDS = f"""
    SELECT record_id, delivery, serial_number, company_name, employee_markme, description, leave
    FROM {STAFF_RECORDS} WHERE fault IS NULL OR fault = 'null_key'
"""

REJECTED_STAFF_RECORDS = f"""
    SELECT record_id, delivery, file_name, record_no, raw_record,
           coalesce(fault, 'repeated_key') AS reason
    FROM {STAFF_RECORDS}
    QUALIFY fault IS NOT NULL OR count(*) OVER (PARTITION BY delivery, serial_number, fault) > 1
"""

_ACCEPTED_ROWS = f"""(
    SELECT *, NULL::INT AS delivery FROM employees
    UNION ALL
    SELECT serial_number, company_name, employee_markme, description, leave, delivery
    FROM {STAFF_RECORDS} WHERE delivery NOT IN (SELECT delivery FROM ({REJECTED_STAFF_RECORDS}))
)"""

EMPLOYEES_AFTER_DELIVERIES = f"""
    SELECT serial_number,
           first(company_name ORDER BY delivery NULLS FIRST) AS company_name,
           last(employee_markme ORDER BY delivery NULLS FIRST) AS employee_markme,
           last(description ORDER BY delivery NULLS FIRST) AS description,
           last(leave ORDER BY delivery NULLS FIRST) AS leave
    FROM {_ACCEPTED_ROWS} GROUP BY serial_number
"""

EMPLOYEE_HISTORY = f"""
    WITH versions AS (
        SELECT * FROM {_ACCEPTED_ROWS}
        WINDOW loads AS (PARTITION BY serial_number ORDER BY delivery NULLS FIRST)
        QUALIFY row_number() OVER loads = 1
             OR employee_markme IS DISTINCT FROM lag(employee_markme) OVER loads
             OR description IS DISTINCT FROM lag(description) OVER loads
             OR leave IS DISTINCT FROM lag(leave) OVER loads
    )
    SELECT serial_number, (row_number() OVER kept)::INT AS version_no,
           first_value(company_name) OVER kept AS company_name,
           employee_markme, description, leave,
           delivery AS from_delivery, lead(delivery) OVER kept AS to_delivery
    FROM versions
    WINDOW kept AS (PARTITION BY serial_number ORDER BY delivery NULLS FIRST)
"""

DELIVERY_SUMMARY = f"""
    WITH faults AS ({REJECTED_STAFF_RECORDS}), history AS ({EMPLOYEE_HISTORY})
    SELECT delivery, records,
           (SELECT count(*) FROM faults f WHERE f.delivery = d.delivery) AS faulty,
           delivery NOT IN (SELECT delivery FROM faults) AS accepted,
           (SELECT count(*) FROM history WHERE from_delivery = delivery AND version_no = 1)
               AS inserted,
           (SELECT count(*) FROM history WHERE from_delivery = delivery AND version_no > 1)
               AS updated
    FROM (SELECT delivery, count(*) AS records FROM employee_csv WHERE record_no <> 1 GROUP BY 1) d
"""

KEY_VIOLATIONS = """
    SELECT serial_number, if(serial_number IS NULL, 'null_key', 'repeated_key') AS problem,
           count(*) AS row_count, count(DISTINCT s) AS distinct_rows
    FROM employees_staged s
    GROUP BY serial_number HAVING count(*) > 1 OR serial_number IS NULL
"""

_STAGED_VARIANTS = """(
    SELECT *, count(*) OVER (PARTITION BY serial_number) AS variants
    FROM (SELECT DISTINCT * FROM employees_staged WHERE serial_number IS NOT NULL)
)"""

EMPLOYEES_AFTER_UPSERT = f"""
    WITH batch AS (SELECT * EXCLUDE (variants) FROM {_STAGED_VARIANTS} WHERE variants = 1)
    SELECT * FROM employees ANTI JOIN batch USING (serial_number)
    UNION ALL
    SELECT * FROM batch ANTI JOIN employees USING (serial_number)
    UNION ALL
    SELECT serial_number, e.company_name, b.employee_markme, b.description, b.leave
    FROM employees e JOIN batch b USING (serial_number)
"""

EMPLOYEE_MERGE_PREVIEW = f"""
    WITH compared AS (
        SELECT s.serial_number,
               concat_ws(',',
                   if(s.employee_markme IS DISTINCT FROM e.employee_markme,
                      'employee_markme', NULL),
                   if(s.description IS DISTINCT FROM e.description, 'description', NULL),
                   if(s.leave IS DISTINCT FROM e.leave, 'leave', NULL)) AS changed,
               s.company_name IS DISTINCT FROM e.company_name AS renamed,
               CASE WHEN variants > 1 THEN 'conflict' WHEN e.serial_number IS NULL THEN 'insert'
                    WHEN changed <> '' THEN 'update' ELSE 'unchanged' END AS effect
        FROM {_STAGED_VARIANTS} s LEFT JOIN employees e ON e.serial_number = s.serial_number
    )
    SELECT DISTINCT serial_number, effect,
           if(effect = 'update', changed, NULL) AS changed_columns,
           effect IN ('update', 'unchanged') AND renamed AS company_dropped
    FROM compared
"""

TABLE_LIFECYCLE = """
    SELECT step_no, step_name, fills * (SELECT count(*) FROM employees_staged) AS row_count,
           5 AS column_count
    FROM (VALUES (1, 'create', 0), (2, 'append', 1), (3, 'create_again', 1), (4, 'append_again', 2),
                 (5, 'clear', 0), (6, 'refill', 1), (7, 'reset', 0))
         steps(step_no, step_name, fills)
"""
