"""Predefined queries: functions that take a session and an input directory and return a DataFrame.

Queries that run a job write its tables to a scratch directory and return the stored result, so they
never modify the input. For persistent tables, call `subtally.jobs` and `subtally.streaming` directly.

Each module has a matching `<module>_sql.py` with equivalent DuckDB reference queries for the default
dates. The tests compare the two.
"""

from datetime import date

DEFAULT_REPORT_DATE = date(2024, 11, 6)
