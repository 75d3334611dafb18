"""SQL fragments shared by the DuckDB reference queries.

The reference queries favor simplicity over scalability, so that they verify the Spark plans
independently instead of duplicating their logic.
"""

EVENTS = "(SELECT DISTINCT * FROM subscription_events)"

CHARGES = f"(SELECT * FROM {EVENTS} WHERE action = 'charge' AND ts IS NOT NULL)"

IDENTIFIED_EVENTS = f"""(
    SELECT * FROM {EVENTS}
    WHERE ts IS NOT NULL AND subscriber_id IS NOT NULL AND service_name IS NOT NULL
)"""

STATE_EVENTS = (
    f"(SELECT * FROM {IDENTIFIED_EVENTS} WHERE action IN ('register', 'cancel'))"
)

EVENT_WINDOW_SPEC = "PARTITION BY subscriber_id, service_name ORDER BY ts, event_id"

# Each state event with its validity interval, which ends at the next state event.
STATE_PERIODS = f"""(
    SELECT *,
           lead(ts, 1, TIMESTAMP '9999-12-31') OVER ({EVENT_WINDOW_SPEC}) AS until,
           lag(action, 1, 'cancel') OVER ({EVENT_WINDOW_SPEC}) AS action_before
    FROM {STATE_EVENTS}
)"""

IN_REPORT_HISTORY = "ts::DATE BETWEEN DATE '2023-01-01' AND DATE '2024-11-06'"

JOINT_SERVICE_NAME = """CASE WHEN service_name IN ('FISH_BUY', 'FISH_HUNTER') THEN 'FISH_BUY_HUNTER'
    ELSE service_name END"""


def date_series(start: str, end: str, step: str = "DAY") -> str:
    """Return SQL that expands a row into one row per date from `start` to `end`, inclusive."""
    return f"unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 {step}))::DATE"


def month_of(timestamp: str) -> str:
    """Return SQL that truncates `timestamp` to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


def money_sum(value: str, where: str = "true") -> str:
    """Return SQL for an exact decimal sum of monetary amounts, or 0 if there are none."""
    return f"coalesce(sum({value}) FILTER ({where}), 0)::DECIMAL(28, 2)"


def count_sum(value: str, where: str = "true") -> str:
    """Return SQL for a sum of counts, or 0 if there are none."""
    return f"coalesce(sum({value}) FILTER ({where}), 0)::BIGINT"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded ratio, or 0 if the denominator is 0 or null."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE, 0)"


def percent_change(current: str, previous: str, from_zero: int = 100) -> str:
    """Return SQL for the percent change, computed on integer cents and rounded half away from zero."""
    change = f"(({current} - {previous})::DECIMAL(30, 2) * 100)::HUGEINT"
    base = f"({previous}::DECIMAL(30, 2) * 100)::HUGEINT"
    basis_points = f"(abs({change}) * 20000 + abs({base})) // (2 * abs({base}))"
    return f"""(CASE WHEN {current} = {previous} THEN 0 WHEN {previous} = 0 THEN {from_zero}
        ELSE (sign({change}) * sign({base}) * ({basis_points}))::DECIMAL(30, 0) * 0.01
        END)::DECIMAL(28, 2)"""
