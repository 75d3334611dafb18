"""Codes, names and labels shared by the operator's systems and reports."""

# Actions in the event log.
REGISTER = "register"
CANCEL = "cancel"
CHARGE = "charge"

# Status code of an actively listed service or sales channel.
LISTING_STATUS_ACTIVE = 1

# Customer status codes before and after activation.
CUSTOMER_PENDING = "0"
CUSTOMER_ACTIVE = "1"

# The employee table's primary key, and the columns an upsert may update for an existing employee.
# The company name is set on insert and never updated.
EMPLOYEE_KEY = "serial_number"
EMPLOYEE_UPDATE_COLUMNS = ("employee_markme", "description", "leave")

# The three subscriber feeds: active at end of day, registered that day, cancelled that day.
SUBSCRIBER_KINDS = ("accumulated", "new", "cancelled")

# Services grouped under one canonical name in the subscriber reports.
SERVICE_ALIASES = {"FISH_BUY": "FISH_BUY_HUNTER", "FISH_HUNTER": "FISH_BUY_HUNTER"}

# Subtotal row labels in the revenue-by-service report: full month and month to date.
# Both sort after day 31.
MONTH_TOTAL_LABEL = "Lũy kế Tháng"
TO_DATE_LABEL = "Lũy kế tới ngày"
SUBTOTAL_RANK = 32

# Hour at which the report for the previous day runs.
REPORT_HOUR = 9
