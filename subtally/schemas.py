"""Explicit table schemas. Schema inference is not used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()
_AMOUNT = DecimalType(18, 2)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SUBSCRIPTION_EVENTS = _table(
    event_id=_LONG,
    ts=_TIMESTAMP,
    subscriber_id=_LONG,
    service_name=_STRING,
    channel=_STRING,
    action=_STRING,
    amount=_AMOUNT,
    received_at=_TIMESTAMP,
)
SERVICES = _table(service_name=_STRING, status=_INT)
CHANNELS = _table(channel=_STRING, status=_INT)
SERVICE_BUNDLES = _table(bundle_name=_STRING, service_name=_STRING)
REVENUE_POSTINGS = _table(created_at=_TIMESTAMP, revenue=_AMOUNT, abonnement=_LONG)
SUBSCRIBER_COUNTS = _table(
    service_name=_STRING, quantity=_LONG, created_at=_TIMESTAMP, kind=_STRING
)
CHANNEL_DAILY = _table(channel=_STRING, quantity=_LONG, created_at=_TIMESTAMP)
CUSTOMERS = _table(
    id=_LONG,
    status=_STRING,
    full_name=_STRING,
    phone=_STRING,
    email=_STRING,
    region_name=_STRING,
    created_at=_TIMESTAMP,
    note=_STRING,
)
DELIVERED_CUSTOMERS = StructType(
    [*CUSTOMERS, *_table(delivery=_INT, delivered_status=_STRING, activated_in=_INT)]
)
ACCOUNTS = _table(customer_id=_LONG, opened_at=_TIMESTAMP)
ACTIVATION_STAGING = _table(id=_LONG)
EMPLOYEES = _table(
    serial_number=DecimalType(38, 10),
    company_name=_STRING,
    employee_markme=_STRING,
    description=_STRING,
    leave=_INT,
)
EMPLOYEE_RECORDS = _table(
    record_id=_LONG,
    delivery=_INT,
    file_name=_STRING,
    record_no=_INT,
    raw_record=_STRING,
)

MONTHLY_CHARGES = _table(
    month_start=DateType(), revenue=DecimalType(28, 2), abonnement=_LONG
)
SERVICE_SUBSCRIBERS = _table(
    service_name=_STRING,
    active_subscribers=_LONG,
    former_subscribers=_LONG,
    last_event_at=_TIMESTAMP,
)
FIRST_PAYMENTS = _table(
    event_id=_LONG,
    subscriber_id=_LONG,
    service_name=_STRING,
    channel=_STRING,
    registered_at=_TIMESTAMP,
    charge_event_id=_LONG,
    charged_at=_TIMESTAMP,
    amount=_AMOUNT,
)

INPUT_TABLES = {
    "subscription_events": SUBSCRIPTION_EVENTS,
    "services": SERVICES,
    "channels": CHANNELS,
    "service_bundles": SERVICE_BUNDLES,
    "revenue_postings": REVENUE_POSTINGS,
    "subscriber_counts": SUBSCRIBER_COUNTS,
    "channel_daily": CHANNEL_DAILY,
    "crm_customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "activation_staging": ACTIVATION_STAGING,
    "employees": EMPLOYEES,
    "employees_staged": EMPLOYEES,
    "employee_csv": EMPLOYEE_RECORDS,
}

# The event-time column that determines each row's date, per fact table.
TIME_COLUMNS = {
    "subscription_events": "ts",
    "revenue_postings": "created_at",
    "subscriber_counts": "created_at",
    "channel_daily": "created_at",
}
