"""Customer profiles, account integrity checks and identity resolution."""

import string
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    struct,
    translate,
    trim,
    when,
)

from subtally.conventions import (
    CANCEL,
    CHARGE,
    CUSTOMER_ACTIVE,
    CUSTOMER_PENDING,
    REGISTER,
)
from subtally.functions.measures import to_money, zero_if_null, sum_or_zero
from subtally.functions.periods import is_on_or_before, to_micros
from subtally.operators.components import connected_components
from subtally.operators.events import (
    EVENT_ORDER,
    SUBSCRIPTION_KEYS,
    is_action,
    is_payment,
    deduplicate_events,
)
from subtally.operators.joins import salted_lookup_join
from subtally.session import task_count
from subtally.storage.scratch import pin


def customer_profiles(
    customers: DataFrame, accounts: DataFrame, events: DataFrame, report_date: date
) -> DataFrame:
    """Return one row per customer id with the status and region from its latest record, its
    account count, and its subscriptions and spend through `report_date`.

    Each table is aggregated to one row per id before joining, so a hot key such as a pooled line
    does not skew the joins.
    """

    def nulls_last(value: Column) -> Column:
        return struct(value.isNull(), value.alias("value"))

    latest_record = F.min(
        struct(
            nulls_last(-to_micros("created_at")),
            *(nulls_last(col(name)).alias(name) for name in ("region_name", "status")),
        )
    )
    account_counts = accounts.groupBy(col("customer_id").alias("id")).count()
    return (
        customers.dropna(subset="id")
        .groupBy("id")
        .agg(
            *(
                latest_record[name]["value"].alias(name)
                for name in ("status", "region_name")
            )
        )
        .join(account_counts, "id", "left")
        .join(
            _aggregate_usage(events.filter(is_on_or_before("ts", report_date))),
            "id",
            "left",
        )
        .select(
            "id",
            "status",
            "region_name",
            zero_if_null("count").alias("account_count"),
            zero_if_null("active_services").alias("active_services"),
            col("first.ts").alias("first_registered_at"),
            col("first.channel").alias("first_channel"),
            "last_paid_at",
            to_money("revenue").alias("revenue"),
            "top_service",
        )
    )


def audit_account_integrity(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find integrity violations that activation runs can leave behind. Return one row per id and
    `problem`, with the id's customer row count and account count."""
    customer_rows = col("customer_rows")
    account_count = col("account_count")
    checks = {
        "orphan_account": customer_rows == 0,
        "active_without_account": col("active") & (account_count == 0),
        "waiting_with_account": col("waiting") & (account_count > 0),
        "several_accounts": account_count > 1,
        "repeated_customer": customer_rows > 1,
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        customers.select("id", "status", lit(False).alias("is_account"))
        .union(accounts.select("customer_id", lit(None), lit(True)))
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            count_if(~col("is_account")).alias("customer_rows"),
            count_if("is_account").alias("account_count"),
            bool_or(col("status") == CUSTOMER_ACTIVE).alias("active"),
            bool_or(col("status") == CUSTOMER_PENDING).alias("waiting"),
        )
        .select(
            "id", explode(violations).alias("problem"), "customer_rows", "account_count"
        )
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each customer id with the minimum id and size of its connected component, linking ids
    by shared phone or email. Matching ignores surrounding spaces, and ASCII case in emails.
    """
    valid_customers = customers.filter(col("id").isNotNull())
    components = pin(connected_components(_build_contact_edges(valid_customers)))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = salted_lookup_join(components, groups, ["component"]).withColumnRenamed(
        "node", "id"
    )
    return (
        valid_customers.select("id")
        .distinct()
        .join(members, "id", "left")
        .select(
            "id",
            coalesce("group_id", "id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _aggregate_usage(events: DataFrame) -> DataFrame:
    service = col("service_name")
    revenue = col("revenue")
    state_event = when(is_action(REGISTER, CANCEL), struct(*EVENT_ORDER, "action"))
    revenue_sort_key = when(
        service.isNotNull() & (revenue > 0), struct(-revenue, service)
    )
    return (
        deduplicate_events(
            events.dropna(subset="subscriber_id"),
            "ts",
            *SUBSCRIPTION_KEYS,
            "channel",
            "action",
            "amount",
        )
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(
            F.max(state_event).action.alias("last_action"),
            F.min(when(is_action(REGISTER), struct(*EVENT_ORDER, "channel"))).alias(
                "first"
            ),
            F.max(when(is_payment(), col("ts"))).alias("last_paid_at"),
            sum_or_zero("amount", where=is_action(CHARGE)).alias("revenue"),
        )
        .groupBy(col("subscriber_id").alias("id"))
        .agg(
            count(when(col("last_action") == REGISTER, service)).alias(
                "active_services"
            ),
            F.min("first").alias("first"),
            F.max("last_paid_at").alias("last_paid_at"),
            F.sum(revenue).alias("revenue"),
            F.min(revenue_sort_key).service_name.alias("top_service"),
        )
    )


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Build edges connecting ids that share a phone or email, one per id rather than one per pair.

    A placeholder phone number can be a heavily skewed key, so each contact's ids are salted. Each
    id links to its salt bucket's minimum id (the hub), and each hub to the contact's minimum id.
    """
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    salt = pmod(F.hash("id"), lit(task_count(customers.sparkSession)))
    contacts = (
        customers.select(
            "id",
            posexplode(array(trim("phone"), normalized_email)).alias("kind", "value"),
        )
        .filter(col("value") != "")
        .distinct()
        .withColumn("hub", F.min("id").over(Window.partitionBy("kind", "value", salt)))
    )
    hub_edges = contacts.filter(col("id") == col("hub")).select(
        "id", F.min("id").over(Window.partitionBy("kind", "value"))
    )
    return contacts.select("id", "hub").union(hub_edges).toDF("b", "a")
