"""Customer activation and maintenance of the customer and account tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from subtally.analytics import customers
from subtally.functions.periods import DayRange
from subtally.jobs.activation import Activation, remove_duplicate_accounts
from subtally.jobs.exports import store_customer_profiles
from subtally.plans import DEFAULT_REPORT_DATE
from subtally.sources.inputs import Inputs
from subtally.storage.scratch import create_scratch_folder, scratch_table


def activate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activate all pending customers and return each customer row's status and account count."""
    job = Activation.open(Inputs(spark, data_dir), create_scratch_folder(spark))
    job.run()
    return job.customer_accounts()


def activate_new_arrivals(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Activate customers incrementally by delivery and return each row with its activation run.

    The second of three deliveries holds the rows created from last month through the report date.
    """
    inputs = Inputs(spark, data_dir)
    second_period = DayRange.of(report_date).with_month_before()
    is_after_start = col("created_at") > lit(second_period.first)
    delivery = (
        when(second_period.contains("created_at"), 2)
        .when(is_after_start, 3)
        .otherwise(1)
    )
    job = Activation.open_for_deliveries(inputs, create_scratch_folder(spark))
    for delivery_no in (1, 2, 3):
        job.take_delivery(
            inputs.read("crm_customers").filter(delivery == delivery_no), delivery_no
        )
    return job.customer_accounts(["id", "delivery", "status", "activated_in"])


def activation_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted activation and return the outcome for each affected id."""
    return _open_interrupted_activation(spark, data_dir).restart()


def pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stale staged ids with the pending ids and return the staging table."""
    job = _open_interrupted_activation(spark, data_dir)
    job.stage_waiting()
    return job.staging.read()


def append_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an account for every staged row, without validation, and return the account table."""
    job = _open_interrupted_activation(spark, data_dir)
    job.open_accounts()
    return job.accounts.read()


def update_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark customers with a staged id as active and return the customer table."""
    job = _open_interrupted_activation(spark, data_dir)
    job.mark_active()
    return job.customers.read()


def account_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids with inconsistent customer and account records, with the type of violation."""
    inputs = Inputs(spark, data_dir)
    return customers.audit_account_integrity(
        inputs.read("crm_customers"), inputs.read("accounts")
    )


def account_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine duplicate accounts and return the rest with each customer's removed row count."""
    accounts = Inputs(spark, data_dir).as_stored(
        "accounts", f"{create_scratch_folder(spark)}/accounts"
    )
    quarantine = scratch_table(spark, "quarantine")
    remove_duplicate_accounts(accounts, quarantine)
    removed_counts = (
        quarantine.read().groupBy("customer_id").agg(count("*").alias("removed_rows"))
    )
    return (
        accounts.read()
        .join(removed_counts, "customer_id", "left")
        .fillna(0, "removed_rows")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are transitively linked by shared phone numbers or emails."""
    return customers.resolve_identities(Inputs(spark, data_dir).read("crm_customers"))


def customer_profile(
    spark: SparkSession, data_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Write and return one row per customer: CRM record, accounts, subscriptions and spend."""
    profiles = scratch_table(spark, "customer_profiles")
    store_customer_profiles(Inputs(spark, data_dir), profiles, report_date)
    return profiles.read()


def _open_interrupted_activation(spark: SparkSession, data_dir: str) -> Activation:
    return Activation.open(
        Inputs(spark, data_dir), create_scratch_folder(spark), take_over_staging=True
    )
