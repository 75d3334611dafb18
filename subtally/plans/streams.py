"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from subtally.sources.inputs import Inputs
from subtally.storage.scratch import create_scratch_folder
from subtally.streaming.maintenance import ActivationStream, EmployeeStream
from subtally.streaming.rollups import (
    CancelBurstStream,
    ChannelReportStream,
    DailyRollupStream,
    RevenueStream,
)
from subtally.streaming.subscriptions import ActiveSubscriberStream, FirstPaymentStream


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the four additive daily rollups from the event stream."""
    return DailyRollupStream(spark, create_scratch_folder(spark)).catch_up(
        _events(spark, data_dir)
    )


def stream_daily_rollup_bounded(
    spark: SparkSession, data_dir: str, lateness_days: int = 7
) -> DataFrame:
    """Update the daily rollups with state bounded by `lateness_days` and count excluded events."""
    job = DailyRollupStream(spark, create_scratch_folder(spark), lateness_days)
    return job.catch_up(_events(spark, data_dir))


def stream_revenue_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly revenue and ARPU from the event stream."""
    return RevenueStream(spark, create_scratch_folder(spark)).catch_up(
        _events(spark, data_dir)
    )


def stream_cancel_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations per service in one-hour sliding windows and flag bursts."""
    return CancelBurstStream(spark, create_scratch_folder(spark)).catch_up(
        _events(spark, data_dir)
    )


def stream_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of active and former subscribers per service."""
    return ActiveSubscriberStream(spark, create_scratch_folder(spark)).catch_up(
        _events(spark, data_dir)
    )


def stream_first_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each registration in the event stream to its first payment within 24 hours."""
    return FirstPaymentStream(spark, create_scratch_folder(spark)).catch_up(
        _events(spark, data_dir)
    )


def stream_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the month-over-month sales channel comparison from channel postings."""
    inputs = Inputs(spark, data_dir)
    job = ChannelReportStream(
        spark, create_scratch_folder(spark), inputs.read("channels")
    )
    return job.catch_up(inputs.stream("channel_daily"))


def stream_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activate incoming customers and return stored row and account counts per customer ID."""
    inputs = Inputs(spark, data_dir)
    return ActivationStream(inputs, create_scratch_folder(spark)).catch_up(
        inputs.stream("crm_customers")
    )


def stream_employee_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming employee records, quarantine invalid ones, and return the employee table."""
    inputs = Inputs(spark, data_dir)
    return EmployeeStream(inputs, create_scratch_folder(spark)).catch_up(
        inputs.stream("employee_csv")
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("subscription_events")
