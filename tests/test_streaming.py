"""Test that streaming results match batch results despite out-of-order data and restarts."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from subtally.functions.periods import DayRange
from subtally.plans import streams_sql
from subtally.plans.employees_sql import REJECTED_STAFF_RECORDS
from subtally.schemas import CUSTOMERS, SUBSCRIPTION_EVENTS
from subtally.sources.inputs import Inputs
from subtally.storage.divided import get_affected_buckets
from subtally.streaming.maintenance import ActivationStream, EmployeeStream
from subtally.streaming.rollups import (
    CancelBurstStream,
    ChannelReportStream,
    DailyRollupStream,
    RevenueStream,
)
from subtally.streaming.subscriptions import ActiveSubscriberStream, FirstPaymentStream
from tests.support import (
    assert_matches_sql,
    make_event,
    collect_sorted,
    corrupt_parquet_files,
    stop_before_change,
    write_parquet,
)


@pytest.fixture
def interrupted_run(inputs, tmp_path):
    """Return a helper that streams a table in three out-of-order batches, restarting the job for
    each. The second batch fails just before committing to the `stop_at` table and is replayed.
    """

    def run(make_job, source: str, stop_at: str):
        source_table = pq.read_table(inputs.path(source))
        landing = Inputs(inputs.spark, str(tmp_path / "landing"))
        Path(landing.path(source)).mkdir(parents=True)

        def run_batch(batch_index: int):
            batch = source_table.take(
                list(range(batch_index, source_table.num_rows, 3))
            )
            pq.write_table(batch, f"{landing.path(source)}/{batch_index}.parquet")
            job = make_job(str(tmp_path / "job"))
            job.catch_up(landing.stream(source))
            return job

        run_batch(0)
        with pytest.raises(
            StreamingQueryException, match="Stopped"
        ), stop_before_change(stop_at):
            run_batch(1)
        return run_batch(2)

    return run


@pytest.mark.parametrize(
    ("job_class", "stop_at", "sql"),
    [
        (DailyRollupStream, "result", streams_sql.ADDITIVE_DAILY_ROLLUPS),
        (RevenueStream, "result", streams_sql.MONTHLY_CHARGES_AND_ARPU),
        (CancelBurstStream, "result", streams_sql.CANCEL_BURSTS),
        (ActiveSubscriberStream, "result", streams_sql.ACTIVE_SUBSCRIBERS),
        (ActiveSubscriberStream, "states", streams_sql.ACTIVE_SUBSCRIBERS),
        (RevenueStream, "payers", streams_sql.MONTHLY_CHARGES_AND_ARPU),
        (FirstPaymentStream, "events", streams_sql.FIRST_PAYMENTS),
    ],
    ids=[
        "rollups",
        "revenue",
        "bursts",
        "active subscribers",
        "states",
        "payers",
        "first payments",
    ],
)
def test_event_streams_match_batch_results(
    inputs, interrupted_run, job_class, stop_at, sql
):
    job = interrupted_run(
        lambda path: job_class(inputs.spark, path), "subscription_events", stop_at
    )
    assert_matches_sql(job.read(), sql, inputs.folder)


def test_channel_stream_matches_batch_result(inputs, interrupted_run):
    channels_df = inputs.read("channels")
    job = interrupted_run(
        lambda path: ChannelReportStream(inputs.spark, path, channels_df),
        "channel_daily",
        "result",
    )
    assert_matches_sql(job.read(), streams_sql.CHANNEL_MONTHS, inputs.folder)


def test_activation_stream_matches_batch_result(inputs, interrupted_run):
    job = interrupted_run(
        lambda path: ActivationStream(inputs, path), "crm_customers", "customers"
    )
    assert_matches_sql(job.read(), streams_sql.CUSTOMERS_AND_ACCOUNTS, inputs.folder)
    unchanged_columns_sql = "SELECT * EXCLUDE (status) FROM crm_customers"
    assert_matches_sql(
        job.customers.read().drop("status"), unchanged_columns_sql, inputs.folder
    )


def test_activation_stream_prunes_account_holder_buckets(inputs, tmp_path, table):
    landing = Inputs(inputs.spark, str(tmp_path / "in"))
    job = ActivationStream(inputs, str(tmp_path))

    def ingest_customer(file_index: int, status: str):
        path = Path(landing.path("crm_customers")) / f"{file_index}.parquet"
        write_parquet(path, [(1000, status, *[None] * 6)], CUSTOMERS)
        return job.catch_up(landing.stream("crm_customers"))

    ingest_customer(0, "2")
    holders = table("account_holders")
    affected_buckets = get_affected_buckets(
        holders, inputs.spark.range(1000, 1001), ["id"]
    ).labels
    for path in set(holders.paths()) - set(holders.paths(affected_buckets)):
        corrupt_parquet_files(path)
    assert collect_sorted(ingest_customer(1, "0")) == [(1000, 2, 1, 1)]


def test_employee_stream_matches_batch_result(inputs, interrupted_run):
    job = interrupted_run(
        lambda path: EmployeeStream(inputs, path), "employee_csv", "employees"
    )
    assert_matches_sql(job.read(), streams_sql.EMPLOYEES_AFTER_RECORDS, inputs.folder)
    quarantine_sql = f"FROM ({REJECTED_STAFF_RECORDS}) WHERE reason <> 'repeated_key'"
    assert_matches_sql(job.quarantine.read(), quarantine_sql, inputs.folder)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes events to a new landing file and streams all landing files."""
    landing = Inputs(spark, str(tmp_path / "landing"))
    files = []

    def write_events(*events):
        files.append(
            Path(landing.path("subscription_events")) / f"{len(files)}.parquet"
        )
        write_parquet(files[-1], events, SUBSCRIPTION_EVENTS)
        return landing.stream("subscription_events")

    return write_events


@pytest.mark.parametrize(
    ("job_class", "expected"),
    [
        (RevenueStream, (date(2024, 1, 1), 6, 1, 6)),
        (ActiveSubscriberStream, ("A", 0, 1, datetime(2024, 1, 2))),
    ],
)
def test_batch_replay_is_idempotent_after_failure_before_checkpoint(
    spark, tmp_path, arrive, job_class, expected
):
    class FailAfterStoreJob(job_class):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("stopped")

    job_dir = str(tmp_path / "job")
    charge = make_event(1, "2024-01-01", "charge", amount=5)
    initial_stream = arrive(charge, make_event(2, "2024-01-01", "register"))
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailAfterStoreJob(spark, job_dir).catch_up(initial_stream)
    resumed_stream = arrive(
        charge,
        make_event(3, "2024-01-01", "charge", amount=1),
        make_event(4, "2024-01-02", "cancel"),
    )
    assert collect_sorted(job_class(spark, job_dir).catch_up(resumed_stream)) == [
        expected
    ]


def test_initially_empty_partitioned_source_streams_in_bounded_batches(spark, tmp_path):
    landing = Inputs(spark, str(tmp_path))
    events_dir = Path(landing.path("subscription_events"))
    events_dir.mkdir()
    source = landing.stream("subscription_events", max_bytes_per_batch=1)
    days = DayRange.of("2024-01-01", "2024-01-09")
    for event_id, day in enumerate(days):
        rows = [make_event(event_id, str(day), "charge", amount=2)]
        write_parquet(
            events_dir / f"ts_date={day}" / "events.parquet", rows, SUBSCRIPTION_EVENTS
        )

    job = RevenueStream(spark, str(tmp_path / "job"))
    query = job.start(source)
    query.awaitTermination()
    assert len(query.recentProgress) == len(days)
    assert collect_sorted(job.read()) == [(days.first, 18, 9, 2)]


def test_first_payment_matching_handles_max_timestamp(spark, tmp_path, arrive):
    job = FirstPaymentStream(spark, str(tmp_path / "job"))
    job.catch_up(arrive(make_event(1, "9999-12-31 23:59:59", "charge", amount=1)))
    matches_df = job.catch_up(arrive(make_event(2, "9999-12-31", "register")))
    assert collect_sorted(matches_df.select("event_id", "charge_event_id")) == [(2, 1)]


def test_late_events_are_counted_only_within_allowed_lateness(spark, tmp_path, arrive):
    job = DailyRollupStream(spark, str(tmp_path / "job"), lateness_days=10)
    duplicate = make_event(2, "2024-03-01", "cancel")
    job.catch_up(arrive(make_event(1, "2024-01-01", "cancel"), duplicate))
    late_stream = arrive(
        duplicate,
        make_event(3, "2024-02-25", "cancel"),
        make_event(4, "2024-01-01", "cancel"),
    )
    assert collect_sorted(job.catch_up(late_stream).select("day", "quantity")) == [
        (date(2024, 1, 1), 1),
        (date(2024, 2, 25), 1),
        (date(2024, 3, 1), 1),
    ]


def test_future_and_late_events_are_quarantined_without_dropping_others(
    spark, tmp_path, arrive
):
    def with_received_time(row: tuple, timestamp: str) -> tuple:
        return *row[:-1], datetime.fromisoformat(timestamp)

    job = DailyRollupStream(spark, str(tmp_path / "job"), lateness_days=7)
    future = with_received_time(make_event(1, "2025-03-01", "cancel"), "2024-03-01")
    late = with_received_time(make_event(2, "2024-02-01", "cancel"), "2024-03-01")
    job.catch_up(arrive(future, late))
    job.catch_up(
        arrive(
            make_event(3, "2024-03-02", "cancel"),
            future,
            make_event(4, "2024-06-01", "cancel"),
        )
    )
    assert collect_sorted(
        job.catch_up(arrive(late)).select("rollup_name", "day", "quantity")
    ) == [
        ("cancelled", date(2024, 3, 2), 1),
        ("cancelled", date(2024, 6, 1), 1),
        ("clock_ahead", date(2025, 3, 1), 1),
        ("too_late", date(2024, 2, 1), 1),
    ]
    assert collect_sorted(job.quarantine.read()) == [
        (*future, "clock_ahead"),
        (*late, "too_late"),
    ]


@pytest.mark.parametrize(
    "job_class", [RevenueStream, ActiveSubscriberStream, FirstPaymentStream]
)
def test_micro_batch_is_scanned_once_without_python_udfs(
    spark, tmp_path, arrive, job_class
):
    job = job_class(spark, str(tmp_path / "job"))
    for first_id in (1, 3):
        rows = [
            make_event(first_id, "2024-01-01", "register"),
            make_event(-first_id, "2024-01-01", "charge"),
        ]
        query = job.start(arrive(*rows))
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )
        assert not re.search("Python|Pandas|Arrow", query._jsq.explainInternal(True))


def test_running_stream_updates_results_and_preserves_session_conf(
    spark, tmp_path, arrive
):
    original_conf = spark.conf.getAll
    job = ActiveSubscriberStream(spark, str(tmp_path / "job"))
    query = job.start(
        arrive(make_event(1, "2024-01-02", "register")), every="100 milliseconds"
    )
    counts = []
    try:
        for event in (
            make_event(2, "2024-01-01", "cancel"),
            make_event(3, "2024-01-03", "cancel"),
        ):
            query.processAllAvailable()
            arrive(event)
            query.processAllAvailable()
            counts += [row[1:3] for row in collect_sorted(job.read())]
    finally:
        query.stop()
    assert counts == [(1, 0), (0, 1)]
    assert spark.conf.getAll == original_conf
