"""Streaming jobs for customer activation and employee upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from subtally.conventions import CUSTOMER_ACTIVE, EMPLOYEE_KEY, EMPLOYEE_UPDATE_COLUMNS
from subtally.jobs.activation import (
    is_waiting,
    new_accounts,
    pending_ids,
    with_account_count,
)
from subtally.operators.joins import filter_new_keys
from subtally.schemas import EMPLOYEE_RECORDS, EMPLOYEES
from subtally.sources.inputs import Inputs
from subtally.sources.staff_records import parse_archive
from subtally.storage.divided import get_affected_buckets
from subtally.storage.scratch import pin, pinned
from subtally.streaming.base import BatchTable, StreamJob


class ActivationStream(StreamJob):
    """Stores incoming customers and activates the pending ones. The account table is seeded from
    the input table, and at most one account is created per customer ID.

    Account holder IDs are hash-bucketed, so each batch reads only the buckets for its own IDs.
    """

    def __init__(self, inputs: Inputs, folder: str) -> None:
        super().__init__(inputs.spark, folder)
        self.accounts = BatchTable(inputs.as_stored("accounts", f"{folder}/accounts"))
        self.customers = BatchTable(self._table("customers"))
        self._holders = self._table("account_holders")

    def create_tables(self, stream_df: DataFrame) -> None:
        self.customers.table.create(stream_df.schema)
        holders_df = (
            self.accounts.read().select(col("customer_id").alias("id")).dropna()
        )
        self._holders.create(holders_df.schema)
        if not self._holders.paths():
            get_affected_buckets(self._holders, holders_df, ["id"]).replace(
                holders_df.distinct()
            )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with pinned(batch_df) as customers_df:
            # Write accounts first so that readers never see an activated customer without one.
            if not self._holders.has_batch(batch_id):
                pending_df = pending_ids(customers_df).distinct()
                holder_buckets = get_affected_buckets(self._holders, pending_df, ["id"])
                new_ids_df = pin(
                    filter_new_keys(pending_df, holder_buckets.read(), ["id"])
                )
                self.accounts.add(
                    new_accounts(new_ids_df, self.accounts.table.read([])), batch_id
                )
                holder_buckets.add(new_ids_df, batch_id=batch_id)
            status = when(is_waiting(), CUSTOMER_ACTIVE).otherwise(col("status"))
            self.customers.add(customers_df.withColumn("status", status), batch_id)

    def read(self) -> DataFrame:
        """Return the number of customer rows, active rows and accounts for each customer ID."""
        counts_df = (
            self.customers.read()
            .filter(col("id").isNotNull())
            .groupBy("id")
            .agg(
                count("*").alias("customer_rows"),
                count_if(col("status") == CUSTOMER_ACTIVE).alias("active_rows"),
            )
        )
        return with_account_count(counts_df, self.accounts.read())


class EmployeeStream(StreamJob):
    """Upserts raw employee records into a table seeded from the input employee table. Records that
    are malformed or have no key go to `quarantine`; the rest of their delivery is still loaded.

    Each row tracks the position of its first and last record in delivery order, so the result
    does not depend on the order in which records arrive.
    """

    def __init__(self, inputs: Inputs, folder: str) -> None:
        super().__init__(inputs.spark, folder)
        self._inputs = inputs
        self._employees = BatchTable(self._table("employees"), _merge_changes)
        self.quarantine = BatchTable(self._table("quarantine"))

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return parse_archive(source_df)

    def create_tables(self, stream_df: DataFrame) -> None:
        self.quarantine.table.create(_get_invalid_records(stream_df).schema)
        if not self._employees.table.exists():
            # Seed rows lack `first_record` and `last_record`. Both read as null, which sorts first.
            self._employees.table.adopt(
                [self._inputs.path("employees")], _extract_changes(stream_df).schema
            )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(_get_invalid_records(batch_df), batch_id)
        self._employees.add(_merge_changes(_extract_changes(batch_df)), batch_id)

    def read(self) -> DataFrame:
        return self._employees.read().select(*EMPLOYEES.names)


def _get_invalid_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col("reason").isNotNull()).select(
        *EMPLOYEE_RECORDS.names, "reason"
    )


def _extract_changes(records_df: DataFrame) -> DataFrame:
    position = struct("delivery", "record_id")
    return records_df.filter(col("reason").isNull()).select(
        *EMPLOYEES.names, position.alias("first_record"), position.alias("last_record")
    )


def _merge_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(EMPLOYEE_KEY)
        .agg(
            F.min(struct("first_record", "company_name")).alias("first"),
            F.max(struct("last_record", *EMPLOYEE_UPDATE_COLUMNS)).alias("last"),
        )
        .select(EMPLOYEE_KEY, "first.*", "last.*")
    )
