"""Jobs that load staff deliveries into the employee table."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from subtally.conventions import EMPLOYEE_KEY, EMPLOYEE_UPDATE_COLUMNS
from subtally.operators.maintenance import NULL_KEY, split_valid_and_rejected, upsert
from subtally.schemas import EMPLOYEES
from subtally.session import run_concurrently
from subtally.sources import staff_records
from subtally.storage.divided import get_affected_buckets
from subtally.storage.scratch import pin, scratch_table
from subtally.storage.tables import StoredTable, split_into_tables

logger = logging.getLogger(__name__)


class DeliveryRejected(ValueError):
    """Raised when an entire delivery is rejected. `faults` counts invalid records by reason."""

    def __init__(self, faults: dict[str, int]) -> None:
        super().__init__(
            ", ".join(f"{count} {reason}" for reason, count in sorted(faults.items()))
        )
        self.faults = faults


def load_delivery(
    paths: Sequence[str], target: StoredTable, staging: StoredTable
) -> None:
    """Load a delivery's CSV files into staging, validate them, and upsert them into `target`.

    Raises `DeliveryRejected`, leaving the target unchanged, if any record is malformed or has a
    null or duplicate key. The load is idempotent.
    """
    target.create(EMPLOYEES)
    _merge_staged(staging, _load_staging(paths, staging, header=True), target)


def replay_deliveries(
    archive: DataFrame, target: StoredTable
) -> dict[int, DeliveryRejected]:
    """Load all deliveries from a raw record archive, oldest first, and return the rejected ones.

    A rejected delivery does not block later ones. Only the merges must run in order, so deliveries
    are read and validated concurrently, each in its own staging table.
    """
    spark = archive.sparkSession
    target.create(EMPLOYEES)
    folders = staff_records.restore_files(archive)
    staging_tables = {delivery: scratch_table(spark, "staging") for delivery in folders}
    tasks = [
        partial(_load_staging, [folders[n]], staging_tables[n], header=False)
        for n in folders
    ]

    rejected = {}
    for delivery, invalid_counts in zip(
        folders, run_concurrently(spark, tasks), strict=True
    ):
        try:
            _merge_staged(staging_tables[delivery], invalid_counts, target)
        except DeliveryRejected as exc:
            logger.warning("delivery %d failed and was not loaded: %s", delivery, exc)
            rejected[delivery] = exc
    return rejected


def load_parseable_records(
    archive: DataFrame, target: StoredTable, quarantine: StoredTable
) -> int:
    """Write parseable records to `target` as typed rows, without validating keys, and malformed
    records to `quarantine` in raw form. Return the number of malformed records."""
    is_parseable = col("reason").isNull() | (col("reason") == NULL_KEY)
    parsed = staff_records.parse_archive(archive)
    split_into_tables(
        pin(parsed.withColumn("raw_record", when(~is_parseable, col("raw_record")))),
        is_parseable,
        matching=(target, ["record_id", "delivery", *EMPLOYEES.names]),
        others=(quarantine, [*archive.columns, "reason"]),
    )
    count = quarantine.read().count()
    logger.log(
        logging.WARNING if count else logging.INFO, "%d records were unreadable", count
    )
    return count


def merge_batch(batch: DataFrame, target: StoredTable, rejects: StoredTable) -> None:
    """Upsert a typed batch, first routing rows with a null key and all rows of keys with
    conflicting values to `rejects`. The merge is idempotent."""
    target.create(EMPLOYEES)
    valid_df, rejected_df = split_valid_and_rejected(batch, [EMPLOYEE_KEY])
    rejects.replace(rejected_df)
    _upsert(valid_df, target)


def _load_staging(
    paths: Sequence[str], staging: StoredTable, header: bool
) -> dict[str, int]:
    """Recreate the staging table from CSV files and return invalid record counts by reason."""
    df = staff_records.read_files(staging.spark, paths, header).select(
        *EMPLOYEES.names, "reason"
    )
    staging.recreate(df.schema)
    staging.append(df)
    invalid_counts = staff_records.count_invalid_records(staging.read())
    return dict(invalid_counts.groupBy("reason").agg(F.sum("count")).collect())


def _merge_staged(
    staging: StoredTable, invalid_counts: dict[str, int], target: StoredTable
) -> None:
    if invalid_counts:
        raise DeliveryRejected(invalid_counts)
    _upsert(staging.read(), target)


def _upsert(batch: DataFrame, target: StoredTable) -> None:
    buckets = get_affected_buckets(target, batch, [EMPLOYEE_KEY])
    buckets.replace(
        upsert(buckets.read(), batch, [EMPLOYEE_KEY], EMPLOYEE_UPDATE_COLUMNS)
    )
