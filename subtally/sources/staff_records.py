"""Parse and validate staff records delivered as CSV.

An archive is a table of past deliveries with one `raw_record` per row, headers included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, replace, when

from subtally.conventions import EMPLOYEE_KEY
from subtally.operators.joins import filter_matching_keys
from subtally.operators.maintenance import NULL_KEY, DUPLICATE_KEY
from subtally.schemas import EMPLOYEES
from subtally.sources.strict_csv import (
    BAD_FIELDS,
    is_well_formed,
    parse_records,
    read_csv,
)
from subtally.storage.filesystem import FileSystem
from subtally.storage.scratch import pin, create_scratch_folder

# Maps each parse error to the rejection reason reported to the sender.
_REASON_BY_FAULT = {
    BAD_FIELDS: "bad_fields",
    EMPLOYEE_KEY: "bad_serial",
    "leave": "bad_leave",
}
_BYTE_ORDER_MARK = "\ufeff"


def read_files(
    spark: SparkSession, paths: Sequence[str], header: bool = True
) -> DataFrame:
    """Read CSV records, adding the employee columns and a `reason` column that holds the
    record-level validation error, or null if there is none."""
    return _with_reason(read_csv(spark, paths, EMPLOYEES, header))


def parse_archive(archive_df: DataFrame) -> DataFrame:
    """Parse an archive's data records, adding the same columns as `read_files`."""
    return _with_reason(parse_records(drop_headers(archive_df), EMPLOYEES))


def drop_headers(archive_df: DataFrame) -> DataFrame:
    """Remove each file's header record from an archive."""
    return archive_df.filter(col("record_no") != 1)


def count_invalid_records(parsed_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count invalid records by key and `reason`, including duplicate keys within `group_columns`."""
    reason = coalesce("reason", when(col("count") > 1, DUPLICATE_KEY))
    counts_df = parsed_df.groupBy(*group_columns, EMPLOYEE_KEY, "reason").count()
    return counts_df.withColumn("reason", reason).dropna(subset="reason")


def get_invalid_records(archive_df: DataFrame) -> DataFrame:
    """Return every raw record that would cause its delivery to be rejected, with its `reason`."""
    parsed_df = pin(
        parse_archive(archive_df).select(*archive_df.columns, EMPLOYEE_KEY, "reason")
    )
    duplicate_keys_df = count_invalid_records(parsed_df, "delivery").filter(
        col("reason") == DUPLICATE_KEY
    )
    is_valid = col("reason").isNull()
    return (
        filter_matching_keys(
            parsed_df.filter(is_valid), duplicate_keys_df, ["delivery", EMPLOYEE_KEY]
        )
        .withColumn("reason", lit(DUPLICATE_KEY))
        .union(parsed_df.filter(~is_valid))
        .drop(EMPLOYEE_KEY)
    )


def restore_files(archive_df: DataFrame) -> dict[int, str]:
    """Write an archive back to CSV files and return each delivery's folder, oldest first.

    Headers are omitted so that multiple tasks can write a delivery in any order. A record that
    would not round-trip, and might even merge with adjacent records, is written as a single quoted
    field so that it is read back as one invalid record.
    """
    spark = archive_df.sparkSession
    folder = f"{create_scratch_folder(spark)}/deliveries"
    raw = col("raw_record")
    can_round_trip = is_well_formed(raw, len(EMPLOYEES)) & ~raw.startswith(
        _BYTE_ORDER_MARK
    )
    quoted = concat(lit('"'), replace(raw, lit('"'), lit('""')), lit('"'))
    records_df = drop_headers(archive_df).select(
        "delivery", when(can_round_trip, raw).otherwise(quoted)
    )
    records_df.write.partitionBy("delivery").text(folder)
    partition_paths = FileSystem(spark, folder).partitions(folder, "delivery")
    return dict(
        sorted((int(delivery), path) for delivery, path in partition_paths.items())
    )


def _with_reason(parsed_df: DataFrame) -> DataFrame:
    reason = coalesce(
        *(
            when(col("fault") == error, reason_code)
            for error, reason_code in _REASON_BY_FAULT.items()
        ),
        when(col(EMPLOYEE_KEY).isNull(), NULL_KEY),
    )
    return parsed_df.withColumn("reason", reason).drop("fault")
