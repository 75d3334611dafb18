"""Dry-run analysis of how an archive of staff deliveries would change the employee table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    first,
    lag,
    lead,
    row_number,
    struct,
)

from subtally.conventions import EMPLOYEE_KEY, EMPLOYEE_UPDATE_COLUMNS
from subtally.schemas import EMPLOYEES
from subtally.sources.staff_records import (
    drop_headers,
    count_invalid_records,
    parse_archive,
)
from subtally.storage.scratch import pin


def build_employee_history(archive: DataFrame, employees: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history that results from applying the deliveries to `employees`, with
    the deliveries that opened and closed each version."""
    return _build_versions(archive, employees, _find_rejected_deliveries(archive))


def summarize_deliveries(archive: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per non-empty delivery with its `records` and `faulty` counts, an `accepted`
    flag, and the number of employees `inserted` and `updated`."""
    rejected = _find_rejected_deliveries(archive)
    is_insert = col("version_no") == 1
    change_counts = (
        _build_versions(archive, employees, rejected)
        .groupBy(col("from_delivery").alias("delivery"))
        .agg(
            count_if(is_insert).alias("inserted"), count_if(~is_insert).alias("updated")
        )
    )
    return (
        drop_headers(archive)
        .groupBy("delivery")
        .agg(count("*").alias("records"))
        .join(rejected, "delivery", "left")
        .withColumn("accepted", col("faulty").isNull())
        .join(change_counts, "delivery", "left")
        .fillna(0)
    )


def _find_rejected_deliveries(archive: DataFrame) -> DataFrame:
    invalid_counts = count_invalid_records(parse_archive(archive), "delivery")
    return pin(invalid_counts.groupBy("delivery").agg(F.sum("count").alias("faulty")))


def _build_versions(
    archive: DataFrame, employees: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Build employee versions from the accepted deliveries. Keys are unique within each one, so
    window partition size is bounded by the number of deliveries."""
    accepted = parse_archive(archive.join(rejected, "delivery", "left_anti"))
    changes = accepted.select(*EMPLOYEES.names, "delivery")
    employee_window = Window.partitionBy(EMPLOYEE_KEY).orderBy(
        asc_nulls_first("delivery")
    )
    tracked_values = struct(*EMPLOYEE_UPDATE_COLUMNS)
    return (
        employees.unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(employee_window)),
        )
        .filter(~col("unchanged"))
        .select(
            EMPLOYEE_KEY,
            row_number().over(employee_window).alias("version_no"),
            first("company_name").over(employee_window).alias("company_name"),
            *EMPLOYEE_UPDATE_COLUMNS,
            col("delivery").alias("from_delivery"),
            lead("delivery").over(employee_window).alias("to_delivery"),
        )
    )
