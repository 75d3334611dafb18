"""Validation and loading of employee data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from subtally.analytics import staff
from subtally.conventions import EMPLOYEE_KEY, EMPLOYEE_UPDATE_COLUMNS
from subtally.jobs import employees
from subtally.operators import maintenance
from subtally.schemas import EMPLOYEES
from subtally.sources.inputs import Inputs
from subtally.sources.staff_records import get_invalid_records
from subtally.storage.scratch import create_scratch_folder, scratch_table


def employee_load_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV deliveries in order, rejecting invalid ones in full, and return the employee table."""
    inputs = Inputs(spark, data_dir)
    target = inputs.as_stored("employees", f"{create_scratch_folder(spark)}/employees")
    employees.replay_deliveries(inputs.read("employee_csv"), target)
    return target.read()


def employee_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable records of all deliveries as typed rows, logging the malformed count."""
    raw_df = Inputs(spark, data_dir).read("employee_csv")
    target = scratch_table(spark, "staff_records")
    employees.load_parseable_records(raw_df, target, scratch_table(spark, "unreadable"))
    return target.read()


def employee_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that would make a delivery fail, and return them with the reason."""
    quarantine = scratch_table(spark, "quarantine")
    quarantine.replace(
        get_invalid_records(Inputs(spark, data_dir).read("employee_csv"))
    )
    return quarantine.read()


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each employee across deliveries (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    history = scratch_table(spark, "employee_history")
    history.replace(
        staff.build_employee_history(
            inputs.read("employee_csv"), inputs.read("employees")
        )
    )
    return history.read()


def employee_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's acceptance status and its insert and update counts."""
    inputs = Inputs(spark, data_dir)
    return staff.summarize_deliveries(
        inputs.read("employee_csv"), inputs.read("employees")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate serial numbers in the staged batch."""
    staged = Inputs(spark, data_dir).read("employees_staged")
    return maintenance.find_key_violations(staged, [EMPLOYEE_KEY])


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch, quarantining conflicting rows, and return the employee table."""
    inputs = Inputs(spark, data_dir)
    target = inputs.as_stored("employees", f"{create_scratch_folder(spark)}/employees")
    employees.merge_batch(
        inputs.read("employees_staged"), target, scratch_table(spark, "rejects")
    )
    return target.read()


def employee_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert of the staged batch and return its effect on each key."""
    inputs = Inputs(spark, data_dir)
    preview = maintenance.preview_upsert(
        inputs.read("employees"),
        inputs.read("employees_staged"),
        [EMPLOYEE_KEY],
        EMPLOYEE_UPDATE_COLUMNS,
    )
    return preview.withColumnRenamed("change_dropped", "company_dropped")


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load steps on a staging table and return its row and column counts after each."""
    batch = Inputs(spark, data_dir).read("employees_staged")
    table = scratch_table(spark, "employees_staging")
    create = partial(table.create, EMPLOYEES)
    append = partial(table.append, batch)
    steps = {
        "create": create,
        "append": append,
        "create_again": create,
        "append_again": append,
        "clear": table.clear,
        "refill": append,
        "reset": partial(table.recreate, EMPLOYEES),
    }
    step_stats = []
    for step_no, (name, step) in enumerate(steps.items(), start=1):
        step()
        df = table.read()
        stats_df = df.agg(
            lit(step_no).alias("step_no"),
            lit(name).alias("step_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        step_stats.append(stats_df)
    return reduce(DataFrame.union, step_stats)
