"""Test the physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, spark_partition_id

from subtally.models import churn
from subtally.operators.joins import lookup_join, salted_lookup_join
from subtally.operators.maintenance import upsert
from subtally.operators.sizing import INPUT_BYTES_PER_TASK
from subtally.plans import checks, predictions, revenue, rollups, sheets, subscribers
from subtally.schemas import TIME_COLUMNS
from subtally.sources.inputs import Inputs
from subtally.storage.scratch import pin
from tests.support import get_executed_plan, settings, collect_sorted

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def plan_of(spark, awkward_dir):
    """Return a function that gets a query's executed plan with auto-broadcast disabled."""

    def get_plan(query) -> str:
        with settings(spark, NO_BROADCAST_CONF | FULL_METADATA_CONF):
            return get_executed_plan(query(spark, awkward_dir))

    return get_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        (sheets.revenue_calendar, "revenue_postings", "created_at"),
        (sheets.revenue_mtd_summary, "revenue_postings", "created_at"),
        (sheets.channel_comparison, "channel_daily", "created_at"),
        (sheets.service_day_matrix, "subscriber_counts", "created_at"),
        (sheets.service_revenue_listing, "subscription_events", "ts"),
        (rollups.rollup_revenue, "subscription_events", "ts"),
        (revenue.rolling_payers, "subscription_events", "ts"),
    ],
)
def test_fact_table_is_scanned_once_with_date_predicate_pushdown(
    plan_of, query, table, column
):
    plan = plan_of(query)
    (scan,) = find_file_scans(plan, table)
    assert f"GreaterThanOrEqual({column}," in scan and f"LessThan({column}," in scan
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


@pytest.mark.parametrize(
    ("query", "table", "first_day"),
    [
        (sheets.channel_comparison, "channel_daily", "2024-10-01"),
        (sheets.service_day_grid, "subscriber_counts", "2024-11-01"),
        (rollups.rollup_revenue, "subscription_events", "2023-01-01"),
    ],
)
def test_date_partitions_are_pruned(spark, inputs, tmp_path, query, table, first_day):
    partitioned = Inputs(spark, str(tmp_path / "partitioned"))
    unpartitioned = Inputs(spark, str(tmp_path / "flat"))
    sample_df = inputs.read(table).where(dayofmonth(TIME_COLUMNS[table]) == 6)
    for name in (table, "services", "channels"):
        df = sample_df if name == table else inputs.read(name)
        partitioned.add(name, df)
        df.write.parquet(unpartitioned.path(name))

    result = query(spark, partitioned.folder)
    with settings(spark, FULL_METADATA_CONF):
        (scan,) = find_file_scans(get_executed_plan(result), table)
    assert re.search(rf"PartitionFilters: \[[^]]*_date#\d+ >= {first_day}", scan)
    assert collect_sorted(result) == collect_sorted(query(spark, unpartitioned.folder))


def test_active_subscriber_rollup_pushes_down_action_filter_and_prunes_columns(plan_of):
    (scan,) = find_file_scans(
        plan_of(rollups.rollup_accumulated), "subscription_events"
    )
    assert "In(action, [cancel,register])" in scan
    assert not re.search("amount|channel|received_at", scan)


@pytest.mark.parametrize(
    "query",
    [
        checks.charges_without_subscription,
        checks.double_charges,
        subscribers.subscriber_movement,
        subscribers.subscription_spells,
        subscribers.channel_early_churn,
        revenue.channel_revenue_attribution,
    ],
)
def test_event_level_windows_are_partitioned_by_slice(plan_of, query):
    plan = plan_of(query)
    windows = [
        spec
        for spec in re.findall(r"windowspecdefinition\((.*?)\(", plan)
        if "ts#" in spec
    ]
    # The sliced rows are materialized. Only attribution rescans the log, for rows that bypass the windows.
    assert len(find_file_scans(plan, "subscription_events")) == (
        query is revenue.channel_revenue_attribution
    )
    assert windows and all("_slice#" in spec for spec in windows)
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|SinglePartition", plan)


def test_small_batch_upsert_does_not_shuffle_target(spark):
    target = spark.range(2_000_000).selectExpr(
        "id", "string(id) AS kept", "id AS value"
    )
    batch = spark.range(-5, 5).selectExpr("id", "'new' AS kept", "-id AS value")
    merged = upsert(target, batch, ["id"], ["value"])
    plan = get_executed_plan(merged.agg(F.max("kept"), F.max("value")))
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_salted_join_distributes_duplicate_rows_and_null_keys_across_partitions(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(key_expr)
    key_counts = df.groupBy("key").agg(count("*").alias("size"))
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_BROADCAST_CONF | fixed_partitions_conf):
        joined = salted_lookup_join(df, key_counts, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        result = joined.fillna(0, "size").toPandas()
    assert result["size"].value_counts().to_dict() == {
        30_000: 30_000,
        1: 30_000,
        0: 30_000,
    }
    assert result.task.value_counts().max() < 90_000 / 8


def test_lookup_join_against_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    key_counts = df.groupBy("key").agg(count("*").alias("size"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **skew_join_conf}):
        joined = lookup_join(df, key_counts, ["key"])
        assert "skew=true" in get_executed_plan(
            joined.agg(F.max(col("id") + col("size")))
        )


@pytest.fixture
def growing_logs(spark, inputs, tmp_path):
    """Yield two input directories: one with an event log sized for 12+ tasks, one with two copies of it."""
    data_dirs = [tmp_path / "once", tmp_path / "twice"]
    for copies, data_dir in enumerate(data_dirs, 1):
        inputs.read("services").write.parquet(str(data_dir / "services.parquet"))
        for _ in range(copies):
            inputs.events().coalesce(1).write.parquet(
                str(data_dir / "subscription_events.parquet"), "append"
            )
    (log_file,) = data_dirs[0].glob("subscription_events.parquet/part-*")
    bytes_per_task = log_file.stat().st_size // max(
        12, spark.sparkContext.defaultParallelism
    )
    with settings(spark, {INPUT_BYTES_PER_TASK: str(bytes_per_task)}):
        yield [str(data_dir) for data_dir in data_dirs]


def test_event_deduplication_partitions_scale_with_input_size(spark, growing_logs):
    results = [
        revenue.service_arpu_monthly(spark, data_dir) for data_dir in growing_logs
    ]
    shuffle_pattern = r"hashpartitioning\(event_id#.*, (\d+)\)"
    partitions_1x, partitions_2x = (
        int(re.search(shuffle_pattern, get_executed_plan(df))[1]) for df in results
    )
    assert partitions_2x >= 2 * partitions_1x
    assert collect_sorted(results[0]) == collect_sorted(results[1])


def test_churn_feature_partitions_scale_with_input_size(
    spark, growing_logs, monkeypatch
):
    plans = []

    def pin_spy(df):
        plans.append(get_executed_plan(df))
        return pin(df)

    monkeypatch.setattr(churn, "pin", pin_spy)
    for data_dir in growing_logs:
        predictions.churn_scores(spark, data_dir)
    assert not re.search(r"hashpartitioning\(.*cutoff#", plans[0])
    shuffle_pattern = r"hashpartitioning\(subscriber_id#\w+, service_name#\w+, (\d+)\)"
    partitions_1x, partitions_2x = (
        int(re.search(shuffle_pattern, plan)[1]) for plan in plans
    )
    assert partitions_2x >= 2 * partitions_1x
