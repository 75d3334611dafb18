import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from subtally.functions.periods import DayRange
from subtally.storage import scratch
from subtally.storage.divided import get_affected_buckets
from subtally.storage.tables import replace_tables
from tests.support import Stopped, make_df, collect_sorted, stop_before_change

JAN_30, JAN_31, FEB_1 = DayRange.of("2024-01-30", "2024-02-01")


def make_failing_df(spark):
    return spark.range(0, 100, numPartitions=4).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("broken")).alias("id")
    )


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    table("t").replace(spark.range(3))
    original_df = table("t").read()
    table("t").replace(original_df.selectExpr("id + 10 AS id"))
    assert collect_sorted(table("t").read()) == [(10,), (11,), (12,)]
    assert collect_sorted(original_df) == [(0,), (1,), (2,)]


def test_copied_table_directory_is_self_contained(spark, table, tmp_path):
    table("t").replace(spark.range(3))
    shutil.copytree(tmp_path / "t", tmp_path / "copy")
    assert all("/copy/" in file for file in table("copy").read().inputFiles())
    assert table("copy").read().count() == 3


def test_read_raises_on_missing_table(table):
    with pytest.raises(FileNotFoundError):
        table("t").read()


@pytest.mark.parametrize("change", ["append", "replace"])
def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, change):
    table("t").replace(spark.range(1))
    with pytest.raises(PySparkException):
        getattr(table("t"), change)(make_failing_df(spark))
    with pytest.raises(Stopped), stop_before_change("t"):
        getattr(table("t"), change)(spark.range(5))
    assert collect_sorted(table("t").read()) == [(0,)]


def test_replace_tables_commits_nothing_if_any_write_fails(spark, table):
    table("first").replace(spark.range(1))
    with pytest.raises(PySparkException):
        replace_tables(
            {table("first"): spark.range(5), table("second"): make_failing_df(spark)}
        )
    assert table("first").read().count() == 1


def test_conflicting_commit_fails_without_overwriting_data(spark, table):
    commit = table("t").prepare_replacement(spark.range(5))
    table("t").replace(spark.range(1))
    with pytest.raises(FileExistsError):
        commit()
    assert table("t").read().count() == 1


def test_appends_match_columns_by_name(spark, table):
    table("t").append(make_df(spark, [(1, "a")], "id int, name string"))
    table("t").append(make_df(spark, [("b", 2)], "name string, id int"))
    assert collect_sorted(table("t").read()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("folder_per_day", [False, True])
def test_replace_days_clears_empty_days_and_preserves_other_days(
    spark, table, folder_per_day
):
    def replace_days(rows, date_range):
        df = make_df(spark, rows, "day date, run int")
        table("t").replace_days(df, "day", date_range, folder_per_day)

    replace_days([(JAN_30, 1), (JAN_31, 1), (FEB_1, 1)], DayRange(JAN_30, FEB_1))
    february_paths = [
        path for path in table("t").paths() if "2024-02" in Path(path).name
    ]
    replace_days([(JAN_31, 2), (date(2024, 3, 1), 2)], DayRange.of(JAN_31))
    assert collect_sorted(table("t").read()) == [(JAN_30, 1), (JAN_31, 2), (FEB_1, 1)]
    replace_days([], DayRange(JAN_30, JAN_31))
    assert collect_sorted(table("t").read()) == [(FEB_1, 1)]
    assert set(february_paths) <= set(table("t").paths())


def test_replace_days_rejects_mixed_partition_granularity(spark, table):
    df = make_df(spark, [(JAN_30,)], "day date")
    table("t").replace_days(df, "day", DayRange.of(JAN_30))
    with pytest.raises(ValueError, match="other periods"):
        table("t").replace_days(df, "day", DayRange.of(JAN_30), folder_per_day=True)


def test_compaction_merges_recent_appends_without_rewriting_older_data(spark, table):
    target = table("t")
    for batch_id in range(17):
        target.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        target.compact(lambda df: df)
        if batch_id == 7:
            (first_compacted_path,) = target.paths()
    assert target.paths()[0] == first_compacted_path and len(target.paths()) == 3
    assert collect_sorted(table("t").read()) == [(n,) for n in range(17)]
    assert table("t").has_batch(16) and not table("t").has_batch(17)


def test_table_is_compacted_and_rebucketed_as_it_grows(spark, table):
    target = table("t")
    target.create(spark.range(0).schema)
    for _ in range(20):
        get_affected_buckets(target, spark.range(1), ["id"]).add(
            spark.range(1), lambda df: df.distinct()
        )
    assert len(target.paths()) == target.read().count() < 5

    large_df = spark.range(1, 400)
    get_affected_buckets(target, large_df, ["id"], bucket_rows=2).add(
        large_df, lambda df: df.distinct()
    )
    bucket_df = get_affected_buckets(
        target, spark.range(7, 8).selectExpr("int(id) AS id"), ["id"]
    ).read()
    assert (7,) in collect_sorted(bucket_df) and len(target.paths()) > 100
    assert target.read().count() == 400


def test_unused_paths_lists_superseded_directories_but_not_external_files(
    spark, table, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "given"))
    table("t").adopt([str(tmp_path / "given")], spark.range(1).schema)
    table("t").append(spark.range(100))
    appended_paths = table("t").paths()[1:]
    get_affected_buckets(table("t"), spark.range(1), ["id"]).replace(spark.range(100))
    bucket = get_affected_buckets(table("t"), spark.range(1), ["id"])
    replaced_paths = table("t").paths(bucket.labels)
    bucket.replace(spark.range(1))
    table("t").prepare_replacement(spark.range(5))
    assert table("t").unused_paths() == appended_paths + replaced_paths


def test_scratch_table_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    retained_df = scratch.pin(spark.range(3))
    with scratch.pinned(spark.range(3)) as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not file.exists()
    assert retained_df.count() == 3


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark)
