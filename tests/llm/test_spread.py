from pyspark.sql.functions import col, spark_partition_id

from subtally.llm.corpus import deduplicate_by_id
from subtally.llm.spread import join_skewed, materialize, prefilter_by_key, with_rank
from tests.support import settings, collect_sorted

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def skewed_df(spark):
    return spark.range(0, 60_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )


def test_ranks_are_contiguous_balanced_and_independent_of_partition_count(spark):
    df = skewed_df(spark).withColumn("key", col("key") % 5)
    with settings(spark, FIXED_PARTITIONS_CONF):
        ranked_df = with_rank(df, "key", ["id"], "rank").withColumn(
            "task", spark_partition_id()
        )
        result = ranked_df.toPandas()
    assert all(
        sorted(ranks) == list(range(len(ranks)))
        for _, ranks in result.groupby("key")["rank"]
    )
    assert result.task.value_counts().max() < len(result) / 6
    assert collect_sorted(
        with_rank(df, "key", ["id"], "rank").select("id", "rank")
    ) == sorted(zip(result.id, result["rank"]))


def test_skewed_join_preserves_rows_and_keeps_hot_key_distributed(spark):
    df = skewed_df(spark)
    with settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = join_skewed(df, df.groupBy("key").count(), "key", "count")
        result = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert result["count"].value_counts().to_dict() == {1: 40_000, 20_000: 20_000}
    assert result[result.key == -1].task.nunique() == 4


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    passed_ids = {
        row.id
        for row in prefilter_by_key(
            spark.range(50_000), spark.range(0, 50_000, 10), "id"
        ).collect()
    }
    assert passed_ids >= set(range(0, 50_000, 10)) and len(passed_ids) < 5100


def test_materialize_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert materialize(spark.range(9).repartition(3)).count() == 9
    assert spark.conf.getAll == original_conf


def test_materialize_writes_few_files_for_small_table_without_aqe(spark):
    with settings(
        spark, {**FIXED_PARTITIONS_CONF, "spark.sql.shuffle.partitions": "100"}
    ):
        materialized_df = materialize(skewed_df(spark).groupBy("key").count())
    assert len(materialized_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert materialized_df.count() == 40_001


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", {"k": 1}),
        (1, "b", {"k": 2}),
        (1, "b", {"k": 3}),
        (2, None, None),
        (None, "c", None),
    ]
    docs_df = spark.createDataFrame(
        rows * 2, "doc_id long, text string, `a.row` map<string, int>"
    )
    assert sorted(deduplicate_by_id(docs_df).collect()) == rows[2:4]
