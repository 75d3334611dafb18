"""Size-based repartitioning that scales the partition count with the input."""

from pyspark.sql import DataFrame

from subtally.session import task_count

INPUT_BYTES_PER_TASK = "spark.subtally.inputBytesPerTask"
_DEFAULT_INPUT_BYTES_PER_TASK = 8 << 20


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `df` by `keys`, with one partition per 8 MB of source data by default.

    A downstream aggregation that includes the keys needs no further shuffle, and its per-task memory
    does not grow with the input. There is no map-side aggregation, so avoid heavily skewed keys.
    Streaming DataFrames have no size estimate and are returned unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    if spark._jsparkSession.sessionState().conf().defaultSizeInBytes() in sizes:
        return df.repartition(task_count(spark), *keys)
    bytes_per_task = int(
        spark.conf.get(INPUT_BYTES_PER_TASK, str(_DEFAULT_INPUT_BYTES_PER_TASK))
    )
    return df.repartition(
        max(sum(sizes) // bytes_per_task, spark.sparkContext.defaultParallelism), *keys
    )
