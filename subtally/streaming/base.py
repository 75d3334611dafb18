"""Base classes for streaming jobs: storage layout, checkpointing and idempotent batch writes."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subtally.session import is_local_mode, task_count
from subtally.storage.tables import StoredTable

logger = logging.getLogger(__name__)

# RocksDB keeps state on executor disks, with changelog checkpointing, so state can exceed memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class BatchTable:
    """A stored table that micro-batches are appended to, at a cost proportional to batch size.

    `combine` merges rows with the same key across batches. It runs on read and during compaction,
    so its result must not depend on how rows are grouped into batches.
    """

    table: StoredTable
    combine: Callable[[DataFrame], DataFrame] = lambda df: df

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it was committed before a restart, then compact if needed."""
        if not self.table.has_batch(batch_id):
            self.table.append(df, batch_id)
        self.table.compact(self.combine)

    def read(self) -> DataFrame:
        """Return the current rows, merged with `combine`."""
        return self.combine(self.table.read())


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in `folder`, which must be on shared
    storage. A job started on the same folder resumes from that checkpoint."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or `availableNow`."""
        stream_df = self.prepare(source_df)
        self.create_tables(stream_df)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _START_LOCK, _apply_state_settings(source_df.sparkSession):
            return (
                stream_df.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self.store)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the job's result."""
        query = self.start(source_df)
        query.awaitTermination()
        operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if num_dropped := sum(op.numRowsDroppedByWatermark for op in operators):
            logger.warning(
                "%d rows from before the stream's lateness were taken for copies",
                num_dropped,
            )
        return self.read()

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""
        return source_df

    @abstractmethod
    def create_tables(self, stream_df: DataFrame) -> None:
        """Create the job's tables if they do not exist. `stream_df` is the result of `prepare`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the tables. Must be idempotent, as a restart may replay it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored result."""

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")


def advance_state(batch_df: DataFrame) -> None:
    """Write a replayed batch to the no-op sink. Spark only commits state for evaluated batches."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them on start.

    The state partition count is fixed on the first run, so it is sized to the available cores.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores if is_local_mode(spark) else task_count(spark)
    defaults = {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
