"""Materialize intermediate results to shared storage so that they survive executor failures."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from subtally.session import is_local_mode
from subtally.storage.filesystem import FileSystem
from subtally.storage.tables import StoredTable

_BLOCK_FOLDER: ContextVar[str | None] = ContextVar("block_folder", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).folder_until_exit(checkpoint_dir)


def scratch_table(spark: SparkSession, name: str) -> StoredTable:
    """Return a handle to a table in a new scratch folder, without creating the table."""
    return StoredTable(spark, f"{create_scratch_folder(spark)}/{name}")


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to scratch storage and return a DataFrame that reads the result.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer accurate
    size statistics.
    """
    scoped_folder = _BLOCK_FOLDER.get()
    folder = (
        f"{scoped_folder or create_scratch_folder(rows.sparkSession)}/{uuid4().hex}"
    )
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def passing_pins(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread materialized with `pin` inside the context. Long-running
    jobs use this to avoid accumulating scratch data."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).folder_for_block(checkpoint_dir) as folder:
        token = _BLOCK_FOLDER.set(folder)
        try:
            yield
        finally:
            _BLOCK_FOLDER.reset(token)


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` with `pin` in a `passing_pins` context, deleting the data on exit."""
    with passing_pins(rows.sparkSession):
        yield pin(rows)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="subtally-"))
    return sc.getCheckpointDir()
