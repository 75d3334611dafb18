"""Publish CSV folders for downstream consumers that read the files directly.

Files have fixed names (`part-00000.csv`, etc.) and are overwritten on rerun. Output is first written
to a hidden staging folder, so a run that fails or is stopped while staging changes nothing. Published
files are never deleted: extra files from the previous run are truncated to their header.
"""

import re
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subtally.session import run_concurrently
from subtally.storage.filesystem import FileSystem
from subtally.storage.formats import CSV

_STATUS_FILE = "_STATUS"
_COMPLETE, _CHANGING = "complete\n", "changing\n"
_PUBLISHED_FILE_PATTERN = re.compile(r"part-\d+\.csv")


def publish_csv(outputs: Mapping[str, DataFrame]) -> None:
    """Overwrite each folder's data. All outputs are staged concurrently before any is published."""
    spark = next(iter(outputs.values())).sparkSession
    with ExitStack() as stack:
        staging_folders = {
            folder: stack.enter_context(
                FileSystem(spark, folder).folder_for_block(folder, "_draft")
            )
            for folder in outputs
        }
        run_concurrently(
            spark,
            [
                partial(
                    CSV.writer(df).option("extension", "tmp").save,
                    f"{staging_folders[folder]}/rows",
                )
                for folder, df in outputs.items()
            ],
        )
        for folder, staging_folder in staging_folders.items():
            _move_into_place(
                FileSystem(spark, folder), f"{staging_folder}/rows", folder
            )


def read_published(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a published folder. Raise an error if the last run was interrupted while moving files."""
    fs = FileSystem(spark, folder)
    if fs.read_text(f"{folder}/{_STATUS_FILE}") != _COMPLETE:
        raise RuntimeError(
            f"the last run did not finish publishing {folder}; run it again"
        )
    return CSV.read(
        spark,
        [f"{folder}/{name}" for name in _list_published_files(fs, folder)],
        schema,
    )


def _list_published_files(fs: FileSystem, folder: str) -> list[str]:
    return list(filter(_PUBLISHED_FILE_PATTERN.fullmatch, fs.names_in(folder)))


def _move_into_place(fs: FileSystem, staging_folder: str, folder: str) -> None:
    """Move staged files into `folder`. All old files except the first are truncated beforehand, so
    rows from two runs never coexist and a single-file output is replaced in one step.
    """
    fs.replace_text(f"{folder}/{_STATUS_FILE}", _CHANGING)
    staged_paths = [
        f"{staging_folder}/{name}"
        for name in fs.names_in(staging_folder)
        if name.endswith(".tmp")
    ]
    header = fs.first_line(staged_paths[0]) + "\n"
    for name in _list_published_files(fs, folder)[1:]:
        fs.replace_text(f"{folder}/{name}", header)
    for index, path in enumerate(staged_paths):
        fs.move_over(path, f"{folder}/part-{index:05d}.csv")
    fs.replace_text(f"{folder}/{_STATUS_FILE}", _COMPLETE)
