"""Versioned, file-based tables with atomic commits.

Overwriting a directory in place loses the table if the job fails midway, and is impossible when
the new rows are derived from the old ones. Instead, Spark writes each change to a new directory,
and a small version file, created last, lists the directories that make up the table::

    <table>/data/000007-<id>/part-*.parquet
    <table>/versions/000007.json

Files are never overwritten or deleted, so a DataFrame keeps reading the snapshot it was created
from. Each table supports a single writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract, to_date, when
from pyspark.sql.types import StructType

from subtally.functions.periods import DayRange, Days, DaySet
from subtally.session import run_concurrently, task_count
from subtally.storage.filesystem import FileSystem
from subtally.storage.formats import PARQUET, FileFormat

PARTITION_COLUMN = "period"
_COMPACTION_WIDTH = 8


@dataclasses.dataclass(frozen=True)
class _Part:
    """Metadata for a data directory: its path, its partition value (day, month or bucket) if any,
    the number of appends it contains, and the days of its month that were later overwritten.
    """

    path: str
    period: str | None = None
    appends: int = 1
    without: Sequence[str] = ()


@dataclasses.dataclass(frozen=True)
class _Version:
    """A table snapshot. Version 0 means that the table does not exist yet."""

    number: int = 0
    schema: dict | None = None
    parts: Sequence[_Part] = ()
    last_batch: int = -1
    day_column: str | None = None


class StoredTable:
    """A versioned table stored in `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: FileFormat = PARQUET
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.qualified(folder)
        self._format = file_format
        self._last_seen = _Version()

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later commits to the
        table do not affect the returned DataFrame."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table in {self.folder}")
        return self._read(version, _filter_parts(version.parts, partitions))

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data directories, optionally limited to `partitions`."""
        return self._locate(_filter_parts(self._current().parts, partitions))

    def labels(self) -> list[str | None]:
        """Return each current directory's partition value, or None if it is unpartitioned."""
        return [part.period for part in self._current().parts]

    def unused_paths(self) -> list[str]:
        """Return unreferenced data directories left by earlier versions or interrupted runs.
        External files registered with `adopt` and in-progress writes are never included.
        """
        version = self._current()
        used_paths = {part.path for part in version.parts}
        used_parents, unused = {path.rpartition("/")[0] for path in used_paths}, []
        for name in self._files.names_in(f"{self.folder}/data"):
            number, folder = name.partition("-")[0], f"data/{name}"
            if folder in used_parents:
                partitions = self._files.partitions(
                    f"{self.folder}/{folder}", PARTITION_COLUMN
                )
                unused += [
                    f"{folder}/{PARTITION_COLUMN}={value}" for value in partitions
                ]
            elif number.isdigit() and int(number) <= version.number:
                unused.append(folder)
        return [f"{self.folder}/{path}" for path in unused if path not in used_paths]

    def last_batch(self) -> int:
        """Return the last committed `batch_id`, or -1 if there is none."""
        return self._current().last_batch

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this `batch_id`, or a higher one, has already been committed."""
        return batch_id <= self.last_batch()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.recreate(schema)

    def recreate(self, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        self.adopt([], schema)

    def adopt(self, paths: Sequence[str], schema: StructType) -> None:
        """Create or replace the table by registering existing files, which must not change."""
        parts = [
            _Part(FileSystem(self.spark, path).qualified(path), appends=0)
            for path in paths
        ]
        self._commit(self._current(), parts, schema, batch_id=-1)

    def clear(self) -> None:
        """Truncate the table, keeping its schema."""
        self._commit(self._current(), [], self.read().schema)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df`, matching columns by name, without rewriting existing data."""
        base = self._current()
        if base.schema is not None:
            df = df.to(StructType.fromJson(base.schema))
        self._commit(
            base, [*base.parts, _Part(self._write(base, df))], df.schema, batch_id
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from this table."""
        self.prepare_replacement(df, batch_id)()

    def prepare_replacement(
        self, df: DataFrame, batch_id: int | None = None
    ) -> Callable[[], None]:
        """Stage `df` and return a callback that commits it as the table's new contents."""
        base = self._current()
        part = _Part(self._write(base, df), appends=0)
        return partial(self._commit, base, [part], df.schema, batch_id)

    def write_parts(
        self,
        df: DataFrame,
        replacing: Collection[str] | None,
        batch_id: int | None = None,
    ) -> None:
        """Write `df` partitioned by `PARTITION_COLUMN`, overwriting the partitions listed in
        `replacing`, or the whole table if `replacing` is None."""
        base = self._current()
        replaced_paths = {part.path for part in _filter_parts(base.parts, replacing)}
        retained_parts = [
            part for part in base.parts if part.path not in replaced_paths
        ]
        new_parts = self._write_labelled(base, df)
        self._commit(
            base, retained_parts + new_parts, df.drop(PARTITION_COLUMN).schema, batch_id
        )

    def replace_days(
        self, df: DataFrame, column: str, days: Days, folder_per_day: bool = False
    ) -> None:
        """Overwrite `days` with the rows of `df`, clearing any day for which `df` has no rows.

        Intended for rollups and reports with little data per day. A new or fully replaced month is
        written as one file, unless `folder_per_day` is set. Any other day gets its own file, which
        takes precedence over the monthly file, so other days are neither read nor rewritten.
        """
        if not days:
            return
        base = dataclasses.replace(self._current(), day_column=column)
        if any(
            len(part.period or "") < (10 if folder_per_day else 7)
            for part in base.parts
        ):
            raise ValueError(f"{self.folder} is divided into other periods")
        target_days = {day.isoformat() for day in days}
        stored_months = {part.period[:7] for part in base.parts}
        month_partitions = {
            month_start.isoformat()[:7]
            for month_start in {
                day.replace(day=1) for day in days if not folder_per_day
            }
            if month_start.isoformat()[:7] not in stored_months
            or target_days.issuperset(map(str, DayRange.month_of(month_start)))
        }
        day = to_date(column).cast("string")
        partition = when(
            day.substr(1, 7).isin(sorted(month_partitions)), day.substr(1, 7)
        ).otherwise(day)
        output_df = df.filter(days.contains(column)).withColumn(
            PARTITION_COLUMN, partition
        )
        num_tasks = min(len(target_days), task_count(self.spark))
        new_parts = self._write_labelled(
            base, output_df.repartition(num_tasks, PARTITION_COLUMN)
        )
        retained_parts = [
            dataclasses.replace(
                part,
                without=sorted(
                    {*part.without, *(d for d in target_days if d[:7] == part.period)}
                ),
            )
            for part in base.parts
            if part.period not in target_days
            and part.period[:7] not in month_partitions
        ]
        self._commit(base, retained_parts + new_parts, df.schema)

    def compact(self, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Compact recent appends into one directory using `combine`, once enough have accumulated.

        Compaction is tiered: only directories with the same append count are merged. Older rows are
        rewritten less and less often, and years of appends leave only a few dozen directories.
        """
        while True:
            base = self._current()
            older, latest = (
                base.parts[:-_COMPACTION_WIDTH],
                base.parts[-_COMPACTION_WIDTH:],
            )
            if (
                len(latest) < _COMPACTION_WIDTH
                or len({part.appends for part in latest}) > 1
            ):
                return
            folder = self._write(base, combine(self._read(base, latest)))
            compacted = _Part(folder, appends=sum(part.appends for part in latest))
            self._commit(base, [*older, compacted], StructType.fromJson(base.schema))

    def _read(self, version: _Version, parts: Sequence[_Part]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        df = self._format.read(
            self.spark, self._locate([p for p in parts if not p.without]), schema
        )
        if corrected_parts := [part for part in parts if part.without]:
            replaced_days = DaySet(
                date.fromisoformat(day)
                for part in corrected_parts
                for day in part.without
            )
            months_df = self._format.read(
                self.spark, self._locate(corrected_parts), schema
            )
            df = df.union(months_df.filter(~replaced_days.contains(version.day_column)))
        return df

    def _locate(self, parts: Sequence[_Part]) -> list[str]:
        """Resolve full paths. Table-owned paths are stored as relative so the table can be moved."""
        return [p.path if ":/" in p.path else f"{self.folder}/{p.path}" for p in parts]

    def _write(self, base: _Version, df: DataFrame, *partition_by: str) -> str:
        folder = f"{self.folder}/data/{base.number + 1:06d}-{uuid4().hex[:12]}"
        self._format.writer(df).partitionBy(*partition_by).save(folder)
        return folder

    def _write_labelled(self, base: _Version, df: DataFrame) -> list[_Part]:
        folder = self._write(base, df, PARTITION_COLUMN)
        return [
            _Part(path, name)
            for name, path in self._files.partitions(folder, PARTITION_COLUMN).items()
        ]

    def _commit(
        self,
        base: _Version,
        parts: Sequence[_Part],
        schema: StructType,
        batch_id: int | None = None,
    ) -> None:
        parts = [
            dataclasses.replace(p, path=p.path.removeprefix(f"{self.folder}/"))
            for p in parts
        ]
        last_batch = base.last_batch if batch_id is None else batch_id
        schema_json = schema.toNullable().jsonValue()
        version = _Version(
            base.number + 1, schema_json, parts, last_batch, base.day_column
        )
        version_json = json.dumps(dataclasses.asdict(version))
        self._files.create_text(self._version_file(version.number), version_json)
        self._last_seen = version

    def _current(self) -> _Version:
        version = self._last_seen
        if self._files.exists(self._version_file(version.number + 1)):
            names = self._files.names_in(f"{self.folder}/versions")
            number = max(
                int(name.split(".")[0]) for name in names if name.endswith(".json")
            )
            fields = json.loads(self._files.read_text(self._version_file(number)))
            version = _Version(
                **{**fields, "parts": [_Part(**part) for part in fields["parts"]]}
            )
            self._last_seen = version
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/versions/{number:06d}.json"


def replace_tables(replacements: Mapping[StoredTable, DataFrame]) -> None:
    """Overwrite several tables. All writes are staged concurrently before any is committed, and
    the commits then run in the given order."""
    spark = next(iter(replacements)).spark
    writes = [
        partial(table.prepare_replacement, df) for table, df in replacements.items()
    ]
    for commit in run_concurrently(spark, writes):
        commit()


def split_into_tables(
    df: DataFrame,
    condition: Column,
    matching: tuple[StoredTable, Sequence[str]],
    others: tuple[StoredTable, Sequence[str]],
) -> None:
    """Overwrite `matching` with the rows that satisfy `condition` and `others` with the rest. Each
    is a (table, columns) pair. `df` is evaluated twice, so `pin` it if it is costly to compute.
    """
    is_match = coalesce(condition, lit(False))
    splits = ((others, ~is_match), (matching, is_match))
    replace_tables(
        {
            table: df.filter(predicate).select(*columns)
            for (table, columns), predicate in splits
        }
    )


def with_day_partition(df: DataFrame, column: str) -> DataFrame:
    """Add the partition column for `write_parts`, using the date of the timestamp `column`."""
    return df.withColumn(
        PARTITION_COLUMN, coalesce(to_date(column).cast("string"), lit("undated"))
    )


def partition_day() -> Column:
    """Return the partition date that `with_day_partition` assigned to a scanned row. It is parsed
    from the file path, so filtering on it lets Spark prune the files of other days."""
    partition = regexp_extract(
        "_metadata.file_path", f"/{PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
    )
    return partition.try_cast("date")


def _filter_parts(
    parts: Sequence[_Part], partitions: Collection[str] | None
) -> list[_Part]:
    return [part for part in parts if partitions is None or part.period in partitions]
