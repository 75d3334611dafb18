"""Inserts, updates, upserts and key validation, expressed as DataFrame transformations of a
table's existing rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from subtally.operators.joins import (
    filter_matching_keys,
    filter_new_keys,
    salted_lookup_join,
)
from subtally.storage.scratch import pin

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null and duplicate primary key values, each with its `problem`, `row_count` and
    number of `distinct_rows`."""
    return (
        deduplicate_with_counts(df)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(_any_null(keys) | (col("row_count") > 1))
        .select(
            *keys,
            _key_violation_type(keys).alias("problem"),
            "row_count",
            "distinct_rows",
        )
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def deduplicate_by_key(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-null key. `conflicting` flags keys with multiple distinct rows, in
    which case the non-key values should be ignored."""
    values = struct(*(name for name in batch.columns if name not in keys))
    return (
        batch.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(values).alias("_least"), F.max(values).alias("_greatest"))
        .select(
            *keys, "_least.*", (col("_least") != col("_greatest")).alias("conflicting")
        )
    )


def split_valid_and_rejected(
    batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into valid rows to merge and rejected rows, with the reason in `problem`.

    Exact duplicates are removed. Rows with a null key are rejected, as are all rows of any key
    that is still not unique.
    """
    deduplicated = pin(deduplicate_by_key(batch, keys))
    valid = deduplicated.filter(~col("conflicting")).select(*batch.columns)
    conflicting = filter_matching_keys(
        batch.dropna(subset=list(keys)), deduplicated.filter("conflicting"), keys
    )
    rejected = (
        conflicting.union(batch.filter(_any_null(keys)))
        .withColumn("problem", _key_violation_type(keys))
        .distinct()
    )
    return valid, rejected


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Merge `batch` into `target`; both must have unique, non-null keys.

    Rows with new keys are inserted. Matched rows take `update_columns` from the batch, including
    nulls, and keep their other values. Unlike a full outer join, this shuffles the target only when
    the batch is large.
    """
    new_values = col("_new")
    updates = {
        name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
        for name in update_columns
    }
    changes = batch.select(*keys, struct(*update_columns).alias("_new"))
    updated = target.join(changes, list(keys), "left").withColumns(updates)
    inserted = filter_new_keys(batch, target, keys)
    return updated.select(*target.columns).union(inserted.select(*target.columns))


def preview_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Dry-run an upsert of an unvalidated batch and report the effect on each of its keys.

    `effect` is 'conflict', 'insert', 'update' or 'unchanged', and `changed_columns` lists the columns
    an update would change. `change_dropped` flags ignored differences outside `update_columns`.
    """
    value_columns = [name for name in target.columns if name not in keys]
    existing = target.select(*keys, struct(*value_columns).alias("_old"))

    def diff_columns(names: Sequence[str]) -> Column:
        changed_names = (
            when(~col(name).eqNullSafe(col("_old")[name]), name) for name in names
        )
        return concat_ws(",", *changed_names)

    changed_columns = diff_columns(update_columns)
    ignored_changes = diff_columns(
        [name for name in value_columns if name not in update_columns]
    )
    effect = (
        when(col("conflicting"), "conflict")
        .when(col("_old").isNull(), "insert")
        .when(changed_columns != "", "update")
        .otherwise("unchanged")
    )
    return (
        deduplicate_by_key(batch, keys)
        .join(existing, list(keys), "left")
        .select(
            *keys,
            effect.alias("effect"),
            when(effect == "update", changed_columns).alias("changed_columns"),
            (effect.isin("update", "unchanged") & (ignored_changes != "")).alias(
                "change_dropped"
            ),
        )
    )


def map_to_target_schema(
    target: DataFrame, source: DataFrame, mapping: Mapping[str, str]
) -> DataFrame:
    """Project and cast `source` to the schema of `target`. `mapping` maps target column names to
    source column names; unmapped columns are null."""
    return source.select(
        *(
            (col(mapping[field.name]) if field.name in mapping else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in target.schema
        )
    )


def update_where_in(
    target: DataFrame, lookup_df: DataFrame, key: str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` to rows whose `key` exists in `lookup_df`, without adding or dropping rows."""
    updates = {
        name: when(col("_matched"), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    matches = lookup_df.select(key).distinct().withColumn("_matched", lit(True))
    return (
        salted_lookup_join(target, matches, [key])
        .withColumns(updates)
        .select(*target.columns)
    )


def split_first_per_key(
    df: DataFrame, key: str, order_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the first row per key, sorted by `order_by` with nulls last, and the remainder.

    Rows with a null key go to the remainder. Each row is first assigned a unique id, which breaks
    ties between exact duplicates and gives the anti join an evenly distributed join key.
    """
    with_row_ids = pin(df.withColumn("_row", monotonically_increasing_id()))
    sort_key = struct(col(order_by).isNull(), order_by, "_row")
    first_rows = (
        with_row_ids.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(min_by(struct("*"), sort_key).alias("_first"))
        .select("_first.*")
    )
    return first_rows.drop("_row"), with_row_ids.join(
        first_rows, "_row", "left_anti"
    ).drop("_row")


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(or_, (col(key).isNull() for key in keys))


def _key_violation_type(keys: Sequence[str]) -> Column:
    return when(_any_null(keys), NULL_KEY).otherwise(DUPLICATE_KEY)
