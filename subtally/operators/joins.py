"""Joins that tolerate skewed keys.

Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the
join itself, which is not the case for a side just aggregated by the join key. Null-safe equality
hashes differently, forcing a shuffle of the smaller side and enabling the split. No broadcast hints
are used: Spark broadcasts automatically when runtime statistics show that a side is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from subtally.session import task_count

_MAX_SALTS = 1024
_SAMPLES_PER_SALT = 64


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `df` to `lookup_df`, which must have one row per key. The added columns are null
    where the join key is unmatched or null."""
    return _splittable_join(df, lookup_df, keys, "left")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a salted `lookup_join`, for a `df` read directly from a table that may have many duplicates.

    Duplicates compress so well that AQE, which measures bytes, misses the skew. Instead, hot keys
    are detected by sampling, their rows are distributed across salts, and the matching lookup row
    is replicated per salt. The number of hot keys is roughly bounded by the number of salts.
    """
    salt_count = min(task_count(df.sparkSession), _MAX_SALTS)
    key_hash = xxhash64(*keys)
    sample_df = df.sample(
        min(1.0, salt_count * _SAMPLES_PER_SALT / max(df.count(), 1)), seed=0
    )
    hot_keys = (
        sample_df.groupBy(key_hash)
        .count()
        .filter(col("count") >= _SAMPLES_PER_SALT)
        .collect()
    )
    if not hot_keys:
        return lookup_join(df, lookup_df, keys)
    salts_per_key = when(
        key_hash.isin([value for value, _ in hot_keys]), salt_count
    ).otherwise(1)
    return lookup_join(
        df.withColumn(
            "_salt", pmod(F.hash(monotonically_increasing_id()), salts_per_key)
        ),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), salts_per_key - 1))),
        [*keys, "_salt"],
    ).drop("_salt")


def flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` marking rows whose key is in `lookup_df`, which may have duplicates."""
    flagged_keys = lookup_df.select(*keys).distinct().withColumn(flag_column, lit(True))
    return lookup_join(df, flagged_keys, keys).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def filter_matching_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `lookup_df`."""
    return _splittable_join(df, lookup_df.select(*keys).distinct(), keys, "left_semi")


def filter_new_keys(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` (one per key) whose key is absent from the much larger `target`.

    The target is first filtered to the batch's keys. Spark does this at the scan if the batch is
    small, and otherwise after deduplicating keys, so a hot key's rows are never shuffled in full.
    """
    keys = list(keys)
    existing_keys = target.select(keys).distinct().join(batch, keys, "left_semi")
    return batch.join(existing_keys, keys, "left_anti")


def _splittable_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    for name in key_aliases.values():
        lookup_df = lookup_df.filter(col(name).isNotNull())
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df, join_conditions, how).drop(*key_aliases.values())
