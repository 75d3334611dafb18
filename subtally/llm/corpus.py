"""Input handling shared by all corpus operators.

- Rows with a null id are dropped.
- Rows with the same id are deduplicated, keeping the one with the lexicographically greatest text.
- Null text is treated as an empty string. Texts are never truncated.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from subtally.llm.spread import join_with_prefilter, materialize


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `base_dir`."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_column` for each id.

    If a check of the id column alone shows that ids are unique, the full rows are not shuffled.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.select(count(id_column) == count_distinct(id_column)).first()[0]:
        return df
    row_struct = struct("*")
    preferred_row = max_by(row_struct, struct(content_column, to_json(row_struct)))
    return materialize(df.groupBy(id_column).agg(preferred_row.alias("row"))).select(
        "row.*"
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return the unique `doc_id` and non-null `text` of each document."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `doc_id`, preserving all columns. Expects `docs` to
    have one row per id."""
    wrapped_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("doc"))
    excluded_ids = materialize(excluded_docs.select("doc_id").distinct())
    return join_with_prefilter(
        wrapped_docs, excluded_ids, "doc_id", "left_anti"
    ).select("doc.*")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of `text`, used as the grouping key for identical texts."""
    return unhex(sha2(text_or_empty(), 256))
