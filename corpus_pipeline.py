"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). Its output is written as Parquet to the cluster's shared
storage and read back by the next stage, so losing an executor recomputes at most part of one stage.
All stages except the last preserve the input schema. The `subtally.llm.corpus` conventions apply
throughout: rows with a null id are dropped, rows are deduplicated by id, null text is treated as
empty, extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from subtally.llm.corpus import read_table
from subtally.llm.decontamination import decontaminate
from subtally.llm.line_dedup import find_duplicate_lines, remove_lines
from subtally.llm.near_dedup import drop_near_duplicates
from subtally.llm.quality import filter_by_quality
from subtally.llm.queries import build_packing_manifest
from subtally.storage.scratch import passing_pins, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on `labels` flags as low quality or abusive."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute `n_chars`. Documents left blank by
    the removal are dropped."""
    updated_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_removed") == 0
    return (
        remove_lines(docs, find_duplicate_lines(docs))
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .select(when(is_unchanged, col("doc")).otherwise(updated_doc).alias("doc"))
        .select("doc.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item or a variant of one."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2,048-token sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the packing manifest. Each stage's intermediate
    tables are deleted as soon as its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with passing_pins(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs
