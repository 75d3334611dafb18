"""Predefined queries that run the corpus operators on the tables in a directory.

Each takes (spark, sf_dir). If an operator's output is large or sensitive, the query returns counts
and digests instead, which can be used to compare runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from subtally.llm.corpus import read_table
from subtally.llm.decontamination import find_contamination
from subtally.llm.line_dedup import find_duplicate_lines, remove_lines
from subtally.llm.near_dedup import find_near_duplicate_groups
from subtally.llm.neighbours import build_index, find_nearest_neighbours
from subtally.llm.packing import pack_pieces, tokenize_into_pieces
from subtally.llm.quality import score_quality
from subtally.llm.secrets import BASE_RULES, DEFAULT_RULES, find_secrets
from subtally.llm.sharding import assign_shards
from subtally.llm.substring_dedup import remove_repeated_words
from subtally.llm.suffix_dedup import remove_repeated_bytes

SHARDS = 24
QUERY_SAMPLE_INTERVAL = 100
TOKENIZER_FILE = "byte_bpe_50k.json"


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's finding count per base rule, a digest of those findings' positions, and
    the `spans` of all rules' findings as `kind:start:end`. Secret values are not included.
    """
    docs = read_table(spark, sf_dir, "documents")
    rule_no = array_position(lit([rule.kind for rule in DEFAULT_RULES]), col("kind"))
    finding = struct("start", rule_no.alias("rule_no"), "kind", "end")
    findings_by_doc = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(collect_list(finding).alias("findings"))
    )
    findings = sort_array(coalesce("findings", array()))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda f: f.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda f: concat_ws(":", f.kind, f.start, f.end)), ","
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return (
        _distinct_doc_ids(docs)
        .join(findings_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(
                size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
            format_spans(findings).alias("spans"),
        )
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a manifest of 24 shards balanced by byte size, with identical texts in the same shard.

    `grown_shard` is null because size-based assignment is recomputed when a shard is added.
    """
    return assign_shards(read_table(spark, sf_dir, "documents"), shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's `contaminated` flag, the number of benchmark items it matches, and the
    largest fraction of any item's words that it matches."""
    docs = read_table(spark, sf_dir, "documents")
    matches = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    max_overlap = F.max(col("matched_words") / col("item_words"))
    doc_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), max_overlap.alias("matched_share")
    )
    return (
        _distinct_doc_ids(docs)
        .join(doc_stats, "doc_id", "left")
        .fillna(0)
        .select(
            "doc_id",
            (col("n_items") > 0).alias("contaminated"),
            "n_items",
            "matched_share",
        )
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and its `keep` flag."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(docs, read_table(spark, sf_dir, "labels"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and return per-document removal
    counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in earlier documents, and return per-document removal counts
    and a digest of the remaining words joined by single spaces."""
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines removed, plus line counts."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    n_newlines = octet_length("doc.text") - octet_length(replace("doc.text", lit("\n")))
    n_lines = coalesce(n_newlines + 1, lit(0)).cast("long")
    return remove_lines(docs, find_duplicate_lines(docs)).select(
        "doc.doc_id", n_lines.alias("n_lines"), "n_removed", "text"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, excluding self, of each vector with an id divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(build_index(vectors), queries)


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `build_packing_manifest` on all documents."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of
    its token ids. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def _distinct_doc_ids(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long")).dropna().distinct()
