"""Test the built-in queries against their reference SQL on sample tables, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from subtally.llm import queries, queries_sql
from tests.support import collect_sorted

TABLES = ("documents", "embeddings", "labels", "benchmark")
STATEMENTS = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_words: queries_sql.WORD_DEDUP_SQL,
    queries.repeated_bytes: queries_sql.BYTE_DEDUP_SQL,
}
PIECE_COLUMNS = "doc_id start length ids_crc32 doc_tokens sequence_id offset"
COLUMNS = {
    corpus_pipeline.run: PIECE_COLUMNS,
    queries.secret_scan: "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    queries.near_duplicates: "doc_id n_shingles component_id kept:boolean",
    queries.balanced_shards: "doc_id size text_crc32 law:string shard:int slot grown_shard:int",
    queries.benchmark_contamination: "doc_id contaminated:boolean n_items matched_share:double",
    queries.quality_scores: "doc_id quality_score:double toxic_score:double keep:boolean",
    queries.repeated_bytes: "doc_id n_bytes n_removed n_spans kept_sha256:string",
    queries.repeated_words: "doc_id n_words n_removed kept_sha256:string",
    queries.deduplicated_lines: "doc_id n_lines n_removed text:string",
    queries.nearest_embeddings: "query_id rank:int vec_id score:double",
    queries.sequence_packing: PIECE_COLUMNS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    actual = query(spark, sample_dir)
    expected = connection.sql(STATEMENTS[query]).to_arrow_table()
    assert actual.columns == expected.column_names
    assert collect_sorted(actual) == collect_sorted(expected)


@pytest.fixture(scope="module")
def empty_results(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")

    def run_query(query) -> tuple:
        result = query(spark.newSession(), str(data_dir))
        return result.dtypes, result.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in COLUMNS}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(empty_results, query):
    dtypes, rows = empty_results[query].result()
    assert (
        " ".join(f"{name}:{dtype}".removesuffix(":bigint") for name, dtype in dtypes)
        == COLUMNS[query]
    )
    assert rows == []
