"""Tests for the corpus pipeline. The low-quality text, toxic text and benchmark item are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from subtally.llm.spread import materialize
from subtally.storage.scratch import passing_pins
from tests.llm.support import (
    collect_by_id,
    make_documents,
    replace_words,
    generate_text,
    add_dirty_data,
)

FOOTER = "All rights reserved 2024"
ITEM = generate_text(1, 25)


@pytest.fixture(scope="module")
def texts() -> dict:
    clean = {n: f"{generate_text(100 + n, 80)}\n{FOOTER}" for n in range(60)}
    low_quality = {
        n: generate_text(100 + n, 80).replace(" ", "%%% ") for n in range(60, 80)
    }
    toxic = {
        n: replace_words(generate_text(100 + n, 80), 9, mark="nincompoop")
        for n in range(80, 100)
    }
    return {
        **clean,
        **low_quality,
        **toxic,
        100: clean[5],
        101: clean[6].replace(" ", "\n", 40),
        102: f"{generate_text(2, 50)} {ITEM} {generate_text(3, 50)}",
        103: None,
        104: "",
        105: generate_text(4, 20_000),
    }


def test_each_stage_removes_expected_documents_and_preserves_schema(
    spark, tmp_path, texts
):
    labels = [(n, int(not 60 <= n < 80), int(n >= 80)) for n in range(100) if n % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = add_dirty_data(make_documents(spark, texts)).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    expected_removals = [set(range(60, 100)), {100}, {101}, {102}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, expected_removals):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows, remaining_ids = collect_by_id(docs), remaining_ids - removed_ids
        assert (set(rows), docs.dtypes) == (remaining_ids, input_dtypes), name

    assert [rows[n].text for n in (0, 1, 103, 104)] == [
        texts[0],
        generate_text(101, 80),
        None,
        "",
    ]
    assert all(
        row.n_chars == len(row.text) and row.keep == "keep"
        for row in rows.values()
        if row.text
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {piece.doc_id for piece in pieces.collect()} == remaining_ids


def test_line_dedup_stage_cleans_up_intermediate_tables(spark, texts):
    with passing_pins(spark):
        docs = materialize(
            make_documents(spark, [texts[0], replace_words(texts[0], 3), texts[1]])
        )
        input_dir = Path(docs.inputFiles()[0].removeprefix("file:")).parent
        deduplicated = corpus_pipeline.dedup_lines(spark, docs, "")
        table_dirs = set(input_dir.parent.iterdir()) - {input_dir}
        table_columns = sorted(
            spark.read.parquet(str(table_dir)).columns for table_dir in table_dirs
        )
        assert table_columns == [["doc_id", "gone"], ["doc_id", "line_no"]]
        assert set(collect_by_id(deduplicated)) == {0, 2}
