import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from subtally.llm.corpus import read_table
from subtally.llm.cotraining import FEATURE_DTYPE, co_train
from subtally.llm.quality import score_quality
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_text,
    add_dirty_data,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_scores_are_accurate_and_calibrated_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scored = score_quality(docs, labels.where(~is_held_out)).join(
        labels.where(is_held_out), "doc_id"
    )
    rows = scored.toPandas()
    is_clean = (rows.quality == 1) & (rows.toxic == 0)
    assert ((rows.quality_score > 0.5) == rows.quality).mean() > 0.97
    assert abs(rows.quality_score.mean() - rows.quality.mean()) < 0.03
    assert ((rows.toxic_score > 0.5) == rows.toxic).mean() > 0.92
    assert rows.keep[is_clean].mean() > 0.98 and rows.keep[~is_clean].mean() < 0.3


def test_learns_hundreds_of_toxic_terms(spark):
    # Each odd-numbered document contains one of 300 synthetic toxic terms.
    texts = [
        f"{generate_text(n, 12)} {'insult' if n % 2 else 'praise'}{n // 2 % 300}"
        for n in range(27_600)
    ]
    labels = spark.createDataFrame(
        [(n, 1, n % 2) for n in range(27_000)], LABELS_SCHEMA
    )
    scores = score_quality(make_documents(spark, texts), labels)
    held_out = collect_by_id(scores.where(col("doc_id") >= 27_000))
    rejected_ids = {n for n, row in held_out.items() if not row.keep}
    assert all(n % 2 for n in rejected_ids) and len(rejected_ids) >= 285


def test_co_training_learns_features_absent_from_labelled_data(spark):
    """Each view one-hot encodes one of four features, with even indices for good documents. Labels cover only
    features 0 and 1, so documents with 2 or 3 in both views can only be learnt via unlabelled mixed examples.
    """

    def make_examples(
        first_id: int, count: int, content_base: int, metadata_base: int
    ) -> pa.Table:
        label = np.arange(count) % 2 == 0
        one_hot = [
            np.eye(4, dtype=FEATURE_DTYPE)[base + ~label]
            for base in (content_base, metadata_base)
        ]
        views = [[row.tobytes() for row in view] for view in one_hot]
        columns = [
            np.arange(count) + first_id,
            *views,
            label,
            np.arange(count) % 5 == 0,
        ]
        return pa.table(columns, ["doc_id", "content", "metadata", "label", "held_out"])

    labelled = make_examples(0, 400, 0, 0)
    test_batch = make_examples(2000, 10, 2, 2).to_batches()[0]
    pool = pa.concat_tables(
        [labelled, make_examples(400, 400, 0, 2), make_examples(800, 400, 2, 0)]
    )
    features = spark.createDataFrame(pool.select(["doc_id", "content", "metadata"]))
    baseline = co_train(features, labelled, rounds=0, per_round=200, confidence=0.9)
    co_trained = co_train(features, labelled, rounds=2, per_round=200, confidence=0.9)
    assert np.allclose(baseline.probability(test_batch), 0.5, atol=0.05)
    assert np.allclose(
        co_trained.probability(test_batch), test_batch["label"].to_pylist(), atol=0.05
    )
    assert all(co_trained.pseudo_labels)


def test_scoring_handles_dirty_documents_and_labels(spark):
    # Odd-numbered documents contain synthetic low-quality text.
    texts = [
        generate_text(n, 60).replace(" ", "### ") if n % 2 else generate_text(n, 60)
        for n in range(60)
    ]
    texts += [None, "", generate_text(0, 100_000)]
    labels = [(n, 1 - n % 2, 0) for n in range(40)] * 2
    labels += [(40, 0, 0), (40, 1, 0), (41, None, None), (None, 1, 1), (999, 0, 1)]
    docs = add_dirty_data(make_documents(spark, texts)).withColumn(
        "source", lit(None).cast("string")
    )
    scores = collect_by_id(
        score_quality(
            docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_labelled=30
        )
    )
    assert {n for n, row in scores.items() if not row.keep} == set(range(1, 60, 2))
    assert len(scores) == len(texts) and {
        row.toxic_score for row in scores.values()
    } == {None}


def test_keeps_all_documents_when_labels_are_empty(spark):
    scores = score_quality(
        make_documents(spark, ["a", None]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_by_id(scores) == {n: (n, None, None, True) for n in range(2)}
