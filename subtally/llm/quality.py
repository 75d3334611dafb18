"""Scores document quality by co-training on a small labelled set.

One classifier uses text features: word shapes, repetition, and terms associated with defects in the
labelled documents. The other uses only metadata such as source, language and length. A separate
model is trained for each labelled defect, such as low quality or toxicity.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    floor,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from subtally.llm.arrays import to_binary_array, iter_text_chunks
from subtally.llm.corpus import deduplicate_by_id, text_or_empty, exclude_documents
from subtally.llm.cotraining import FEATURE_DTYPE, CoTrainedModel, co_train
from subtally.llm.memory import map_batches, release_memory
from subtally.llm.quality_features import (
    Cues,
    extract_content_features,
    extract_distinct_terms,
    extract_metadata_features,
)
from subtally.llm.spread import materialize

# Maps each label column to the value that indicates a defect.
DEFECT_LABELS = {"quality": 0, "toxic": 1}
METADATA_COLUMNS = ("source", "lang", "n_chars")

_DEDICATED_COLUMNS = 64
_SHARED_COLUMNS = 64
_MIN_CUE_CHI_SQUARE = 20
_HOLDOUT_INTERVAL = 5


def filter_by_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the documents that `score_quality` marks as `keep`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, score_quality(docs, labels, **options).filter(~col("keep"))
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    defect_labels: Mapping[str, int] = DEFECT_LABELS,
    metadata: Sequence[str] = METADATA_COLUMNS,
    max_labelled: int = 20_000,
    rounds: int = 3,
    per_round: int = 200,
    confidence: float = 0.98,
) -> DataFrame:
    """Score each document. For each column in `defect_labels`, `<column>_score` is the probability
    that the label is 1. `keep` is true unless any defect has a probability above 0.5.

    `labels` contains `doc_id` and the 0/1 columns named in `defect_labels`. Training uses at most
    `max_labelled` labelled documents, sampled by id hash, with 20% held out for calibration. All
    other documents are candidates for pseudo-labels; see `co_train`. Every term significantly
    associated with a defect in the training set is used, with no cap on the number of terms.

    Null or conflicting labels and labels for unknown documents are ignored. A defect without both
    positive and negative labels gets a null score and rejects nothing. Null text is treated as empty
    and null metadata as its own category. Metadata columns missing from `docs` are skipped. Rows
    with a null id are dropped, ids are deduplicated, and empty input returns no rows.
    """
    metadata = [name for name in metadata if name in docs.columns]
    metadata_hashes = array(
        lit(0).cast("long"), *(_hash_metadata_value(docs, name) for name in metadata)
    )
    docs = deduplicate_by_id(docs.select("doc_id", "text", *metadata)).select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        metadata_hashes.alias("facts"),
    )
    sample = broadcast(
        _sample_labelled_documents(docs, labels, list(defect_labels), max_labelled)
    )
    cues = _select_cue_terms(
        docs.drop("facts").join(sample.filter(~col("held_out")), "doc_id"),
        defect_labels,
    )
    features = materialize(_extract_features(docs, cues))
    models: dict[str, CoTrainedModel] = {}
    for name in defect_labels:
        known_labels = sample.select(
            "doc_id", col(name).alias("label"), "held_out"
        ).dropna()
        examples = features.join(known_labels, "doc_id").toArrow().sort_by("doc_id")
        if len(examples["label"].unique()) == 2 and not all(
            examples["held_out"].to_numpy()
        ):
            models[name] = co_train(features, examples, rounds, per_round, confidence)
        # Arrow would otherwise retain the examples' memory for the lifetime of the application.
        del examples
        release_memory()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {"doc_id": batch["doc_id"]}
            keep = np.ones(batch.num_rows, bool)
            for name, defect_value in defect_labels.items():
                columns[f"{name}_score"] = pa.nulls(batch.num_rows, pa.float64())
                if name in models:
                    columns[f"{name}_score"] = probability = models[name].probability(
                        batch
                    )
                    keep &= np.abs(probability - defect_value) >= 0.5
            yield pa.record_batch({**columns, "keep": keep})

    score_fields = "".join(f"`{name}_score` double, " for name in defect_labels)
    return map_batches(
        features, score_batches, f"doc_id long, {score_fields}keep boolean"
    )


def _hash_metadata_value(docs: DataFrame, col_name: str) -> Column:
    """Hash a metadata value, binning numeric values by floor(log2) first."""
    is_numeric = isinstance(docs.schema[col_name].dataType, NumericType)
    return xxhash64(
        lit(col_name), floor(log2(col_name)) if is_numeric else col(col_name)
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_cols: list[str], sample_size: int
) -> DataFrame:
    consistent_labels = [
        when(F.min(name) == F.max(name), F.min(name).cast("boolean")).alias(name)
        for name in label_cols
    ]
    valid_labels = materialize(
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(*consistent_labels)
        .dropna(how="all", subset=label_cols)
        .join(docs, "doc_id", "left_semi")
    )
    # Prefilter by hash; otherwise every task would send its own top `sample_size` rows.
    sample_key = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sample = (
        valid_labels.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "doc_id")
        .limit(sample_size)
        .toArrow()
    )
    held_out = pa.array(np.arange(1, sample.num_rows + 1) % _HOLDOUT_INTERVAL == 0)
    return docs.sparkSession.createDataFrame(sample.append_column("held_out", held_out))


def _select_cue_terms(
    labelled_docs: DataFrame, defect_labels: Mapping[str, int]
) -> list[Cues]:
    """Select all terms positively associated with each defect, using a chi-square threshold."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            row_ids, terms = extract_distinct_terms(chunk["text"])
            yield chunk.select(list(defect_labels)).take(row_ids).append_column(
                "term", pa.array(terms)
            )

    count_exprs = [
        count_if(col(name) == (bool(defect_value) == is_defective))
        .cast("double")
        .alias(f"{name}_{suffix}")
        for name, defect_value in defect_labels.items()
        for suffix, is_defective in (("flawed", True), ("sound", False))
    ]
    totals = labelled_docs.agg(*count_exprs).first()
    schema = "".join(f"`{name}` boolean, " for name in defect_labels) + "term long"
    term_counts = materialize(
        map_batches(labelled_docs, extract_terms, schema)
        .groupBy("term")
        .agg(*count_exprs)
    )
    cues = []
    for name in defect_labels:
        num_defective = col(f"{name}_flawed")
        num_clean = col(f"{name}_sound")
        total_defective = totals[f"{name}_flawed"]
        total_clean = totals[f"{name}_sound"]
        total = total_defective + total_clean
        association = num_defective * total_clean - num_clean * total_defective
        marginal_product = (
            (num_defective + num_clean)
            * (total - num_defective - num_clean)
            * total_defective
            * total_clean
        )
        chi_square = try_divide(total * association * association, marginal_product)
        significant_terms = term_counts.filter(
            (association > 0)
            & (num_defective > 2)
            & (chi_square >= _MIN_CUE_CHI_SQUARE)
        )
        cue_terms = significant_terms.select(
            "term",
            chi_square.alias("clarity"),
            (num_defective / (num_defective + num_clean)).alias("purity"),
        )
        cue_terms = cue_terms.toArrow().sort_by(
            [("clarity", "descending"), ("term", "ascending")]
        )
        cues.append(
            Cues(
                cue_terms["term"].to_numpy(),
                _assign_cue_columns(cue_terms["purity"].to_numpy()),
            )
        )
    return cues


def _assign_cue_columns(purity: np.ndarray) -> np.ndarray:
    """Assign a feature column to each term, given terms in descending chi-square order.

    `purity` is the fraction of documents containing each term that are defective. The top terms get
    dedicated columns; the rest share a fixed number to limit dimensionality. Shared columns group
    terms by purity, so a rare but reliable term does not get the same weight as a weak one.
    """
    columns = np.arange(len(purity))
    overflow_indices = _DEDICATED_COLUMNS + np.argsort(
        purity[_DEDICATED_COLUMNS:], kind="stable"
    )
    if len(overflow_indices) > _SHARED_COLUMNS:
        columns[overflow_indices] = _DEDICATED_COLUMNS + np.arange(
            len(overflow_indices)
        ) * _SHARED_COLUMNS // len(overflow_indices)
    return columns


def _extract_features(docs: DataFrame, cues: Sequence[Cues]) -> DataFrame:
    def pack_rows(matrix: np.ndarray) -> pa.Array:
        values = matrix.astype(FEATURE_DTYPE).ravel()
        return to_binary_array(
            values, np.arange(len(matrix) + 1) * matrix.shape[1] * values.itemsize
        )

    def extract_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 4 << 20):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "content": pack_rows(extract_content_features(chunk["text"], cues)),
                    "metadata": pack_rows(extract_metadata_features(chunk["facts"])),
                }
            )

    return map_batches(
        docs, extract_batch_features, "doc_id long, content binary, metadata binary"
    )
