"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. Remaining documents whose sketches share an LSH band become
candidate pairs, and every match is verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    row_number,
    struct,
)

from subtally.llm.arrays import iter_text_chunks
from subtally.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    text_digest,
    exclude_documents,
)
from subtally.llm.linking import Similarity, cluster_near_duplicates
from subtally.llm.memory import map_batches
from subtally.llm.sketches import (
    compute_band_keys,
    hash_shingles,
    shingle_set,
    compute_similarity_sketches,
)
from subtally.llm.spread import (
    join_skewed,
    join_with_prefilter,
    materialize,
    prefilter_by_key,
)

_BAND_ROWS = 4


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` marks as `kept`, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, **options).filter(~col("kept"))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (the smallest id in its connected
    component) and `kept` (whether that id is its own).

    Documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    Shingles are distinct n-grams of `shingle_words` words, with ASCII letters lowercased; a shorter
    text forms a single shingle. The number of LSH bands is chosen so that a pair exactly at the
    threshold is missed with probability below `miss_rate`. There are no false positives.

    A text that is null or has no words has an empty set and matches nothing, not even its exact
    duplicates. Rows with a null id are dropped, duplicate ids count once, other columns are
    ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, shingle_words above 0"
        )
    texts = select_document_texts(docs)
    num_bands = math.ceil(math.log(miss_rate) / math.log(1 - threshold**_BAND_ROWS))
    sketches = materialize(_compute_sketches(texts, shingle_words, num_bands))
    non_empty = sketches.filter(col("n_shingles") > 0)
    originals = materialize(
        non_empty.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    exact_duplicates = materialize(
        join_skewed(non_empty.select("doc_id", "digest"), originals, "digest", "count")
        .filter(col("doc_id") != col("original"))
        .select("doc_id", "original")
    )
    members = non_empty.join(exact_duplicates, "doc_id", "left_anti").select(
        explode("bands").alias("bucket"),
        col("doc_id").alias("node"),
        _hint_struct(col("n_shingles"), col("n_shingles")),
    )
    similarity = _JaccardSimilarity(
        texts, shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    components = materialize(cluster_near_duplicates(members, similarity)).toDF(
        "doc_id", "component_id"
    )

    original_components = originals.join(
        components.toDF("original", "first"), "original", "left"
    ).select("original", "count", coalesce("first", "original").alias("component_id"))
    duplicate_components = join_skewed(
        exact_duplicates, original_components, "original", "count"
    ).select(*components.columns)
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(
        components.union(duplicate_components), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 4 << 20):
            shingles, offsets = hash_shingles(chunk["text"], shingle_words)
            band_keys = compute_band_keys(
                compute_similarity_sketches(shingles, offsets, num_bands * _BAND_ROWS),
                num_bands,
            )
            band_offsets = np.arange(chunk.num_rows + 1, dtype=np.int32) * num_bands
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": chunk["digest"],
                    "n_shingles": np.diff(offsets),
                    "bands": pa.ListArray.from_arrays(band_offsets, band_keys.ravel()),
                }
            )

    schema = "doc_id long, digest binary, n_shingles long, bands array<long>"
    return map_batches(
        texts.withColumn("digest", text_digest()), sketch_batches, schema
    )


def _hint_struct(size: Column, max_overlap: Column) -> Column:
    return struct(size.alias("size"), max_overlap.alias("most_shared")).alias("hint")


def _meets_jaccard_threshold(threshold: Fraction, overlap, size_a, size_b):
    """Return whether sets with the given sizes and overlap meet `threshold`. Accepts numbers or columns."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class _JaccardSimilarity(Similarity):
    texts: DataFrame
    shingle_words: int
    threshold: Fraction

    def may_link(self, hint_a: Column, hint_b: Column) -> Column:
        max_overlap = least(hint_a["most_shared"], hint_b["most_shared"])
        return _meets_jaccard_threshold(
            self.threshold, max_overlap, hint_a["size"], hint_b["size"]
        )

    def texts_of(self, nodes: DataFrame) -> DataFrame:
        texts = self.texts.select(
            col("doc_id").alias("node"), col("text").cast("binary")
        )
        return join_with_prefilter(texts, nodes.select("node").distinct(), "node")

    def links(self, pairs: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        threshold = self.threshold

        def is_linked(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
            a = shingle_set(text_a.as_py(), shingle_words)
            b = shingle_set(text_b.as_py(), shingle_words)
            return _meets_jaccard_threshold(threshold, len(a & b), len(a), len(b))

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                match_mask = pa.array(
                    map(is_linked, batch["text_a"], batch["text_b"]), pa.bool_()
                )
                yield batch.select(["a", "b"]).filter(match_mask)

        return map_batches(pairs, verify_batches, "a long, b long")

    def rebucketed(self, members: DataFrame) -> DataFrame:
        """Rebucket members left unresolved by the pivot pass using an exact prefix filter (Xiao et al.,
        "Efficient similarity joins for near duplicate detection", 2008). This prunes documents that
        collide in LSH buckets because they share a long passage but are not near duplicates.

        With shingles sorted rarest first, the overlap of two sets is bounded by the shorter suffix
        starting at their first common shingle. A document is bucketed only under shingles whose
        suffix is long enough to match the smallest set containing that shingle.
        """
        nodes = members.select("node", "group").distinct()
        shingle_sets = materialize(self._hashed(self.texts_of(members)))
        postings = shingle_sets.select(
            "node", "size", explode("shingles").alias("bucket")
        )
        shared_shingles = materialize(
            postings.groupBy("bucket")
            .agg(count("*").alias("count"), F.min("size").alias("least_size"))
            .filter(col("count") > 1)
        )
        suffix_length = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "bucket")
        )
        return (
            join_skewed(
                prefilter_by_key(postings, shared_shingles, "bucket"),
                shared_shingles,
                "bucket",
                "count",
            )
            .withColumn("left", suffix_length.cast("long"))
            .filter(
                _meets_jaccard_threshold(
                    self.threshold,
                    col("left"),
                    col("size"),
                    greatest("least_size", "left"),
                )
            )
            .join(nodes, "node")
            .select("bucket", "node", _hint_struct(col("size"), col("left")), "group")
        )

    def _hashed(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                hashes, offsets = hash_shingles(chunk["text"], shingle_words)
                shingle_sets = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), hashes.view(np.int64)
                )
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "size": np.diff(offsets),
                        "shingles": shingle_sets,
                    }
                )

        return map_batches(
            texts, hash_batches, "node long, size long, shingles array<long>"
        )
