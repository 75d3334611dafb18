"""Detect benchmark items in documents, including variants with different numbers, names or units.

Both sides are converted to templates, and sliding windows of the templates are joined on their hash.
Aligned windows are then checked slot by slot: a real variant of a question substitutes each value
consistently throughout, and maps distinct names to distinct names.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    flatten,
    least,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from subtally.llm.arrays import (
    sizes_to_offsets,
    iter_text_chunks,
    valid_window_mask,
    hash_windows,
)
from subtally.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    text_or_empty,
    exclude_documents,
)
from subtally.llm.memory import map_batches
from subtally.llm.spread import bit_mask, materialize
from subtally.llm.templates import WordKind, Templates, extract_templates

_BLOOM_FILTER_WORDS = 1 << 20
_WINDOW_SCHEMA = (
    "hash long, start long, words array<long>, kinds array<byte>, n_words long"
)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents that `find_contamination` does not flag, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, find_contamination(docs, benchmark, **options))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 8,
    min_matched_words: int = 13,
    min_item_words: int = 5,
    max_conflict_share: float = 0.2,
) -> DataFrame:
    """Return one row per `doc_id` and `item_id` that match on at least `min_matched_words` words, or on
    all of a shorter item, with `matched_words`, `item_words` and the number of `changed_slots`.

    A word matches if it lies in a window of `window_words` that also occurs in the document, ignoring
    case and punctuation. Slots may differ if at most `max_conflict_share` of the substitutions in that
    alignment conflict. In that case, a window that is mostly slots is extended until it has half a
    window of literal words or covers the whole item. An item with no literal words has no wording to
    identify a variant by, so only exact copies match. An item shorter than a window is matched in
    full, and one under `min_item_words` is skipped as too common.

    Null and empty texts match nothing, and long texts are searched in full. Documents without an id
    are dropped and duplicate ids count once; every distinct item counts, regardless of its id. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    items = benchmark.select(
        "item_id", make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    item_key = struct("item_id", xxhash64("text").alias("version"))
    item_windows = materialize(
        _build_item_windows(
            items.select(item_key, "text"), window_words, min_item_words
        )
    )
    texts = select_document_texts(docs).withColumn("text", make_valid_utf8("text"))
    doc_windows = _build_document_windows(texts, item_windows)

    substitutions = arrays_zip(
        item_windows["kinds"].alias("kind"),
        item_windows["words"].alias("old"),
        doc_windows["words"].alias("new"),
    )
    matches = doc_windows.join(item_windows, "hash").select(
        doc_windows["id"].alias("doc_id"),
        item_windows["id"].alias("item"),
        item_windows["n_words"].alias("item_words"),
        (doc_windows["start"] - item_windows["start"]).alias("shift"),
        sequence(
            item_windows["start"],
            item_windows["start"] + size(item_windows["words"]) - 1,
        ).alias("places"),
        F.filter(substitutions, lambda sub: sub.kind != int(WordKind.LITERAL)).alias(
            "fills"
        ),
        (doc_windows["words"] == item_windows["words"]).alias("is_verbatim"),
    )
    alignments = (
        matches.repartition("doc_id")
        .groupBy("doc_id", "item", "item_words", "shift")
        .agg(
            _array_union_agg(col("places")).alias("places"),
            _array_union_agg(when(col("is_verbatim"), col("places"))).alias(
                "verbatim_places"
            ),
            _array_union_agg(col("fills")).alias("fills"),
        )
    )
    is_consistent = _count_conflicts(col("fills")) <= max_conflict_share * size("fills")
    matched_positions = when(is_consistent, col("places")).otherwise(
        col("verbatim_places")
    )
    changed_slots = when(
        is_consistent, F.filter("fills", lambda sub: sub.old != sub.new)
    )
    return (
        alignments.groupBy("doc_id", "item", "item_words")
        .agg(
            size(_array_union_agg(matched_positions)).alias("matched_words"),
            size(_array_union_agg(changed_slots)).alias("changed_slots"),
        )
        .filter(col("matched_words") >= least("item_words", lit(min_matched_words)))
        .select(
            "doc_id", "item.item_id", "matched_words", "item_words", "changed_slots"
        )
    )


def _array_union_agg(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def _count_conflicts(substitutions: Column) -> Column:
    """Count substitutions that remap an already mapped value or map different names to the same name."""
    names = F.filter(substitutions, lambda sub: sub.kind == int(WordKind.NAME))
    return sum(
        size(values) - size(array_distinct(values))
        for values in (substitutions.old, names.new)
    )


def _build_item_windows(
    items: DataFrame, window_words: int, min_item_words: int
) -> DataFrame:
    """Return each item window keyed by the hash of its words and by the hash of its template.
    Template windows that are mostly slots are extended first."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            templates = extract_templates(chunk["text"])
            sizes = np.diff(templates.bounds)
            widths = np.where(
                sizes >= max(min_item_words, 1), np.minimum(sizes, window_words), 0
            )
            slots_before = sizes_to_offsets(templates.kinds != WordKind.LITERAL)
            canonical = templates.canonical()
            for width in np.unique(widths[widths > 0]).tolist():
                is_valid = valid_window_mask(templates.bounds, width) & np.repeat(
                    widths == width, sizes
                )
                positions = np.flatnonzero(is_valid)
                yield _to_window_batch(
                    chunk,
                    templates,
                    hash_windows(templates.words, width),
                    positions,
                    width,
                )
                slot_counts = slots_before[positions + width] - slots_before[positions]
                starts, lengths = _extend_windows(
                    templates, positions[slot_counts > 0], width
                )
                for length in np.unique(lengths).tolist():
                    hashes = hash_windows(canonical, length)
                    yield _to_window_batch(
                        chunk, templates, hashes, starts[lengths == length], length
                    )

    return map_batches(
        items, extract_windows, f"id {items.dtypes[0][1]}, {_WINDOW_SCHEMA}"
    )


def _extend_windows(
    templates: Templates, positions: np.ndarray, width: int
) -> np.ndarray:
    """Extend the windows at `positions` to contain `width` / 2 literal words, and return their distinct
    starts and lengths. Each is extended once forwards and once backwards, continuing in the opposite
    direction if it reaches a text boundary."""
    is_literal = templates.kinds == WordKind.LITERAL
    literal_positions = np.flatnonzero(is_literal)
    literals_before = sizes_to_offsets(is_literal)
    row = np.searchsorted(templates.bounds, positions, "right") - 1
    text_start, text_end, min_literals = (
        templates.bounds[row],
        templates.bounds[row + 1],
        (width + 1) // 2,
    )
    n_literals = literals_before[text_end] - literals_before[text_start]
    spans = [
        np.stack([text_start, text_end - text_start])[
            :, (n_literals > 0) & (n_literals < min_literals)
        ]
    ]

    positions, text_start, text_end = (
        values[n_literals >= min_literals]
        for values in (positions, text_start, text_end)
    )
    for first_literal in (
        literals_before[positions],
        literals_before[positions + width] - min_literals,
    ):
        first_literal = np.clip(
            first_literal,
            literals_before[text_start],
            literals_before[text_end] - min_literals,
        )
        start = np.minimum(positions, literal_positions[first_literal])
        end = np.maximum(
            positions + width, literal_positions[first_literal + min_literals - 1] + 1
        )
        spans.append(np.stack([start, end - start]))
    return np.unique(np.hstack(spans), axis=1)


def _build_document_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass a Bloom filter of `item_windows`. The filter is fixed at
    8 MiB regardless of benchmark size, and drops nearly all windows before the shuffle.
    """
    hash_col = col("hash")
    bits = bit_or(bit_mask(hash_col).bitwiseOR(bit_mask(shiftright(hash_col, 6))))
    word_index = shiftright(hash_col, 12).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bloom_entries = item_windows.groupBy(word_index, size("words")).agg(bits).toArrow()
    word_indices, widths, bits = (column.to_numpy() for column in bloom_entries.columns)
    bloom = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    np.bitwise_or.at(bloom, word_indices, bits)
    bloom, widths = (
        texts.sparkSession.sparkContext.broadcast(bloom),
        np.unique(widths).tolist(),
    )

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        signed = hashes.view(np.int64)
        probe_bits = 1 << (signed & 63) | 1 << (signed >> 6 & 63)
        return (
            bloom.value[signed >> 12 & _BLOOM_FILTER_WORDS - 1] & probe_bits
            == probe_bits
        )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 2 << 20):
            templates = extract_templates(chunk["text"])
            canonical = templates.canonical()
            for width in widths:
                exact_hash = hash_windows(templates.words, width)
                template_hash = hash_windows(canonical, width)
                is_valid = valid_window_mask(templates.bounds, width)[: len(exact_hash)]
                for hashes, mask in (
                    (exact_hash, is_valid),
                    (template_hash, is_valid & (template_hash != exact_hash)),
                ):
                    yield _to_window_batch(
                        chunk,
                        templates,
                        hashes,
                        np.flatnonzero(mask & might_contain(hashes)),
                        width,
                    )

    return map_batches(texts, extract_windows, f"id long, {_WINDOW_SCHEMA}")


def _to_window_batch(
    chunk: pa.RecordBatch,
    templates: Templates,
    hashes: np.ndarray,
    positions: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    row = np.searchsorted(templates.bounds, positions, "right") - 1
    word_indices = (positions[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(positions) + 1, dtype=np.int32) * width
    return pa.record_batch(
        {
            "id": chunk.column(0).take(row),
            "hash": hashes[positions].view(np.int64),
            "start": positions - templates.bounds[row],
            "words": pa.ListArray.from_arrays(
                offsets, templates.words[word_indices].view(np.int64)
            ),
            "kinds": pa.ListArray.from_arrays(offsets, templates.kinds[word_indices]),
            "n_words": np.diff(templates.bounds)[row],
        }
    )
