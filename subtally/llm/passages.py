"""Removes text windows that also occur in an earlier document, for any window type.

A `Matcher` selects anchors such that two equal windows always share an anchor. The steps are:

1. Group anchors by hash. The owner of an anchor found in several documents is its first occurrence.
2. Extract the text around each document's shared anchors as passages, one per contiguous span with
   the same owner. Text without a shared anchor cannot be a duplicate and is not shuffled to a search.
3. Group passages by owner, which co-locates equal windows, and compare their content with the matcher.
4. Split skewed owners that have too many passages for one search. The first occurrence of each
   window within a split is then compared individually across splits.

Hashes only determine what is compared and where. Removal is always based on the actual content.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from subtally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_byte_buffers,
    mix64,
    offsets_to_segment_ids,
    find_run_starts,
    iter_text_chunks,
    find_true_runs,
    valid_window_mask,
)
from subtally.llm.corpus import select_document_texts
from subtally.llm.spread import materialize, prefilter_by_key
from subtally.operators.joins import lookup_join
from subtally.session import task_count

_BUCKET_TEXT_BYTES = 4 << 20
_PASSAGE_WINDOWS = 1 << 14
_HOT_SAMPLE_HITS = 8
_MAX_HOT_ANCHORS = 1 << 20

# `key` holds the anchor hash before owner assignment and the owner id afterwards.
_ANCHOR_DTYPE = np.dtype(
    [("key", "<u4"), ("start", "<i4"), ("size", "<i4"), ("doc_id", "<i8")]
)
_OWNED_ANCHOR_DTYPE = np.dtype(
    [("key", "<i8"), ("start", "<i4"), ("size", "<i4"), ("doc_id", "<i8")]
)
_BUCKET_SCHEMA = "bucket int, records binary"


class Anchors(NamedTuple):
    """Each anchor's text row index, its hash, and the range of units covered by its windows."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Matcher(ABC):
    """Strategy for finding equal windows of `width` units, such as bytes or words. Each search
    processes about `search_units` units."""

    width: int
    search_units: int

    @abstractmethod
    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the units' byte offsets (ending with the total size) and the text bounds in units."""

    @abstractmethod
    def anchors(self, texts: pa.Array) -> Anchors:
        """Select anchors such that any two equal windows have anchors with equal hashes."""

    @abstractmethod
    def repeats(
        self, passages: pa.Array, doc_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the units that start a window also found in a passage with a smaller
        document id. `starts` holds each passage's offset within its document, in units.
        """

    def canonical(self, window: bytes) -> bytes:
        """Return the normalised window text used for equality comparison."""
        return window


def remove_duplicate_spans(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each document's `kept` bytes, `n_units`, `n_removed` and maximal removed `spans`."""
    texts = select_document_texts(docs).withColumn("text", col("text").cast("binary"))
    passages = materialize(_find_shared_passages(texts, matcher))
    search_results = materialize(
        _find_duplicate_spans(texts, _plan_searches(passages, matcher), matcher)
    )
    first_doc_id = F.min("doc_id").over(Window.partitionBy("window"))
    cross_split_duplicates = (
        search_results.filter(col("window").isNotNull())
        .withColumn("first_holder", first_doc_id)
        .filter(col("first_holder") < col("doc_id"))
    )
    spans = materialize(
        search_results.filter(col("window").isNull())
        .unionByName(cross_split_duplicates.drop("first_holder"))
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )

    def remove_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_remove_spans(chunk, matcher) for chunk in iter_text_chunks(batches))

    return texts.join(spans, "doc_id", "left").mapInArrow(
        remove_batch_spans,
        "doc_id long, kept binary, n_units long, n_removed long,"
        " spans array<struct<start: long, end: long>>",
    )


def _find_shared_passages(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Find passages around shared anchors (steps 1 and 2). Anchors are shuffled as packed records,
    many per row. Shared anchors are rare, so they use fewer buckets to keep more records per row.
    """
    spark = texts.sparkSession
    text_bytes = texts.select(F.sum(length("text"))).first()[0] or 0
    num_buckets = max(2 * task_count(spark), text_bytes // _BUCKET_TEXT_BYTES)
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(texts, matcher, text_bytes // num_buckets // 128)
    )

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 4 << 20):
            records, hashes = _build_anchor_records(chunk, matcher)
            is_hot, _ = _lookup_hot_anchors(hot_anchors.value, records["key"])
            hashes[is_hot] = mix64(records["doc_id"][is_hot])
            yield _bucket_records(records, hashes, num_buckets)

    def find_owners(bucket: pa.Table) -> pa.Table:
        owned_anchors = _assign_owners(
            _unpack_records(bucket, _ANCHOR_DTYPE), hot_anchors.value
        )
        return pa.Table.from_batches(
            [
                _bucket_records(
                    owned_anchors, mix64(owned_anchors["doc_id"]), num_buckets // 2
                )
            ]
        )

    def build_passages(bucket: pa.Table) -> pa.Table:
        return _anchors_to_passages(
            _unpack_records(bucket, _OWNED_ANCHOR_DTYPE), matcher.width
        )

    owned_anchors = _group_round_robin(
        texts.mapInArrow(bucket_anchors, _BUCKET_SCHEMA), "bucket"
    ).applyInArrow(find_owners, _BUCKET_SCHEMA)
    return _group_round_robin(owned_anchors, "bucket").applyInArrow(
        build_passages, "doc_id long, owner long, start long, end long"
    )


def _group_round_robin(df: DataFrame, group_id_col: str) -> GroupedData:
    """Assign similarly sized groups to partitions round-robin; hash partitioning would cause skew."""
    return df.repartitionById(task_count(df.sparkSession), group_id_col).groupBy(
        group_id_col
    )


def _find_hot_anchors(
    texts: DataFrame, matcher: Matcher, min_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of anchors in roughly `min_docs` or more documents, and their owners.

    With a preassigned owner, a hot anchor's occurrences need not be co-located, which avoids bucket
    skew. Hot anchors are detected from a sample; any that are missed are bucketed by hash as usual.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            records, _ = _build_anchor_records(chunk, matcher)
            yield pa.record_batch(
                {name: records[name].astype(np.int64) for name in ("key", "doc_id")}
            )

    hot_anchors = (
        texts.sample(_HOT_SAMPLE_HITS / max(min_docs, 2 * _HOT_SAMPLE_HITS), seed=0)
        .mapInArrow(extract_anchors, "key long, doc_id long")
        .groupBy("key")
        .agg(
            count("*").alias("hits"),
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("last"),
        )
        .filter((col("hits") >= _HOT_SAMPLE_HITS) & (col("owner") < col("last")))
        .orderBy(desc("hits"), "key")
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()
        .sort_by("key")
    )
    return (
        hot_anchors["key"].to_numpy().astype(np.uint32),
        hot_anchors["owner"].to_numpy(),
    )


def _lookup_hot_anchors(
    hot_anchors: tuple[np.ndarray, np.ndarray], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys that are hot, and the owners of those keys."""
    hot_keys, owners = hot_anchors
    if not len(hot_keys):
        return np.zeros(len(keys), bool), owners
    indices = np.searchsorted(hot_keys[:-1], keys)
    is_hot = hot_keys[indices] == keys
    return is_hot, owners[indices[is_hot]]


def _build_anchor_records(
    chunk: pa.RecordBatch, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor records and hashes. The low 32 bits are the key; the high 32 select the bucket."""
    anchors = matcher.anchors(chunk["text"])
    records = np.empty(len(anchors.row), _ANCHOR_DTYPE)
    records["key"], records["doc_id"] = (
        anchors.hash,
        chunk["doc_id"].to_numpy()[anchors.row],
    )
    records["start"], records["size"] = anchors.start, anchors.end - anchors.start
    return records, anchors.hash


def _bucket_records(
    records: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = ((hashes >> np.uint64(32)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = find_run_starts(bucket_ids[order])
    packed = to_binary_array(
        records.take(order), np.append(bucket_starts, len(order)) * records.itemsize
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]].astype(np.int32), "records": packed}
    )


def _unpack_records(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    return get_byte_buffers(bucket["records"].combine_chunks())[0].view(dtype)


def _assign_owners(
    records: np.ndarray, hot_anchors: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the anchors that are hot or occur in multiple documents, keyed by owner."""
    is_hot, hot_owners = _lookup_hot_anchors(hot_anchors, records["key"])
    order = np.argsort(records["key"])
    counts = np.diff(find_run_starts(records["key"][order]), append=len(order))
    duplicates = records.take(order[np.repeat(counts > 1, counts) & ~is_hot[order]])
    duplicates = duplicates.take(
        np.lexsort((duplicates["start"], duplicates["doc_id"], duplicates["key"]))
    )

    bounds = np.append(find_run_starts(duplicates["key"]), len(duplicates))
    first = duplicates[bounds[:-1]]
    last = duplicates[bounds[1:] - 1]
    anchor_ids = offsets_to_segment_ids(bounds)
    owners = mix64(first["doc_id"]).view(np.int64) ^ (
        first["start"] // _PASSAGE_WINDOWS
    )
    is_shared = (first["doc_id"] != last["doc_id"])[anchor_ids]
    owned_anchors = np.concatenate([duplicates[is_shared], records[is_hot]]).astype(
        _OWNED_ANCHOR_DTYPE
    )
    owned_anchors["key"] = np.concatenate([owners[anchor_ids[is_shared]], hot_owners])
    return owned_anchors


def _anchors_to_passages(anchors: np.ndarray, width: int) -> pa.Table:
    """Merge anchors into passages. Long spans are split with overlap so that no window is lost."""
    anchors = anchors.take(np.lexsort((anchors["key"], anchors["doc_id"])))
    group_starts = find_run_starts(anchors["doc_id"], anchors["key"])
    group_ids = offsets_to_segment_ids(np.append(group_starts, len(anchors)))
    group_ids, start, end = _merge_spans(
        group_ids, anchors["start"], anchors["start"] + anchors["size"]
    )
    passage_offsets = sizes_to_offsets((end - start - width) // _PASSAGE_WINDOWS + 1)
    span_ids = offsets_to_segment_ids(passage_offsets)
    start = (
        start[span_ids]
        + (np.arange(len(span_ids)) - passage_offsets[span_ids]) * _PASSAGE_WINDOWS
    )
    anchor_indices = group_starts[group_ids[span_ids]]
    return pa.table(
        {
            "doc_id": anchors["doc_id"][anchor_indices],
            "owner": anchors["key"][anchor_indices],
            "start": start,
            "end": np.minimum(end[span_ids], start + _PASSAGE_WINDOWS + width - 1),
        }
    )


def _plan_searches(passages: DataFrame, matcher: Matcher) -> DataFrame:
    """Assign each passage to a `search` group. Skewed owners are salted and flagged `is_split`."""
    total_units = F.sum(col("end") - col("start"))
    num_searches = (
        passages.select(total_units).first()[0] or 0
    ) // matcher.search_units + 1
    num_splits = ceil(total_units / (2 * matcher.search_units)).alias("parts")
    split_owners = materialize(
        passages.groupBy("owner").agg(num_splits).filter(col("parts") > 1)
    )
    salt = pmod(xxhash64("doc_id", "start"), col("parts"))
    return lookup_join(passages, split_owners, ["owner"]).withColumns(
        {
            "search": pmod(xxhash64("owner", salt), lit(num_searches)).cast("int"),
            "is_split": col("parts").isNotNull(),
        }
    )


def _find_duplicate_spans(
    texts: DataFrame, passages: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return duplicate spans (step 3), plus split owners' unresolved windows with `window` set."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            row_ids, (start, end, search_ids, is_split) = _flatten_struct_lists(
                chunk["passages"]
            )
            yield pa.record_batch(
                {
                    "search": search_ids,
                    "is_split": is_split,
                    "doc_id": chunk["doc_id"].take(row_ids),
                    "start": start,
                    "text": pa.array(
                        _extract_excerpts(chunk["text"], matcher, row_ids, start, end),
                        pa.binary(),
                    ),
                }
            )

    def compare_group(group: pa.Table) -> pa.Table:
        return _compare_passages(group.combine_chunks().to_batches()[0], matcher)

    passage_list = collect_list(struct("start", "end", "search", "is_split")).alias(
        "passages"
    )
    excerpts = (
        prefilter_by_key(texts, passages, "doc_id")
        .join(passages.groupBy("doc_id").agg(passage_list), "doc_id")
        .mapInArrow(
            extract_passages,
            "search int, is_split boolean, doc_id long, start long, text binary",
        )
    )
    schema = "doc_id long, start long, end long, window binary"
    return _group_round_robin(excerpts, "search").applyInArrow(compare_group, schema)


def _compare_passages(passages: pa.RecordBatch, matcher: Matcher) -> pa.Table:
    doc_ids = passages["doc_id"].to_numpy()
    passage_starts = passages["start"].to_numpy()
    _, bounds = matcher.units(passages["text"])
    row_ids = offsets_to_segment_ids(bounds)
    is_duplicate = matcher.repeats(passages["text"], doc_ids, passage_starts)
    run_starts, run_ends = find_true_runs(is_duplicate, bounds)

    is_split = passages["is_split"].to_numpy(zero_copy_only=False)[row_ids]
    unresolved = np.flatnonzero(
        is_split & ~is_duplicate & valid_window_mask(bounds, matcher.width)
    )
    local_starts = unresolved - bounds[row_ids[unresolved]]
    windows = _extract_excerpts(
        passages["text"],
        matcher,
        row_ids[unresolved],
        local_starts,
        local_starts + matcher.width,
    )

    start = np.concatenate([run_starts, unresolved])
    end = np.concatenate([run_ends - 1, unresolved]) + matcher.width
    shift = (passage_starts - bounds[:-1])[row_ids[start]]
    return pa.table(
        {
            "doc_id": doc_ids[row_ids[start]],
            "start": start + shift,
            "end": end + shift,
            "window": pa.array(
                [*[None] * len(run_starts), *map(matcher.canonical, windows)],
                pa.binary(),
            ),
        }
    )


def _remove_spans(chunk: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    data, offsets = get_byte_buffers(chunk["text"])
    units = matcher.units(chunk["text"])
    row_ids, (start, end) = _flatten_struct_lists(chunk["spans"])
    row_ids, start, end = _merge_spans(row_ids, start, end)
    byte_starts, byte_ends = _to_byte_ranges(units, offsets, row_ids, start, end)
    sizes = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    span_offsets = np.searchsorted(row_ids, np.arange(chunk.num_rows + 1))
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "kept": to_binary_array(
                retained_bytes,
                offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
            ),
            "n_units": np.diff(units[1]),
            "n_removed": np.diff(sizes_to_offsets(end - start)[span_offsets]),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
    )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    return (
        offsets_to_segment_ids(
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ),
        fields,
    )


def _merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans and merge overlapping or adjacent spans within each group."""
    start = np.sort(group_ids << 32 | start)
    end = np.sort(group_ids << 32 | end)
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = start[1:] > end[:-1]
    start = start[is_boundary[:-1]]
    end = end[is_boundary[1:]]
    return start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF


def _extract_excerpts(
    texts: pa.Array,
    matcher: Matcher,
    row_ids: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> list[bytes]:
    data, offsets = get_byte_buffers(texts)
    byte_starts, byte_ends = _to_byte_ranges(
        matcher.units(texts), offsets, row_ids, start, end
    )
    content = data.tobytes()
    return [content[a:b] for a, b in zip(byte_starts.tolist(), byte_ends.tolist())]


def _to_byte_ranges(
    units: tuple[np.ndarray, np.ndarray],
    offsets: np.ndarray,
    row_ids: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert unit ranges to byte ranges. A unit extends to the next unit or the end of its text."""
    unit_starts, bounds = units
    return unit_starts[bounds[row_ids] + start], np.minimum(
        unit_starts[bounds[row_ids] + end], offsets[row_ids + 1]
    )
