"""Remove byte sequences that appear in an earlier document, using merged suffix arrays.

Candidate passages are grouped by minimizer and split into shards. A Burrows-Wheeler transform is built
for each shard and the transforms are merged. Each interval of suffixes with a long common prefix
represents one repeated string, whose occurrences outside the earliest document are removed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subtally.llm.arrays import (
    get_byte_buffers,
    mix64,
    offsets_to_segment_ids,
    find_run_starts,
    valid_window_mask,
    hash_windows,
)
from subtally.llm.bwt import merge_transforms, transform
from subtally.llm.passages import Anchors, Matcher, remove_duplicate_spans

_SHARD_BYTES = 48_000
_BLOCK_BYTES = 1 << 16
_NO_DOCUMENT = np.iinfo(np.int64).max


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, search_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every window of `min_bytes` bytes that also occurs in a document with a lower `doc_id`.

    Returns each document's `kept` bytes (a removal may split a UTF-8 character), `n_bytes`,
    `n_removed`, and the removed `spans`. Windows are matched against the original input, never cross
    document boundaries, and are kept if they repeat only within their first document. `search_bytes`
    sets how much text is processed per merge and does not affect the result.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Rows with a null
    id are dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    return remove_duplicate_spans(
        docs, SuffixMatcher(min_bytes, search_bytes)
    ).withColumnRenamed("n_units", "n_bytes")


@dataclass(frozen=True)
class SuffixMatcher(Matcher):
    """Finds duplicate byte windows using merged Burrows-Wheeler transforms."""

    width: int
    search_units: int

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_byte_buffers(texts)
        return np.arange(len(data) + 1, dtype=np.int32), offsets

    def anchors(self, texts: pa.Array) -> Anchors:
        """Anchor each window on its minimizer, the fixed-length substring with the smallest hash."""
        data, offsets = get_byte_buffers(texts)
        valid = valid_window_mask(offsets, self.width)
        is_run_start = np.zeros(len(data) + 1, bool)
        is_run_start[offsets] = True
        is_run_start[1:-1] |= valid[1:] != valid[:-1]
        hashes = [np.empty(0, np.uint64)]
        for block_start in range(0, len(data) - self.width + 1, _BLOCK_BYTES):
            min_hashes = self._minimisers(
                data[block_start : block_start + _BLOCK_BYTES + self.width - 1]
            )
            block = slice(block_start, block_start + len(min_hashes))
            is_run_start[block_start + find_run_starts(min_hashes)] = True
            hashes.append(min_hashes[is_run_start[block] & valid[block]])
        splits = np.flatnonzero(is_run_start)
        run_start = splits[:-1][valid[splits[:-1]]]
        run_end = splits[1:][valid[splits[:-1]]]
        row = np.searchsorted(offsets, run_start, "right") - 1
        end = run_end + self.width - 1
        return Anchors(
            row,
            mix64(np.concatenate(hashes)),
            run_start - offsets[row],
            end - offsets[row],
        )

    def repeats(
        self, passages: pa.Array, doc_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Flag the start of each window that also occurs in an earlier document.

        Identical passages are deduplicated before the merge, keeping the lowest document id.
        """
        encoded = passages.dictionary_encode()
        passage_ids = encoded.indices.to_numpy()
        passage_doc_ids = np.full(len(encoded.dictionary), _NO_DOCUMENT)
        np.minimum.at(passage_doc_ids, passage_ids, doc_ids)
        data, distinct_offsets = get_byte_buffers(encoded.dictionary)
        min_doc_ids = self._earliest_holders(data, distinct_offsets, passage_doc_ids)

        _, offsets = get_byte_buffers(passages)
        row = offsets_to_segment_ids(offsets)
        distinct_pos = (
            np.arange(len(row)) + (distinct_offsets[passage_ids] - offsets[:-1])[row]
        )
        return valid_window_mask(offsets, self.width) & (
            min_doc_ids[distinct_pos] < doc_ids[row]
        )

    def _minimisers(self, data: np.ndarray) -> np.ndarray:
        seed_bytes = (3 * self.width + 4) // 5
        min_hashes = hash_windows(data, seed_bytes)
        covered = 1
        num_seeds = self.width - seed_bytes + 1
        while covered < num_seeds:
            step = min(covered, num_seeds - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes

    def _earliest_holders(
        self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """For each position, return the lowest id of a document containing the window starting there."""
        shard_starts = offsets[find_run_starts(offsets[:-1] // _SHARD_BYTES)]
        shards = [
            transform(shard, self.width) for shard in np.split(data, shard_starts[1:])
        ]
        suffix_array, lcp = merge_transforms(shards, self.width)
        window_doc_ids = np.where(
            valid_window_mask(offsets, self.width),
            doc_ids[offsets_to_segment_ids(offsets)],
            _NO_DOCUMENT,
        )
        intervals = np.flatnonzero(lcp < self.width)
        min_doc_ids = np.empty_like(window_doc_ids)
        min_doc_ids[suffix_array] = np.repeat(
            np.minimum.reduceat(window_doc_ids[suffix_array], intervals),
            np.diff(intervals, append=len(data)),
        )
        return min_doc_ids
