"""Remove word sequences that appear in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences produce every residue. For
any two identical windows, some shift smaller than the period therefore moves both start positions
onto the cover. Only the short anchors that start on the cover are hashed, and each shared anchor is
extended word by word in both directions to the windows that contain it.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from subtally.llm.arrays import (
    TokenizedTexts,
    get_byte_buffers,
    non_whitespace_mask,
    offsets_to_segment_ids,
    split_words,
    find_true_runs,
    valid_window_mask,
    hash_windows,
)
from subtally.llm.passages import Anchors, Matcher, remove_duplicate_spans

# Perfect difference sets, keyed by period. These are the sparsest possible difference covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, search_words: int = 1 << 16
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a document with a lower `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Returns each document's
    remaining `text` with its formatting preserved, `n_words`, `n_removed`, and the removed `spans`
    as word offsets. Windows are matched against the original input and are kept if they repeat only
    within their first document. `search_words` sets how many words are compared per batch and does
    not affect the result.

    Null text is treated as empty, and text with fewer than `min_words` words is unchanged. Rows with
    a null id are dropped, ids are deduplicated, other columns are ignored, and empty input returns
    no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    return remove_duplicate_spans(docs, CoverMatcher(min_words, search_words)).select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
    )


@dataclass(frozen=True)
class CoverMatcher(Matcher):
    """Finds duplicate word windows by extending their shared anchors."""

    width: int
    search_units: int

    @property
    def period(self) -> int:
        """The largest period that keeps anchors at least half a window long, to limit chance matches."""
        return max(
            period for period in DIFFERENCE_COVERS if 2 * period <= self.width + 1
        )

    @property
    def anchor_words(self) -> int:
        """The anchor length in words: the window width minus the largest shift onto the cover."""
        return self.width - self.period + 1

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_byte_buffers(texts)
        starts, _ = find_true_runs(non_whitespace_mask(data), offsets)
        return np.append(starts, len(data)), np.searchsorted(starts, offsets)

    def canonical(self, window: bytes) -> bytes:
        return b" ".join(window.split())

    def anchors(self, texts: pa.Array) -> Anchors:
        words = _tokenize(texts)
        row, flat_pos = self._on_cover(words.bounds, np.zeros(len(texts), np.int64))
        doc_pos = flat_pos - words.bounds[row]
        return Anchors(
            row,
            hash_windows(words.hashes(), self.anchor_words)[flat_pos],
            np.maximum(doc_pos - self.period + 1, 0),
            np.minimum(doc_pos + self.width, np.diff(words.bounds)[row]),
        )

    def repeats(
        self, passages: pa.Array, doc_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Flag the start of each window that also occurs in an earlier document.

        Identical anchors form an equivalence class. Each additional word on either side refines the
        classes, so all occurrences are extended together without pairwise comparisons.
        """
        ids, _, offsets = _tokenize(passages)
        row, flat_pos = self._on_cover(offsets, starts)
        anchor_ids = np.zeros(len(flat_pos), np.int64)
        for step in range(self.anchor_words):
            anchor_ids = _factorize_pairs(anchor_ids, ids[flat_pos + step])
        left_ids = [anchor_ids]
        right_ids = [anchor_ids]
        last_pos = flat_pos + self.anchor_words - 1
        for step in range(1, self.period):
            left_ids.append(
                _factorize_pairs(left_ids[-1], ids.take(flat_pos - step, mode="clip"))
            )
            right_ids.append(
                _factorize_pairs(right_ids[-1], ids.take(last_pos + step, mode="clip"))
            )

        is_duplicate = np.zeros(len(ids), bool)
        for shift, (left, right) in enumerate(zip(left_ids, reversed(right_ids))):
            window_start = flat_pos - shift
            valid = (window_start >= offsets[row]) & (
                window_start + self.width <= offsets[row + 1]
            )
            window_ids = _factorize_pairs(left[valid], right[valid])
            window_doc_ids = doc_ids[row[valid]]
            min_doc_ids = np.full(len(window_ids), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_ids, window_doc_ids)
            is_duplicate[
                window_start[valid][min_doc_ids[window_ids] < window_doc_ids]
            ] = True
        return is_duplicate

    def _on_cover(
        self, offsets: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's text index and flat position, for texts at word offsets `starts`."""
        row = offsets_to_segment_ids(offsets)
        doc_pos = np.arange(len(row)) + (starts - offsets[:-1])[row]
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        flat_pos = np.flatnonzero(
            in_cover[doc_pos % self.period]
            & valid_window_mask(offsets, self.anchor_words)
            & (np.diff(offsets) >= self.width)[row]
        )
        return row[flat_pos], flat_pos


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = get_byte_buffers(texts)
    return split_words(data, offsets, non_whitespace_mask(data))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct `(first, second)` pair as a zero-based integer id."""
    return pd.factorize(first << 32 | second)[0]
