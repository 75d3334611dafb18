"""Feature extraction for the quality classifier's two views: text content and metadata."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subtally.llm.arrays import (
    TokenizedTexts,
    get_byte_buffers,
    hash_strings,
    non_whitespace_mask,
    offsets_to_segment_ids,
    find_run_starts,
    split_words,
    valid_window_mask,
    hash_windows,
)

METADATA_FEATURES = 128

# Word shapes whose relative frequencies are features: short, long, capitalised, all caps, contains
# a digit, contains a symbol, contains no letters, and ends with clause punctuation.
WORD_SHAPES = (
    r"^.{1,3}$",
    r"^.{20}",
    r"^\p{Lu}",
    r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    r"\p{N}",
    r"[^\p{L}\p{M}\p{N}.,'’-]",
    r"^\P{L}+$",
    r"\p{L}[.,;:!?]$",
)

# Added to each text's word count when computing ratios, to reduce noise for very short texts.
_SMOOTHING_WORDS = 4


class Cues(NamedTuple):
    """Hashed `terms` that indicate one defect, and each term's zero-based feature column."""

    terms: np.ndarray
    columns: np.ndarray


def extract_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct terms. A term is a lowercased word
    with leading and trailing punctuation stripped."""
    words = _tokenize(texts)
    terms, term_ids = np.unique(_hash_terms(words), return_inverse=True)
    pairs = np.sort(offsets_to_segment_ids(words.bounds) << 32 | term_ids[words.ids])
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, terms[pairs & 0xFFFFFFFF]


def extract_content_features(texts: pa.Array, cues: Sequence[Cues]) -> np.ndarray:
    """Return one feature row per text: the ratios of `WORD_SHAPES`, consecutive duplicate words and
    repeated word trigrams, then one indicator per `cues` column, set if any of its terms occurs.
    """
    words = _tokenize(texts)
    row_ids = offsets_to_segment_ids(words.bounds)
    vocabulary = words.vocabulary.view(pa.string())
    shape_masks = np.packbits(
        [
            np.asarray(pc.match_substring_regex(vocabulary, pattern))
            for pattern in WORD_SHAPES
        ],
        axis=0,
        bitorder="little",
    )[0][words.ids]
    match_rows = [
        row_ids[shape_masks & 1 << bit > 0] for bit in range(len(WORD_SHAPES))
    ]
    match_rows.append(
        row_ids[1:][(words.ids[1:] == words.ids[:-1]) & (row_ids[1:] == row_ids[:-1])]
    )
    trigram_starts = np.flatnonzero(valid_window_mask(words.bounds, 3))
    trigram_keys = np.sort(
        row_ids[trigram_starts] << 40
        | (hash_windows(words.ids, 3)[trigram_starts] >> 24).view(np.int64)
    )
    match_rows.append(trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40)
    counts = np.column_stack(
        [np.bincount(rows, minlength=len(texts)) for rows in match_rows]
    )
    ratios = counts / (np.diff(words.bounds)[:, None] + _SMOOTHING_WORDS)

    term_hashes, cue_features = _hash_terms(words), []
    for terms, columns in cues:
        cue_indices = (
            pc.index_in(term_hashes, pa.array(terms, pa.int64()))
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        has_cue = np.zeros((len(texts), columns.max(initial=-1) + 1), bool)
        has_cue[row_ids[cue_indices >= 0], columns[cue_indices[cue_indices >= 0]]] = (
            True
        )
        cue_features.append(has_cue)
    # Scale up the ratios: they vary by tenths while cues are 0/1, and both are regularised equally.
    return np.hstack([5 * ratios, *cue_features])


def extract_metadata_features(metadata_hashes: pa.Array) -> np.ndarray:
    """Multi-hot encode a column of equal-length lists of metadata hashes."""
    feature_indices = (
        metadata_hashes.flatten().to_numpy().reshape(len(metadata_hashes), -1)
        % METADATA_FEATURES
    )
    features = np.zeros((len(metadata_hashes), METADATA_FEATURES))
    np.put_along_axis(features, feature_indices, 1, axis=1)
    return features


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = get_byte_buffers(texts)
    return split_words(data, offsets, non_whitespace_mask(data))


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    terms = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.view(pa.string())), string.punctuation
    )
    return hash_strings(terms.view(pa.binary())).view(np.int64)
