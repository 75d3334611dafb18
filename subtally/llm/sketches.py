"""Word shingling and fast similarity sketching.

Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017). Two sketches match at a
coordinate with probability equal to the Jaccard similarity of their sets, and the number of matches
obeys the same Chernoff bounds as MinHash with independent hash functions. Sketching costs about one
hash per element instead of one per element and coordinate.
"""

import numpy as np
import pyarrow as pa

from subtally.llm.arrays import (
    ascii_lower,
    sizes_to_offsets,
    get_byte_buffers,
    mix64,
    non_whitespace_mask,
    offsets_to_segment_ids,
    find_run_starts,
    split_words,
    hash_windows,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of `width` words, or of all words if fewer."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's `shingle_set` as sorted 64-bit hashes, concatenated, and their offsets."""
    data, offsets = get_byte_buffers(texts)
    words = split_words(ascii_lower(data), offsets, non_whitespace_mask(data))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    hashes, word_counts = hash_windows(padded, width), np.diff(words.bounds)
    starts = words.bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = np.concatenate(
        [np.sort(hashes[i : i + n]) for i, n in zip(starts, shingle_counts)]
    )
    distinct_idx = find_run_starts(
        offsets_to_segment_ids(sizes_to_offsets(shingle_counts)), hashes
    )
    return hashes[distinct_idx], np.searchsorted(
        distinct_idx, sizes_to_offsets(shingle_counts)
    )


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return one sketch of `size` coordinates for each set of hashed elements.

    Each round assigns every element a bin and a random value. A bin keeps the minimum value from the
    first round that filled it. The first `size` rounds choose bins at random; each later round
    assigns all elements to the next bin in turn, so no bin stays empty. A set is skipped once all
    its bins are filled, which usually takes one or two rounds.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY_BIN)
    set_ids = offsets_to_segment_ids(offsets)
    for round_no in range(2 * size):
        if not len(set_ids):
            break
        hashes = mix64(elements, seed=round_no)
        low_bits = hashes.astype(np.uint32).astype(np.int64)
        bins = low_bits * size >> 32 if round_no < size else round_no - size
        values = np.uint64(round_no << 48) | hashes >> np.uint64(16)
        np.minimum.at(sketches.ravel(), set_ids * size + bins, values)
        has_empty_bins = (sketches.max(axis=1) == _EMPTY_BIN)[set_ids]
        set_ids = set_ids[has_empty_bins]
        elements = elements[has_empty_bins]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into `num_bands` equal LSH bands and return one hash per band."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinate in np.moveaxis(sketches.reshape(len(sketches), num_bands, -1), 2, 0):
        keys = mix64(keys) ^ coordinate
    return mix64(keys).view(np.int64)
