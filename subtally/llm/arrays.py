"""Whole-batch text handling inside tasks: Arrow columns as flat NumPy arrays.

Many texts lie back to back in one array, and `bounds` says where: text `i` is
`values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """The words of many texts: their index in `vocabulary`, and the `bounds` of each text."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word that is the same in every task."""
        return hash_strings(self.vocabulary)[self.ids]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about `chunk_bytes` of `text`, which bounds a kernel's memory."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = get_byte_buffers(batch["text"])
            cuts = np.append(
                find_run_starts(offsets[:-1] // chunk_bytes), batch.num_rows
            )
            for start, end in zip(cuts[:-1], cuts[1:]):
                yield batch.slice(start, end - start)


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, uncopied, and their bounds."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, count=texts.offset + len(texts) + 1
    )[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of `data` between successive byte `offsets` as a binary column."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of parts of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every value, the number of the part that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns takes a new value."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true values. No run crosses a bound."""
    joined = np.zeros(len(mask) + 1, bool)
    joined[1:-1] = mask[1:] & mask[:-1]
    joined[bounds] = False
    return np.flatnonzero(mask & ~joined[:-1]), np.flatnonzero(mask & ~joined[1:]) + 1


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes are neither a space nor one of the controls from tab to carriage return."""
    return (data != 0x20) & ~byte_range_mask(data, "\t", "\r")


def byte_range_mask(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Which bytes lie between two characters, both included."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + byte_range_mask(data, "A", "Z") * np.uint8(32)


def split_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> TokenizedTexts:
    """The runs of bytes that `in_word` marks in each text."""
    starts, ends = find_true_runs(in_word, offsets)
    encoded = to_binary_array(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, np.searchsorted(starts, offsets)
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every task."""
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64) + np.uint64((seed + 1) * _HASH_MULTIPLIER % 2**64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values, by start, made by doubling shorter windows."""
    hashes, covered = values.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, covered, 2**64))
            + hashes[step:]
        )
        covered += step
    return mix64(hashes)


def valid_window_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """For every position, whether `width` values from there on lie in the same part."""
    sizes = np.diff(bounds)
    fitting = np.maximum(sizes - width + 1, 0)
    lengths = np.column_stack([fitting, sizes - fitting]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), lengths)
