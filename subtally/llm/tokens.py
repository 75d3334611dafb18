"""Turning batches of texts into token ids inside a task."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from subtally.llm.arrays import (
    ascii_lower,
    to_binary_array,
    sizes_to_offsets,
    get_byte_buffers,
    byte_range_mask,
    find_run_starts,
)

TOKEN_DTYPE = np.dtype("<u4")
_MEMORY_BYTES = 48 << 20
_CALL_BYTES = 2048


class BatchEncoder:
    """Gives the ids that a `tokenizers` definition gives, without special tokens around them.

    A byte-level tokenizer never merges across the start of a word, and most words repeat. Its texts
    are therefore cut there, and each distinct segment is encoded once and remembered. Any other
    tokenizer gets whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._known_segments = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts in valid UTF-8 back to back, and the bounds of each text among them."""
        data, offsets = get_byte_buffers(texts)
        is_cut = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        # A blank that ends one text does not lead the first word of the next.
        is_cut[offsets[offsets > 0] - 1] = False
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        segments = to_binary_array(data, cuts).dictionary_encode()
        ids, ends = get_byte_buffers(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            ends[np.searchsorted(cuts, offsets)] // TOKEN_DTYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_word(self) -> bool:
        return _encodes_words_independently(self._tokenizer)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """A byte-level vocabulary spells each byte of a token with one character."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        if not self._by_word:
            return self._encode_each(distinct)
        if self._known_segments.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            self._known_segments = self._known_ids = pa.array([], pa.binary())
        matches = (
            pc.index_in(self._known_segments, value_set=distinct)
            .fill_null(-1)
            .to_numpy()
        )
        place = np.full(len(distinct), -1)
        place[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        data, offsets = get_byte_buffers(distinct)
        is_word = _leading_space_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        for kind, encode in (
            (is_word, self._encode_joined),
            (~is_word, self._encode_each),
        ):
            new = np.flatnonzero(kind & (place < 0))
            place[new] = len(self._known_ids) + np.arange(len(new))
            self._known_segments = pa.concat_arrays(
                [self._known_segments, distinct.take(new)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, encode(distinct.take(new))]
            )
        return self._known_ids.take(place)

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        def ids(text: bytes) -> bytes:
            [encoding] = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            return np.array(encoding.ids, TOKEN_DTYPE).tobytes()

        return pa.array(map(ids, segments.to_pylist()), pa.binary())

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Words with their leading blank can be strung together, which saves most of the calls."""
        data, offsets = get_byte_buffers(words)
        cuts = np.append(offsets[find_run_starts(offsets // _CALL_BYTES)], len(data))
        ids = get_byte_buffers(self._encode_each(to_binary_array(data, cuts)))[0].view(
            TOKEN_DTYPE
        )
        first_tokens = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, first_tokens * TOKEN_DTYPE.itemsize)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    splitter = json.loads(tokenizer.pre_tokenizer.__getstate__())
    if (
        splitter["type"] != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter["use_regex"]
    ):
        return False
    return not any(
        added.lstrip
        or added.rstrip
        or added.single_word
        or not added.content.isascii()
        or _find_word_boundaries(
            np.frombuffer(f" {added.content}a".encode(), np.uint8)
        ).any()
        for added in tokenizer.get_added_tokens_decoder().values()
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Places where the byte-level split pattern always cuts, whatever lies further on either side:
    before the blank that leads a word, and between a letter and a full stop or comma.
    """
    is_cut = _leading_space_mask(data)
    is_stop = (data[1:] == ord(".")) | (data[1:] == ord(","))
    is_cut[1:-1] |= byte_range_mask(ascii_lower(data[:-1]), "a", "z") & is_stop
    return is_cut


def _leading_space_mask(data: np.ndarray) -> np.ndarray:
    """No white space has a UTF-8 form that starts with C3 to DF, so those bytes open words too."""
    lower = ascii_lower(data[1:])
    opens = (
        byte_range_mask(lower, "a", "z")
        | byte_range_mask(lower, "0", "9")
        | byte_range_mask(lower, "\xc3", "\xdf")
    )
    leads = np.zeros(len(data) + 1, bool)
    leads[:-2] = ((data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))) & opens
    return leads
