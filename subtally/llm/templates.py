"""Normalize texts into templates: lowercase words with placeholders for numbers, names and units."""

from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subtally.llm.arrays import (
    ascii_lower,
    get_byte_buffers,
    hash_strings,
    byte_range_mask,
    mix64,
    split_words,
)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
""".split()

# Units of length, mass, volume, time, speed, temperature and currency; plurals in -s also match.
UNIT_WORDS = """
    mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches
    foot feet ft yard mile mg kg milligram gram kilogram tonne ton ounce oz pound lb ml milliliter
    liter millilitre litre cup pint quart gallon second minute hour day week month year mph kph
    degree celsius fahrenheit kelvin percent cent dollar euro yen rupee peso
""".split()

# Words that often start a sentence or question, so capitalization does not imply a name.
COMMON_SENTENCE_STARTERS = """
    a after all also an and are as at because before both but by calculate can compute consider
    determine did do does during each every explain find first for from given he her here his how
    however if in is it its later let many most my next no not now of on our she since so solve some
    suppose that the their then there these they this those to today was we were what when where
    which while who whose why will with write yesterday you your
""".split()


class WordKind(IntEnum):
    """A word's category. Every kind except `LITERAL` is replaced by a placeholder."""

    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


class Templates(NamedTuple):
    """A batch of templates: the hash and `WordKind` of each lowercased word, and per-text offsets."""

    words: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the word hashes, replacing each non-literal with its kind's placeholder hash."""
        placeholders = mix64(np.arange(len(WordKind)))
        return np.where(
            self.kinds == WordKind.LITERAL, self.words, placeholders[self.kinds]
        )


def extract_templates(texts: pa.Array) -> Templates:
    """Split valid UTF-8 texts on whitespace and punctuation, and classify each word."""
    data, offsets = get_byte_buffers(texts)
    ids, vocabulary, word_offsets = split_words(data, offsets, _word_byte_mask(data))
    original = vocabulary.view(pa.string())
    lower = pc.utf8_lower(original)
    is_number = pc.or_(
        pc.match_substring_regex(lower, r"^[0-9][0-9.,]*[a-z]{0,3}$"),
        pc.is_in(lower, pa.array(NUMBER_WORDS)),
    )
    is_unit = pc.is_in(
        lower, pa.array([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)])
    )
    is_name = pc.and_not(
        pc.and_(pc.utf8_is_title(original), pc.greater(pc.utf8_length(original), 1)),
        pc.is_in(lower, pa.array(COMMON_SENTENCE_STARTERS)),
    )
    masks = [
        mask.to_numpy(zero_copy_only=False) for mask in (is_number, is_unit, is_name)
    ]
    kinds = np.select(
        masks, [WordKind.NUMBER, WordKind.UNIT, WordKind.NAME], WordKind.LITERAL
    ).astype(np.int8)
    return Templates(
        hash_strings(lower.view(pa.binary()))[ids], kinds[ids], word_offsets
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    is_digit = byte_range_mask(data, "0", "9")
    in_word = is_digit | byte_range_mask(ascii_lower(data), "a", "z") | (data >= 0x80)
    in_word[1:-1] |= (
        is_digit[:-2]
        & is_digit[2:]
        & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
    )
    # UTF-8 lead bytes of the symbols and spaces in U+0080 to U+00BF and U+2000 to U+2FFF.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)] = (
            False
        )
    return in_word
