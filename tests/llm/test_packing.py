import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from subtally.llm.packing import (
    pack_pieces,
    build_packed_sequences,
    shortest_pack_first,
    tokenize_into_pieces,
)
from subtally.llm.tokens import TOKEN_DTYPE, BatchEncoder
from tests.llm.support import make_documents, generate_text, add_dirty_data

FRAGMENTS = [*" \n\t.,'asZ1é×中😀  \x85\x00", "  ", "'ll", " the", "<|endoftext|>"]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_encoders(name: str) -> tuple[BatchEncoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = both_encoders(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    encoder, tokenizer = both_encoders("byte_bpe_50k.json")
    texts = ["\n\n", "a", "the end.\n\n", "", "next  ", "1"]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=200))
def test_histogram_packing_matches_per_piece_packing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 32:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = shortest_pack_first(Counter(lengths), 32)
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_sizes)
    packed_lengths = [
        n
        for pattern in patterns
        for n, repeats in pattern.runs
        for _ in range(repeats * pattern.count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = (
        [generate_text(n, n % 50) for n in range(200)]
        + [None, "", generate_text(0, 30_000)]
        + ["same"] * 100
    )
    pieces = tokenize_into_pieces(
        add_dirty_data(make_documents(spark, texts)), tokenizer_file(), 64
    )
    clashing_columns = {
        name: lit(name) for name in ("offset", "rank", "piece", "repeats")
    }
    packed = pack_pieces(pieces.withColumns(clashing_columns), 64)
    sequences = {
        row.sequence_id: row
        for row in build_packed_sequences(packed, 64, pad_id=7).collect()
    }

    restored = defaultdict(list)
    for piece in sorted(packed.collect()):
        assert piece.start == len(restored[piece.doc_id]) and piece["rank"] == "rank"
        ids = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_DTYPE)
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = both_encoders("byte_bpe_50k.json")[1]
    assert restored == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in enumerate(texts)
    }

    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, restored.values())) > 0.99 * 64 * len(sequences)
    for sequence in sequences.values():
        padding = np.frombuffer(sequence.ids, TOKEN_DTYPE)[sum(sequence.lengths) :]
        assert padding.tolist() == [7] * (64 - sum(sequence.lengths))


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)
