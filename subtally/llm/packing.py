"""Pack tokenized documents into fixed-length training sequences.

Implements shortest-pack-first histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The algorithm uses only the histogram of piece lengths, so its cost is
independent of corpus size. Pieces are then assigned to slots by their rank within each length.

    pieces = tokenize_into_pieces(docs, tokenizer_file)
    sequences = build_packed_sequences(pack_pieces(pieces))
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)

from subtally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_text_chunks,
)
from subtally.llm.corpus import select_document_texts
from subtally.llm.memory import map_batches
from subtally.llm.spread import materialize, with_rank
from subtally.llm.tokens import TOKEN_DTYPE, BatchEncoder

SEQUENCE_TOKENS = 2048
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout of (length, repeats) `runs` shared by `count` sequences of `tokens` tokens each."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        """Return the pattern for `count` of these sequences with a piece of `length` tokens appended."""
        last_length, repeats = self.runs[-1]
        if last_length == length:
            return Pattern(
                self.tokens + length, (*self.runs[:-1], (length, repeats + 1)), count
            )
        return Pattern(self.tokens + length, (*self.runs, (length, 1)), count)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces of at most `max_tokens` tokens.

    Each piece has `doc_id`, its `start` offset in the document, `length`, `doc_tokens`, and `ids` as
    little-endian unsigned 32-bit integers. Null or empty text yields only `eos_id`. Rows with a null
    id are dropped, duplicate ids count once, other columns are ignored, and empty input returns no
    rows. `tokenizer_file` only needs to exist on the driver.
    """
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_definition = Path(tokenizer_file).read_text("utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(
        BatchEncoder(tokenizer_definition)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 4 << 20):
            token_ids, token_offsets = encoder.value.encode(chunk["text"])
            token_ids = np.insert(token_ids, token_offsets[1:], eos_id)
            doc_tokens = np.diff(token_offsets) + 1
            piece_offsets = sizes_to_offsets(-(-doc_tokens // max_tokens))
            doc_idx = offsets_to_segment_ids(piece_offsets)
            start = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * max_tokens
            length = np.minimum(doc_tokens[doc_idx] - start, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(
                        token_ids, sizes_to_offsets(length) * TOKEN_DTYPE.itemsize
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        select_document_texts(docs).withColumn("text", make_valid_utf8("text")),
        tokenize_batches,
        schema,
    )


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset` in that sequence.

    Both start at 0 and leave no gaps. Only `doc_id`, `start` and `length` are read. Other columns
    pass through, except that existing `sequence_id` and `offset` columns are replaced. Pieces of
    equal length are ordered by hash, so the result is deterministic.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().limit(max_tokens + 1).collect())
    if not all(length and 0 < length <= max_tokens for length in histogram):
        raise ValueError(f"every piece must have 1 to {max_tokens} tokens")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, max_tokens))
    )
    keyed_pieces = pieces.select(
        "doc_id", "start", "length", struct("*").alias("piece")
    )
    rank_in_slot = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("repeats")
    )
    offset = col("first_offset") + rank_in_slot % col("repeats") * col("length")
    return (
        with_rank(keyed_pieces, "length", ["doc_id", "start"], "rank")
        .join(broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .select("piece.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def build_packed_sequences(
    packed_pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` padded to `max_tokens`, plus the ordered
    `doc_ids` and `lengths` of its pieces for building attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array([pad_id], TOKEN_DTYPE).tobytes())
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, max_tokens * TOKEN_DTYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def shortest_pack_first(histogram: Mapping[int, int], max_tokens: int) -> list[Pattern]:
    """Pack pieces, longest first, into the shortest existing sequences, or new ones if none has room.

    Sequences with the same layout are tracked as one pattern with a count. Each length adds at most
    two patterns, so there are at most `2 * max_tokens` patterns.
    """
    patterns: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and patterns and patterns[0].tokens + length <= max_tokens:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
        while remaining:
            repeats = min(remaining, max_tokens // length)
            count, remaining = divmod(remaining, repeats)
            heapq.heappush(
                patterns, Pattern(repeats * length, ((length, repeats),), count)
            )
    return patterns


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Return one row per pattern run with its range of piece ranks, first sequence id and offset."""
    next_rank, sequence_id, rows = Counter(), 0, []
    for pattern in sorted(patterns, reverse=True):
        offset = 0
        for length, repeats in pattern.runs:
            end_rank = next_rank[length] + repeats * pattern.count
            slot = (length, next_rank[length], end_rank, repeats, sequence_id, offset)
            rows.append(dict(zip(_SLOT_COLUMNS, slot)))
            next_rank[length] = end_rank
            offset += repeats * length
        sequence_id += pattern.count
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )
