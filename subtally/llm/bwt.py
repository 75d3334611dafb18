"""Burrows-Wheeler transforms (BWTs) of shards, merged without re-sorting their suffixes.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), with
longest common prefix (LCP) lengths computed as in Egidi and Manzini, "Lightweight BWT and LCP
merging via the Gap algorithm" (2017). Shards are treated as cyclic, and the sort order is exact for
the first `depth` bytes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from subtally.llm.arrays import sizes_to_offsets, find_run_starts


class BurrowsWheelerTransform(NamedTuple):
    """A shard's suffix array (`suffixes`) and the byte preceding each suffix (`before`)."""

    suffixes: np.ndarray
    before: np.ndarray


def transform(shard: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Compute a shard's BWT by sorting on successively longer prefixes. Each sort key packs as many
    ranks from the previous pass as fit in 64 bits."""
    rank = shard.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        ranks_per_key = min(64 // rank_bits, -(-depth // prefix_length))
        key = rank
        for i in range(1, ranks_per_key):
            key = key << np.uint64(rank_bits) | np.roll(rank, -i * prefix_length)
        suffixes = np.argsort(key)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return BurrowsWheelerTransform(suffixes, shard[suffixes - 1])
        key = key[suffixes]
        rank[suffixes] = sizes_to_offsets(key[1:] != key[:-1])
        rank_bits = len(shard).bit_length()


def merge_transforms(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array, as positions in the concatenated shards, and the LCP array:
    each suffix's common prefix length with the previous suffix, capped at `depth` bytes.

    The interleave records the source shard of each merged row. If it is correct for the first h
    bytes, a stable sort by the preceding byte makes it correct for h + 1. The LCP of two adjacent
    rows equals the number of passes that leave them in the same block.
    """
    sizes = [len(shard.before) for shard in shards]
    bwt_bytes = np.concatenate([shard.before for shard in shards])
    interleave = np.repeat(
        np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), sizes
    )
    is_block_start = np.zeros(len(bwt_bytes), bool)
    is_block_start[find_run_starts(np.sort(bwt_bytes, kind="stable"))] = True
    block_ids = np.zeros(len(bwt_bytes), np.int32)
    lcp = np.zeros(len(bwt_bytes), np.min_scalar_type(depth))
    merged_bwt = np.empty_like(bwt_bytes)
    for _ in range(depth):
        merged_bwt[np.argsort(interleave, kind="stable")] = bwt_bytes
        sort_order = np.argsort(merged_bwt, kind="stable")
        interleave = interleave.take(sort_order)
        block_ids = block_ids.take(sort_order)
        is_block_start[1:] |= block_ids[1:] != block_ids[:-1]
        lcp += ~is_block_start
        np.cumsum(is_block_start, dtype=np.int32, out=block_ids)

    suffixes = np.empty(len(bwt_bytes), np.int64)
    suffixes[np.argsort(interleave, kind="stable")] = np.concatenate(
        [
            shard.suffixes + offset
            for shard, offset in zip(shards, sizes_to_offsets(sizes))
        ]
    )
    return suffixes, lcp
