"""Test byte- and word-level substring deduplication against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm.bwt import merge_transforms, transform
from subtally.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    CoverMatcher,
    remove_repeated_words,
)
from subtally.llm.suffix_dedup import SuffixMatcher, remove_repeated_bytes
from tests.llm.support import (
    collect_by_id,
    make_documents,
    replace_words,
    generate_text,
    add_dirty_data,
)


def brute_force_removal_masks(tokens_by_id: dict, width: int) -> dict[int, list[bool]]:
    """Return a mask per document marking tokens in any window already seen in a lower doc_id."""
    seen, masks = set(), {}
    for doc_id, tokens in sorted(tokens_by_id.items()):
        windows = [
            tokens[start : start + width] for start in range(len(tokens) - width + 1)
        ]
        masks[doc_id] = [False] * len(tokens)
        for start, window in enumerate(windows):
            if window in seen:
                masks[doc_id][start : start + width] = [True] * width
        seen.update(windows)
    return masks


def runs(mask: list[bool]) -> list[tuple]:
    edges = np.flatnonzero(np.diff([False, *mask, False])).tolist()
    return list(zip(edges[::2], edges[1::2]))


@pytest.fixture(scope="module")
def corpus() -> dict:
    rng = random.Random(0)
    passage = generate_text(1, 40)
    long_text = generate_text(2, 40_000)
    passage_words = passage.split()
    texts = [
        *[
            None,
            "",
            " \n",
            "short",
            "short",
            "x" * 49,
            "x" * 50,
            "ab " * 20_000,
            "ab " * 30,
        ],
        *[
            long_text,
            replace_words(long_text, 5, 20_000),
            long_text[100_000:100_400],
            generate_text(3, 20) * 3,
        ],
        *[
            passage.replace(" ", "\t\n "),
            passage.upper(),
            passage[:60],
            passage[60:130],
        ],
        *[
            f"{generate_text(100 + n, n % 9)} {passage} {generate_text(300 + n, n % 5)}"
            for n in range(150)
        ],
        *[
            " ".join(passage_words[(start := rng.randrange(25)) : start + 10 + n % 6])
            for n in range(40)
        ],
        *[generate_text(4, 30)] * 100,
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=40), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_merged_bwt_matches_naive_suffix_order_and_lcp(shards, depth):
    prefixes = [(s * (depth + 1))[i : i + depth] for s in shards for i in range(len(s))]
    transforms = [transform(np.frombuffer(s.encode(), np.uint8), depth) for s in shards]
    suffixes, lcp = merge_transforms(transforms, depth)
    ordered = [prefixes[suffix] for suffix in suffixes]
    assert sorted(suffixes) == list(range(len(prefixes))) and ordered == sorted(
        prefixes
    )
    expected_lcp = [
        sum(a[:n] == b[:n] for n in range(1, depth + 1))
        for a, b in zip(ordered, ordered[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    ("matcher_class", "split"),
    [(SuffixMatcher, bytes), (CoverMatcher, lambda t: tuple(t.split()))],
)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a ", b"a\n", b"b "])).map(b"".join),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 14),
)
def test_equal_windows_share_an_anchor(matcher_class, split, texts, width):
    anchors = list(
        zip(*matcher_class(width, 100).anchors(pa.array(texts, pa.binary())))
    )
    keys_by_window = {}
    for row, tokens in enumerate(map(split, texts)):
        for start in range(len(tokens) - width + 1):
            anchor_keys = {
                key
                for n, key, low, high in anchors
                if n == row and low <= start <= high - width
            }
            keys_by_window.setdefault(tokens[start : start + width], []).append(
                anchor_keys
            )
    assert all(
        a & b
        for key_sets in keys_by_window.values()
        for a in key_sets
        for b in key_sets
    )


@pytest.mark.parametrize(
    "search_bytes", [1 << 17, 2000], ids=["whole owners", "split owners"]
)
def test_repeated_bytes_are_removed(spark, corpus, search_bytes):
    result = collect_by_id(
        remove_repeated_bytes(
            add_dirty_data(make_documents(spark, corpus)), 50, search_bytes
        )
    )
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in corpus.items()}
    assert set(result) == set(corpus)
    for doc_id, mask in brute_force_removal_masks(bytes_by_id, 50).items():
        expected_bytes = bytes(
            byte
            for byte, is_removed in zip(bytes_by_id[doc_id], mask)
            if not is_removed
        )
        assert result[doc_id] == (
            doc_id,
            expected_bytes,
            len(mask),
            sum(mask),
            runs(mask),
        )


@pytest.mark.parametrize(
    "search_words", [1 << 16, 300], ids=["whole owners", "split owners"]
)
def test_repeated_words_are_removed(spark, corpus, search_words):
    result = collect_by_id(
        remove_repeated_words(
            add_dirty_data(make_documents(spark, corpus)), 13, search_words
        )
    )
    words_by_id = {
        doc_id: tuple((text or "").split()) for doc_id, text in corpus.items()
    }
    assert set(result) == set(corpus)
    for doc_id, mask in brute_force_removal_masks(words_by_id, 13).items():
        row = result[doc_id]
        assert row.text.split() == [
            word
            for word, is_removed in zip(words_by_id[doc_id], mask)
            if not is_removed
        ]
        assert row[2:] == (len(mask), sum(mask), runs(mask))
        assert any(mask) or row.text == (corpus[doc_id] or "")
