import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from subtally.llm.arrays import mix64
from subtally.llm.linking import Similarity, cluster_near_duplicates
from subtally.llm.near_dedup import find_near_duplicate_groups
from subtally.llm.sketches import (
    hash_shingles,
    shingle_set,
    compute_similarity_sketches,
)
from tests.llm.support import (
    collect_by_id,
    make_documents,
    replace_words,
    brute_force_components,
    generate_text,
    add_dirty_data,
)


def test_shingles_lowercase_only_ascii_and_split_only_on_ascii_whitespace():
    assert shingle_set("A\x0bÉ b".encode(), 5) == {(b"a", "É b".encode())}
    assert shingle_set(b"a b a b a b a b", 5) == {
        tuple(s.split()) for s in (b"a b a b a", b"b a b a b")
    }
    assert shingle_set(b" \r\n", 5) == set()


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé \n", max_size=40), min_size=1, max_size=4))
def test_hashing_shingles_preserves_intersection_sizes(texts):
    hashes, offsets = hash_shingles(pa.array(texts), 3)
    hashed = [set(part) for part in np.split(hashes, offsets[1:-1])]
    exact = [shingle_set(text.encode(), 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@pytest.mark.parametrize("size", [7, 70, 700])
def test_sketches_have_no_empty_bins_and_match_minhash_accuracy(size):
    num_pairs, union_size = 400, size * 8 // 7
    elements = mix64(np.arange(num_pairs * union_size)).reshape(num_pairs, union_size)
    offsets = np.arange(num_pairs + 1) * size
    a, b = (
        compute_similarity_sketches(x.ravel(), offsets, 128)
        for x in (elements[:, :size], elements[:, -size:])
    )
    jaccard_estimates = (a == b).mean(axis=1)
    assert a.max() < np.iinfo(np.uint64).max
    assert (
        abs(jaccard_estimates.mean() - 0.75) < 0.01
        and jaccard_estimates.var() < 1.1 * 0.75 * 0.25 / 128
    )


class _NumericSimilarity(Similarity):
    def __init__(self) -> None:
        self.compared = 0

    def may_link(self, hint_a, hint_b):
        return lit(True)

    def texts_of(self, nodes):
        return nodes.distinct().withColumn("text", least("node", lit(1000)))

    def links(self, pairs):
        self.compared += pairs.count()
        return pairs.filter(F.abs(col("text_a") - col("text_b")) <= 1).select("a", "b")


def test_large_bucket_uses_linear_comparisons_without_missing_links(spark):
    clique = range(1000, 4000)
    chain = [1, 2, 3, 4, 10, 11, 20]
    rows = [(0, node, 0) for node in [*clique, 30, 31]] + [
        (1, node, 0) for node in [*clique]
    ]
    rows += [(2, node, 0) for node in chain]
    similarity = _NumericSimilarity()
    members = spark.createDataFrame(rows, "bucket long, node long, hint int")
    components = dict(cluster_near_duplicates(members, similarity).collect())
    assert components == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        10: 10,
        11: 10,
        30: 30,
        31: 30,
    } | dict.fromkeys(clique, 1000)
    assert similarity.compared < 4 * len(clique)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(0)
    base = generate_text(1, 120)
    passage = generate_text(2, 90)
    long_text = generate_text(3, 50_000)
    threshold_text = generate_text(4, 39)
    texts = [
        *[
            None,
            None,
            "",
            "",
            " \n",
            "Few words",
            "few  WORDS",
            "few words more",
            "É",
            "é",
        ],
        *[
            threshold_text,
            replace_words(threshold_text, 20),
            generate_text(5, 38),
            replace_words(generate_text(5, 38), 20),
        ],
        *[long_text, replace_words(long_text, 7, 30_000), *[base] * 60],
        *[
            replace_words(base, *rng.sample(range(120), 1 + n % 6), mark=f"m{n % 3}")
            for n in range(120)
        ],
        *[f"{passage} {generate_text(100 + n, 8 + n % 40)}" for n in range(100)],
        *[
            " ".join(generate_text(6, 300).split()[start : start + 100])
            for start in range(0, 200, 10)
        ],
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    shingles = {
        doc_id: shingle_set((text or "").encode(), 5) for doc_id, text in texts.items()
    }

    def is_linked(a: int, b: int) -> bool:
        num_shared = len(shingles[a] & shingles[b])
        return num_shared > 0 and 100 * num_shared >= 75 * (
            len(shingles[a]) + len(shingles[b]) - num_shared
        )

    expected = brute_force_components(shingles, is_linked)
    assert collect_by_id(
        find_near_duplicate_groups(add_dirty_data(make_documents(spark, texts)))
    ) == {
        doc_id: (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in expected.items()
    }
