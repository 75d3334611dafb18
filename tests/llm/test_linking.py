import random
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

from subtally.llm import linking
from subtally.llm.linking import ColumnSimilarity, cluster_near_duplicates
from tests.llm.support import make_documents, brute_force_components


@dataclass(frozen=True)
class OneEditSimilarity(ColumnSimilarity):
    docs: DataFrame

    def may_link(self, hint_a, hint_b):
        return hint_a == hint_b

    def texts_of(self, nodes):
        return self.docs.toDF("node", "text").join(nodes, "node", "left_semi")

    def is_linked(self, text_a, text_b):
        return levenshtein(text_a, text_b) <= 1


def test_clustering_with_small_tiles_matches_brute_force_within_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "_TILE_BYTES", 10)
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcde", k=5)) for _ in range(200)]
    buckets_by_node = [
        {(bucket, bucket % 2) for bucket in rng.sample(range(6), 3)} for _ in texts
    ]
    rows = [
        (bucket, node, hint)
        for node, buckets in enumerate(buckets_by_node)
        for bucket, hint in buckets
    ]
    members = spark.createDataFrame(rows, "bucket long, node long, hint int")

    def is_linked(a: int, b: int) -> bool:
        return (
            bool(buckets_by_node[a] & buckets_by_node[b])
            and sum(x != y for x, y in zip(texts[a], texts[b])) <= 1
        )

    actual = dict(
        cluster_near_duplicates(
            members, OneEditSimilarity(make_documents(spark, texts))
        ).collect()
    )
    expected = brute_force_components(range(len(texts)), is_linked)
    assert {node: actual.get(node, node) for node in expected} == expected and len(
        actual
    ) > 100


def test_emits_one_edge_between_two_fully_connected_groups(spark):
    rows = [
        (bucket, node, 0, node % 2, 100, 0)
        for bucket in range(3)
        for node in range(100)
    ]
    members = spark.createDataFrame(
        rows, "bucket long, node long, hint int, group int, count long, main int"
    )
    similarity = OneEditSimilarity(make_documents(spark, ["same"] * 100))
    (edge,) = linking._find_cross_group_edges(
        linking._build_tile_pairs(members, similarity), similarity
    ).collect()
    assert edge.a % 2 != edge.b % 2
