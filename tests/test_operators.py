import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array

from subtally.operators import maintenance
from subtally.operators.components import connected_components
from subtally.operators.cooccurrence import count_cooccurrences
from subtally.operators.listings import MAX_LISTED_NAMES, collect_sorted_names
from subtally.operators.random_walk import compute_pagerank
from subtally.operators.reshape import column_labels, transpose, pivot_sum
from subtally.operators.timeline import SLICE_COLUMN, Timeline
from tests.support import (
    get_executed_plan,
    make_df,
    sort_nulls_last,
    collect_sorted,
    collect_tuples,
)

STAFF_SCHEMA = "key int, company string, mark string, leave int"
TIMELINE = Timeline(keys=("key",), order=("time", "id"))


@pytest.mark.parametrize("marked_share", [0.001, 0.5])
def test_timeline_scans_match_brute_force_per_key(spark, marked_share):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(500)]),
            rng.choice([0, rng.randrange(50)]),
            row_id,
            rng.randint(-5, 5) if rng.random() < marked_share else None,
        )
        for row_id in rng.sample(range(10**6), 8000)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = sorted(row for row in rows if row[0] == key)
        non_nulls = [
            (row_idx, row[3])
            for row_idx, row in enumerate(key_rows)
            if row[3] is not None
        ]
        for row_idx, row in enumerate(key_rows):
            preceding = [value for value_idx, value in non_nulls if value_idx < row_idx]
            next_value = next(
                (value for value_idx, value in non_nulls if value_idx > row_idx), None
            )
            expected.append(
                (*row, preceding[-1] if preceding else None, next_value, sum(preceding))
            )

    sliced = TIMELINE.sliced(
        make_df(spark, rows, "key int, time int, id int, value int")
    )
    result = TIMELINE.latest_before(sliced, before=col("value"))
    result = TIMELINE.first_after(result, after=col("value"))
    result = TIMELINE.total_before(result, total=col("value"))
    assert sliced.where("key = 0").select(SLICE_COLUMN).distinct().count() > 5
    assert collect_sorted(result.drop(SLICE_COLUMN)) == sort_nulls_last(expected)


def test_timeline_splits_skewed_key_with_tied_timestamps(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "0 AS time"
    )
    (max_slice_size,) = (
        TIMELINE.sliced(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_slice_size < 300_000 / 16


def test_timeline_deduplicates_rows_before_shuffle(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "0 AS key", "0 AS time"
    )
    sliced = TIMELINE.sliced(df)
    result = TIMELINE.latest_before(sliced, before=col("id"))
    ids = [0, *(row_id for row_id in range(30_000) if row_id % 3)]
    assert collect_sorted(result.select("id", "before")) == list(
        zip(ids, [None, *ids], strict=False)
    )
    assert sliced.where("id = 0").count() == 1


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    shuffled = random.Random(2).sample(range(1000, 1300), 300)
    groups = [
        range(300),
        shuffled,
        range(2000, 2200),
        [-3, -2, -1],
        [-(2**63), 2**63 - 1],
    ]
    edges = [
        *pairwise(groups[0]),
        *pairwise(shuffled),
        *((2100, leaf) for leaf in groups[2]),
        *product(groups[3], repeat=2),
        groups[4],
        (5000, 5000),
        (5001, None),
    ]
    components = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    result = components.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in result.collect()) == sorted(map(sorted, groups))


def test_cooccurrences_match_brute_force_pair_counts(spark):
    rng = random.Random(3)
    owner_items = [
        (rng.randrange(6000), f"item{rng.randrange(900)}") for _ in range(20_000)
    ]
    baskets = {}
    for owner, item in owner_items:
        baskets.setdefault(owner, set()).add(item)
    expected = Counter(
        pair for basket in baskets.values() for pair in product(basket, repeat=2)
    )
    result = count_cooccurrences(
        make_df(spark, owner_items, "owner int, item string"), "owner", "item"
    )
    assert {
        (a, b): owner_count for a, b, owner_count in collect_tuples(result)
    } == expected


def test_cooccurrences_handle_high_cardinality_without_python_udfs(spark):
    owner_items = spark.range(30_000).selectExpr(
        "id DIV 2 AS owner", "string(id) AS item"
    )
    single_owner_items = owner_items.withColumn("owner", lit(-1))
    target_items = make_df(spark, [("7",)], "item string")
    cooccurrences = count_cooccurrences(
        owner_items.union(single_owner_items), "owner", "item", target_items
    )
    result = cooccurrences.groupBy("owners").count()
    assert collect_sorted(result) == [(1, 29_998), (2, 2)]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_pagerank_with_dangling_nodes_matches_exact_solution(spark):
    nodes = make_df(spark, [(name,) for name in "abcde"], "node string")
    edges = make_df(
        spark,
        [("a", "b", 1), ("a", "c", 99), ("b", "a", 1), ("b", "d", 99), ("c", "d", 2)],
        "source string, target string, weight bigint",
    )
    transition_probs = np.full((5, 5), 0.2)
    transition_probs[:3] = [
        [0, 0.01, 0.99, 0, 0],
        [0.01, 0, 0, 0.99, 0],
        [0, 0, 0, 1, 0],
    ]
    expected = np.linalg.solve(
        np.eye(5) - 0.85 * transition_probs.T, np.full(5, 0.15 / 5)
    )
    scores = dict(collect_tuples(compute_pagerank(nodes, edges)))
    assert scores == pytest.approx(dict(zip("abcde", expected, strict=True)), rel=1e-10)


def test_transpose_round_trips(spark):
    labels = ["", "Day", "NEWS", "News", "News_", "a.b `c`", "service_name"]
    cells = [
        (day, name, n) for n, (day, name) in enumerate(product(["01", "02"], labels))
    ]
    df = make_df(spark, cells, "day string, service_name string, quantity bigint")
    pivoted = pivot_sum(df, "day", "service_name", "quantity", labels)
    transposed = transpose(pivoted, "day", ["01", "02"], "service_name")
    restored = transpose(transposed, "service_name", labels, "day")
    assert collect_sorted(transposed) == [
        (name, n, n + len(labels)) for n, name in enumerate(labels)
    ]
    assert column_labels(restored, "day") == labels
    assert (restored.columns, collect_sorted(restored)) == (
        pivoted.columns,
        collect_sorted(pivoted),
    )


def test_collect_sorted_names_raises_above_limit(spark):
    with pytest.raises(ValueError, match="more than"):
        collect_sorted_names(spark.range(MAX_LISTED_NAMES + 1).selectExpr("string(id)"))


def test_upsert_applies_nulls_and_preserves_other_columns(spark):
    target = make_df(
        spark,
        [(1, "Old", "a", 1), (2, "Keep", "c", 3), (4, None, "e", 5)],
        STAFF_SCHEMA,
    )
    batch = make_df(
        spark,
        [(1, None, None, None), (3, "Fresh", "d", 4), (4, "Named", "f", 6)],
        STAFF_SCHEMA,
    )
    merged = maintenance.upsert(target, batch, ["key"], ["mark", "leave"])
    expected = [
        (1, "Old", None, None),
        (2, "Keep", "c", 3),
        (3, "Fresh", "d", 4),
        (4, None, "f", 6),
    ]
    assert collect_sorted(merged) == expected
    assert (
        collect_sorted(maintenance.upsert(merged, batch, ["key"], ["mark", "leave"]))
        == expected
    )


def test_identical_rows_are_deduplicated_and_conflicts_are_rejected(spark):
    rows = [(1, "A", None, 1)] * 2 + [
        (2, "B", None, 2),
        (2, "B", "", 2),
        (None, "C", "c", 3),
    ] * 2
    valid, rejected = maintenance.split_valid_and_rejected(
        make_df(spark, rows, STAFF_SCHEMA), ["key"]
    )
    assert collect_tuples(valid) == [(1, "A", None, 1)]
    assert collect_sorted(rejected) == [
        (2, "B", "", 2, "repeated_key"),
        (2, "B", None, 2, "repeated_key"),
        (None, "C", "c", 3, "null_key"),
    ]


def test_composite_key_violations_include_partially_null_keys(spark):
    rows = [(1, "A", "x", 1), (1, "B", "x", 1), (1, "B", "y", 1), (2, None, "x", 1)]
    violations = maintenance.find_key_violations(
        make_df(spark, rows, STAFF_SCHEMA), ["key", "company"]
    )
    assert collect_sorted(violations) == [
        (1, "B", "repeated_key", 2, 2),
        (2, None, "null_key", 1, 1),
    ]
