import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, nullif

from subtally.llm.best_fit import best_fit_decreasing, balance_bins
from subtally.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_text,
    add_dirty_data,
)

SIZES = st.lists(st.integers(1, 60), max_size=80)


def get_bin_loads(placements) -> list[int]:
    totals = Counter()
    for size, first_rank, end_rank, bin_id in placements:
        totals[bin_id] += size * (end_rank - first_rank)
    return [totals[bin_id] for bin_id in range(len(totals))]


def pack_sequentially(sizes, capacity: int) -> list[int]:
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in bins if load + size <= capacity]:
            bins[bins.index(max(candidate_loads))] += size
        else:
            bins.append(size)
    return bins


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 120))
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    assert get_bin_loads(
        best_fit_decreasing(Counter(sizes), capacity)
    ) == pack_sequentially(sizes, capacity)


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 9))
def test_balance_bins_respects_bin_count_and_load_bound(sizes, num_bins):
    loads = get_bin_loads(balance_bins(Counter(sizes), num_bins))
    assert len(loads) <= num_bins and sum(loads) == sum(sizes)
    assert all(load <= sum(sizes) / num_bins + max(sizes) for load in loads)


def test_shards_are_balanced_except_for_oversized_group(spark):
    texts = (
        [generate_text(n, 1 + n % 40) for n in range(600)]
        + [None, "", "é"]
        + [generate_text(0, 30)] * 300
    )
    manifest = collect_by_id(
        assign_shards(add_dirty_data(make_documents(spark, texts)), shards=6)
    )
    shards = defaultdict(list)
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        assert manifest[doc_id][1:3] == (len(content) + 8, zlib.crc32(content))
        shards[manifest[doc_id].shard].append(manifest[doc_id])

    assert sorted(shards) == list(range(6)) and len(manifest) == len(texts)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    assert {row.doc_id for row in shards.pop(manifest[603].shard)} == set(
        range(603, 903)
    )
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert max(sizes) < 1.01 * min(sizes)


def test_sharding_by_capacity_packs_tightly_without_splitting_groups(spark):
    sizes = {0: 300, 1: 300, 2: 400, 3: 300, 4: 400, 6: 300, 8: 3_000_000}
    docs_df = make_documents(
        spark, {doc_id: "x" * (size - 8) for doc_id, size in sizes.items()}
    )
    group_key = nullif(floor(col("doc_id") / 2), lit(0))
    manifest = collect_by_id(assign_shards(docs_df, capacity=1000, group=group_key))
    shard_by_doc_id = {doc_id: row.shard for doc_id, row in manifest.items()}
    assert shard_by_doc_id == {8: 0, 2: 1, 3: 1, 6: 1, 0: 2, 1: 2, 4: 2}


def test_write_shards_orders_documents_by_slot(spark, tmp_path):
    texts = [generate_text(n, 5) for n in range(50)]
    manifest_df = spark.range(50).selectExpr(
        "id AS doc_id", "int(id % 2) AS shard", "24 - id DIV 2 AS slot"
    )
    write_shards(make_documents(spark, texts), manifest_df, str(tmp_path / "shards"))
    for shard in (0, 1):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        assert pq.read_table(files)["text"].to_pylist() == texts[shard::2][::-1]


@pytest.mark.parametrize("options", [{}, {"capacity": 5, "shards": 5}, {"shards": 0}])
def test_requires_exactly_one_positive_sizing_option(spark, options):
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), **options)
