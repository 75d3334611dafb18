"""Approximate nearest neighbour search by Euclidean distance, using one Vamana graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters of identical or similar
vectors do not cause skew. Every query searches every shard, with one block of queries per task, and
the per-shard results are merged by exact distance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from subtally.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from subtally.llm.corpus import deduplicate_by_id
from subtally.llm.spread import materialize
from subtally.llm.vamana import Graph
from subtally.session import task_count

_QUERY_BATCH_SIZE = 256
_INDEX_SCHEMA = "shard long, node long, vec_ids array<long>, embedding array<double>, edges array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    shard_vectors: int = 8192,
    max_degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build a graph index over the valid `vec_id` and `embedding` rows, as a table that can be saved.

    Each row is one `node` in a `shard` of about `shard_vectors` vectors, with its `embedding`, the
    shard's `vec_ids` that share that embedding, and its `edges`. `beam_width` controls the search
    for candidate edges, and `max_degree` and `alpha` control edge pruning.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are dropped, as
    are rows with a null id. Duplicate ids keep their greatest vector. Other columns are ignored,
    and empty input returns no rows.
    """

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        unique_vectors, node_ids = np.unique(
            _to_matrix(table["embedding"]), axis=0, return_inverse=True
        )
        edges = Graph.build(unique_vectors, max_degree, beam_width, alpha).edges
        is_edge = edges < len(unique_vectors)
        vec_ids = table["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        return pa.table(
            {
                "shard": np.full(len(unique_vectors), table["shard"][0].as_py()),
                "node": np.arange(len(unique_vectors)),
                "vec_ids": _to_list_array(vec_ids, np.bincount(node_ids)),
                "embedding": _to_list_array(
                    unique_vectors.ravel(),
                    np.full(len(unique_vectors), unique_vectors.shape[1]),
                ),
                "edges": _to_list_array(edges[is_edge], is_edge.sum(axis=1)),
            }
        )

    shard_id = _hash_partition_id("vec_id", -(-vectors.count() // shard_vectors))
    return materialize(
        _filter_valid_vectors(vectors)
        .withColumn("shard", shard_id)
        .repartition(_num_partitions(vectors), "shard", "dimensions")
        .groupBy("shard", "dimensions")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 96,
    block_queries: int = 8192,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, 1-based `rank`, `vec_id`
    and `score` (the distance in double precision). Ties are broken by ascending `vec_id`.

    `queries` has the same schema and validation rules as the input to `build_index`. A query never
    matches its own id or a vector of a different dimension. A larger `beam_width` improves recall.
    """

    def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not nodes.num_rows or not query_block.num_rows:
            return _RESULT_SCHEMA.empty_table()
        return _search_shard(
            nodes.sort_by("node"), query_block, k, max(beam_width, k + 1)
        )

    queries = materialize(_filter_valid_vectors(queries))
    num_shards = (index.select(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(-(-queries.count() // block_queries), 1)
    keys = ["shard", "block", "dimensions"]
    num_partitions = _num_partitions(index)
    index = index.withColumn("dimensions", size("embedding")).withColumn(
        "block", _explode_partition_ids(num_blocks)
    )
    queries = queries.withColumn(
        "block", _hash_partition_id("vec_id", num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        index.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .cogroup(queries.repartition(num_partitions, *keys).groupBy(*keys))
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Search a shard for each query's top k + 1 nodes, including ties, since one may be a self-match."""
    vectors = _to_matrix(nodes["embedding"])
    queries = _to_matrix(query_block["embedding"])
    id_lists = nodes["vec_ids"].combine_chunks()
    edges = nodes["edges"].combine_chunks()
    degrees = edges.value_lengths().to_numpy()
    adjacency = np.full((len(vectors), max(degrees.max(), 1)), len(vectors))
    adjacency[np.arange(adjacency.shape[1]) < degrees[:, None]] = (
        edges.flatten().to_numpy()
    )
    graph = Graph(vectors, adjacency)
    id_offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
    query_ids = query_block["vec_id"].to_numpy()
    vec_ids = id_lists.flatten().to_numpy()
    results = []

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        candidates = graph.search(batch, beam_width)
        distances = np.column_stack(
            [
                np.linalg.norm(vectors.take(node_ids, 0, mode="clip") - batch, axis=1)
                for node_ids in candidates.T
            ]
        )
        distances[candidates == graph.none] = np.nan
        row, col = np.nonzero(
            ~(distances > np.sort(distances, axis=1)[:, k, None]) & ~np.isnan(distances)
        )
        hit_offsets = sizes_to_offsets(
            np.minimum(np.diff(id_offsets)[candidates[row, col]], k + 1)
        )
        hit_idx = offsets_to_segment_ids(hit_offsets)
        row, col = row[hit_idx], col[hit_idx]
        neighbour_ids = vec_ids[
            id_offsets[candidates[row, col]]
            + np.arange(len(hit_idx))
            - hit_offsets[hit_idx]
        ]
        result = pa.table(
            [query_ids[start + row], neighbour_ids, distances[row, col]], _RESULT_SCHEMA
        )
        results.append(result.filter(query_ids[start + row] != neighbour_ids))
    return pa.concat_tables(results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return (
        deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id", "embedding")
        .filter(is_finite & exists(embedding, lambda x: x != 0))
        .select(
            F.col("vec_id").cast("long"),
            embedding.alias("embedding"),
            size("embedding").alias("dimensions"),
        )
    )


def _num_partitions(df: DataFrame) -> int:
    """Return a fixed partition count, since graph work is CPU-bound and should not be coalesced by size."""
    return 2 * task_count(df.sparkSession)


def _hash_partition_id(key: str, num_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(max(num_partitions, 1)))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return embeddings.combine_chunks().flatten().to_numpy().reshape(len(embeddings), -1)


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
