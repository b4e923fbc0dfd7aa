"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned into shards, so clusters of similar vectors are spread evenly. Each
block of queries is run against every shard, and the per-shard top results are merged.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railclock.llm.small_world import NO_NODE, HnswGraph
from railclock.llm.tasks import Columns, map_cogroups, map_groups
from railclock.sources.scratch import materialize

# Number of queries per batch when computing exact scores.
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphConfig:
    """HNSW settings: ``degree`` links per node (doubled on layer 0) from ``build_beam`` candidates."""

    shard_rows: int = 10_000
    degree: int = 16
    build_beam: int = 64

    def __post_init__(self):
        if self.shard_rows < 1 or not 2 <= self.degree <= self.build_beam:
            raise ValueError(
                "shard_rows must be positive, and 2 <= degree <= build_beam"
            )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the distinct ``vec_id`` and ``embedding`` pairs that are valid for search.

    A valid row has a non-null id and a non-null, non-empty, non-zero vector of finite values.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    projected_df = valid_df.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "vec_id", "embedding"
    )
    return projected_df.distinct()


def build_index(vectors: DataFrame, shape: GraphConfig = GraphConfig()) -> DataFrame:
    """Index the rows passing ``filter_valid_vectors`` as a table that can be persisted and reused.

    Each row is one ``node`` of a ``shard``: an ``embedding``, the ``vec_ids`` with exactly that
    vector, and its ``links`` across all layers as one flat array. Other columns are ignored.
    """
    n_shards = max(math.ceil(vectors.count() / shape.shard_rows), 1)
    shard = F.pmod(F.xxhash64("vec_id", "embedding"), n_shards).cast("int")
    sharded_df = filter_valid_vectors(vectors).withColumn("shard", shard)
    embedding_type = sharded_df.schema["embedding"].dataType.simpleString()
    schema = f"shard int, node int, vec_ids array<long>, embedding {embedding_type}, links array<int>"
    keyed_df = sharded_df.withColumn("graph", _graph_key("shard"))
    return materialize(
        map_groups(keyed_df, "graph", partial(_build_shard, shape=shape), schema),
        "index",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    block_rows: int = 10_000,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1. The score is the double-precision inner product of the original vectors, and
    ties are broken by the smaller id. A query's own id is excluded from its results. A larger
    ``beam`` improves recall but is slower.

    Queries must pass ``filter_valid_vectors`` and are compared only with vectors of the same
    dimension. If several query or index rows share an id, their highest score is used.
    """
    if min(k, beam, block_rows) < 1:
        raise ValueError("k, beam and block_rows must be at least 1")
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    nodes_df = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    shard_queries_df = filter_valid_vectors(queries).select(
        "vec_id",
        "embedding",
        F.pmod(F.xxhash64("vec_id", "embedding"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(max_shard))).alias("shard"),
    )
    shard_results_df = map_cogroups(
        *(
            df.withColumn("visit", _graph_key("shard", "block"))
            for df in (nodes_df, shard_queries_df)
        ),
        "visit",
        partial(_search_shard, k=k, beam=max(beam, 2 * k)),
        "query_id long, vec_id long, score double",
    )
    grouped = shard_results_df.repartition("query_id").groupBy("query_id", "vec_id")
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = grouped.agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _graph_key(*key_cols: str) -> Column:
    """Build a grouping key that includes the vector dimension, so each gets separate graphs."""
    return F.concat_ws("/", F.size("embedding"), *key_cols)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _build_shard(rows: pa.Table, shape: GraphConfig) -> Columns:
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows)
    vectors, first_indices, inverse = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    node_ids = np.argsort(permutation)[inverse.ravel()]
    vec_ids = rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
    links, offsets = HnswGraph.build(
        vectors[permutation], shape.degree, shape.build_beam
    ).flat_links()
    return {
        "shard": rows["shard"][: len(vectors)],
        "node": np.arange(len(vectors)),
        "vec_ids": pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(np.bincount(node_ids))], vec_ids
        ),
        "embedding": rows["embedding"].take(first_indices[permutation]),
        "links": pa.ListArray.from_arrays(offsets, links),
    }


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, beam: int) -> Columns:
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes)
    links = nodes["links"].combine_chunks()
    graph = HnswGraph.from_flat(
        vectors, links.values.to_numpy(), links.offsets.to_numpy()
    )
    # Identical vectors have tied scores, so only their smallest ids can reach the top k.
    ids_by_node = [vec_ids[: k + 1] for vec_ids in nodes["vec_ids"].to_pylist()]
    results = {"query_id": [], "vec_id": [], "score": []}
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_matrix = _to_matrix(batch)
        for query_id, query, candidates in zip(
            batch["vec_id"].to_pylist(), query_matrix, graph.search(query_matrix, beam)
        ):
            candidates = candidates[candidates != NO_NODE]
            # Sum left to right so that identical vectors get identical scores in every shard.
            scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            top_mask = scores >= np.sort(scores)[-k - 1 :][0]
            scored_nodes = zip(scores[top_mask].tolist(), candidates[top_mask].tolist())
            ranked = sorted(
                (-score, vec_id)
                for score, node in scored_nodes
                for vec_id in ids_by_node[node]
            )
            top_k = [
                (vec_id, -neg_score)
                for neg_score, vec_id in ranked
                if vec_id != query_id
            ][:k]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += [vec_id for vec_id, _ in top_k]
            results["score"] += [score for _, score in top_k]
    return results
