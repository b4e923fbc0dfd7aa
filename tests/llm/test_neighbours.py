"""Tests for sharded HNSW nearest-neighbour search against brute-force search."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from railclock.llm import queries
from railclock.llm.neighbours import GraphConfig, build_index, search_index
from railclock.llm.small_world import HnswGraph
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.rows import collect_records, values


def vectors(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def recall_at_k(results, matrix, query_ids, k=20):
    scores = matrix[query_ids] @ matrix.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    nearest = np.argsort(-scores, kind="stable")[:, :k]
    expected = {
        (query, neighbour)
        for query, row in zip(query_ids, nearest)
        for neighbour in row
    }
    return len(expected & {(row["query_id"], row["vec_id"]) for row in results}) / len(
        expected
    )


@pytest.mark.parametrize("kind", ["even", "of all lengths", "a third in one crowd"])
def test_recall_across_multiple_shards_and_blocks(sliced_spark, kind):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 32))
    if kind == "of all lengths":
        matrix *= rng.lognormal(size=(6000, 1))
    if kind == "a third in one crowd":
        matrix[::3] = matrix[0] + matrix[::3] / 20
    vectors_df = vectors(sliced_spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, GraphConfig(shard_rows=3000))
    assert values(index.selectExpr("explode(vec_ids) AS id"), "id") == list(range(6000))

    neighbours_df = search_index(
        index, vectors_df.filter("vec_id % 100 = 0"), block_rows=25
    )
    results = collect_records(neighbours_df.orderBy("query_id", "rank"))
    assert [row["rank"] for row in results] == list(range(1, 21)) * 60
    assert recall_at_k(results, matrix, np.arange(0, 6000, 100)) > 0.95
    exact_scores = [matrix[row["query_id"]] @ matrix[row["vec_id"]] for row in results]
    assert [row["score"] for row in results] == pytest.approx(exact_scores, rel=1e-12)
    assert "Join" not in get_physical_plan(neighbours_df)


def test_graph_layers_shrink_and_round_trip_through_serialization():
    matrix = np.random.default_rng(2).normal(size=(600, 8))
    graph = HnswGraph.build(matrix, degree=4, beam=16)
    assert [layer.shape for layer in graph.layers] == [
        (600, 8),
        (150, 4),
        (37, 4),
        (9, 4),
        (2, 4),
    ]
    restored = HnswGraph.from_flat(matrix, *graph.flat_links())
    assert all(
        np.array_equal(*pair)
        for pair in zip(graph.layers, restored.layers, strict=True)
    )


def test_duplicate_vectors_share_a_node_and_ties_break_by_smallest_id(spark):
    vectors_df = vectors(
        spark, [(n, [1.0, 0.5]) for n in range(300)] + [(300, [2.0, 0.0])]
    )
    index = build_index(vectors_df, GraphConfig(shard_rows=101))
    assert index.count() == 4
    neighbours_df = search_index(index, vectors_df.filter("vec_id = 1"), k=4)
    assert values(neighbours_df) == [
        (1, 1, 300, 2),
        (1, 2, 0, 1.25),
        (1, 3, 2, 1.25),
        (1, 4, 3, 1.25),
    ]


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1e150, 0.0]),
        (2, [-1.0, 1.0]),
        (2, [-1.0, 1.0]),
        (2, [-2.0, 0.0]),
    ]
    other_rows = [
        (3, [1.0, 2.0, 3.0]),
        (4, [1.0, 1.0, 1.0]),
        (5, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        vectors(spark, [*enumerate(invalid_vectors, 10), *valid_rows, *other_rows])
    )
    assert values(search_index(build_index(vectors_df), vectors_df)) == [
        (1, 1, 2, -1e150),
        (2, 1, 1, -1e150),
        (3, 1, 4, 6),
        (4, 1, 3, 6),
    ]


def test_empty_index_or_queries_return_no_results(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).isEmpty()
    assert search_index(build_index(single_row_df), empty_df).isEmpty()


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = pq.read_table(Path(sample_dir, "embeddings.parquet")).sort_by("vec_id")
    matrix = np.array(embeddings["embedding"].to_pylist())
    assert embeddings["vec_id"].to_pylist() == list(range(len(matrix)))
    results = collect_records(queries.nearest_embeddings(spark, sample_dir))
    assert recall_at_k(results, matrix, np.arange(0, len(matrix), 20)) > 0.95
