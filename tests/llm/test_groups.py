"""Tests that small intermediate tables use few files and tasks despite many shuffle partitions."""

import pytest

from railclock.llm.components import connected_components
from railclock.llm.groups import materialize_compacted
from railclock.operators.joins import is_broadcastable
from railclock.sources.scratch import materialize
from tests.rows import values

NUM_PARTITIONS = 250


@pytest.fixture
def wide_spark(sliced_spark):
    sliced_spark.conf.set("spark.sql.shuffle.partitions", str(NUM_PARTITIONS))
    return sliced_spark


@pytest.mark.parametrize("n_rows", [5_000, 40_000_000])
def test_small_result_is_compacted_to_one_file_regardless_of_input_size(
    wide_spark, n_rows
):
    counts_df = (
        wide_spark.range(n_rows).selectExpr("id % 5000 AS key").groupBy("key").count()
    )
    compacted_df = materialize_compacted(counts_df, "counts")
    assert len(compacted_df.inputFiles()) == 1 and is_broadcastable(compacted_df)
    assert values(compacted_df) == [(key, n_rows // 5000) for key in range(5000)]


def test_larger_result_is_written_by_multiple_tasks(wide_spark):
    hashes_df = (
        wide_spark.range(1_000_000).selectExpr("xxhash64(id) AS hash").distinct()
    )
    compacted_df = materialize_compacted(hashes_df, "hashes")
    assert 4 < len(compacted_df.inputFiles()) < 16 and compacted_df.count() == 1_000_000


def test_small_graph_runs_fewer_tasks_than_shuffle_partitions(wide_spark):
    sc = wide_spark.sparkContext
    edges_df = materialize(
        wide_spark.range(8).selectExpr("id", "id + 1 AS next"), "links"
    )
    sc.setLocalProperty("spark.jobGroup.id", "small graph")
    try:
        components_df = connected_components(edges_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small graph"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert 0 < sum(stage.numCompletedTasks for stage in stages) < NUM_PARTITIONS
    assert values(components_df) == [(node, 0) for node in range(1, 9)]
