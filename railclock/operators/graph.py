"""Label propagation over an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.sources.files import join_path
from railclock.sources.scratch import create_scratch_dir


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Assign each reachable node the smallest label among its nearest seeds, and the hop count.

    ``edges`` holds undirected node pairs. It is read once per hop, so it should be materialized.
    ``seeds`` holds one ``label`` per ``node``. The result has columns ``node``, ``label`` and
    ``hops``.

    This is a multi-source breadth-first search with no depth limit. Each hop is written to shared
    storage to truncate the lineage, so losing an executor recomputes at most one hop.
    """
    spark = edges.sparkSession
    directed_edges = edges.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (source, node)"
    )
    scratch_dir = create_scratch_dir(spark, "hops")
    new_nodes = seeds.selectExpr("node", "label", "0 AS hops")
    reader = spark.read.schema(new_nodes.schema)
    hop_paths = []
    for hop in count():
        hop_paths.append(join_path(scratch_dir, f"hop-{hop}"))
        new_nodes.write.parquet(hop_paths[-1])
        frontier = reader.parquet(hop_paths[-1]).withColumnRenamed("node", "source")
        if frontier.isEmpty():
            return reader.parquet(*hop_paths)
        # Any visited neighbour of the frontier was reached in one of the last two hops.
        new_nodes = (
            directed_edges.join(frontier, "source")
            .join(reader.parquet(*hop_paths[-2:]), "node", "left_anti")
            .groupBy("node")
            .agg(F.min("label").alias("label"), (F.min("hops") + 1).alias("hops"))
        )
