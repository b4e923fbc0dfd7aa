"""Streaming inference on announced trips using a saved delay model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railclock.model.features import FEATURES
from railclock.model.tree import LateModel
from railclock.sources.files import HadoopFileSystem, join_path
from railclock.sources.literals import create_literal_table
from railclock.sources.parquet import read_table
from railclock.streaming.feed import StreamConfig

ANNOUNCED_TRIPS = {"dep_order": "bigint", **FEATURES}
SCORES = {"dep_order": "bigint", "late_probability": "double"}


def read_current_scores(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Read the scores committed by ``start_scoring``."""
    path = join_path(stream_dir, "scores")
    if not HadoopFileSystem(spark, path).exists(path):
        return create_literal_table(spark, [], SCORES)
    return read_table(spark, path, SCORES)


def start_scoring(feed: StreamConfig, model: LateModel) -> StreamingQuery:
    """Append one score per announced trip; Spark's file sink commits each batch exactly once."""
    scores_df = model.score(feed.read(ANNOUNCED_TRIPS)).select(*SCORES)
    path = join_path(feed.folder, "scores")
    return feed.start(scores_df.writeStream.format("parquet").option("path", path))
