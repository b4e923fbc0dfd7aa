"""Replay an archived table through a streaming query for backfills and recovery testing."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railclock.functions.columns import ColumnOrName
from railclock.session import unsorted_writes
from railclock.sources.files import HadoopFileSystem, join_path
from railclock.sources.scratch import create_scratch_dir
from railclock.streaming.feed import StreamConfig

# Target input rows and Parquet bytes per state partition. A byte limit alone would not bound task
# memory, because repetitive rows are many times larger in memory than on disk.
_ROWS_PER_STATE_PARTITION = 2_000_000
_BYTES_PER_STATE_PARTITION = 256 * 2**20


def replay_as_stream(
    df: DataFrame,
    start_query: Callable[[StreamConfig], StreamingQuery],
    deal_by: ColumnOrName,
    batches: int = 3,
) -> str:
    """Replay ``df`` as input files for ``start_query`` and return the stream's directory.

    Rows are hash-partitioned into batches on ``deal_by``, so they arrive out of order. The query
    is stopped before the last batch and restarted from its checkpoint.
    """
    spark = df.sparkSession
    root = create_scratch_dir(spark, "replay")
    staging_dir, input_dir, stream_dir = (
        join_path(root, name) for name in ("waiting", "inbox", "stream")
    )
    batched_df = df.withColumn("delivery", F.pmod(F.xxhash64(deal_by), batches))
    with unsorted_writes(spark, batches):
        batched_df.write.partitionBy("delivery").parquet(staging_dir)

    fs = HadoopFileSystem(spark, root)
    fs.make_folder(input_dir)
    batch_dirs = fs.names(staging_dir)
    n_rows = spark.read.schema(batched_df.schema).parquet(staging_dir).count()
    state_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / _ROWS_PER_STATE_PARTITION),
        fs.size(staging_dir) // _BYTES_PER_STATE_PARTITION,
    )
    for run_batches in filter(None, (batch_dirs[:-1], batch_dirs[-1:])):
        n_files = sum(
            len(fs.names(join_path(staging_dir, name))) for name in run_batches
        )
        for name in run_batches:
            fs.rename(
                join_path(staging_dir, name),
                join_path(input_dir, name.replace("=", "-")),
            )
        files_per_batch = math.ceil(n_files / len(run_batches))
        feed = StreamConfig(
            spark,
            input_dir,
            stream_dir,
            files_per_batch,
            state_partitions=state_partitions,
        )
        start_query(feed).awaitTermination()
    return stream_dir
