"""Source, checkpoint and output configuration for streams over a directory of Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from railclock.schemas import Schema, to_ddl
from railclock.session import session_settings
from railclock.sources.files import HadoopFileSystem, join_path

# Rows can arrive arbitrarily late, so state is never evicted and must be kept off the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state partition retains a write buffer between batches, and an executor holds many.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


@dataclass(frozen=True)
class StreamConfig:
    """Settings for a stream that reads ``inbox`` and keeps its checkpoint and tables in ``folder``.

    Without a trigger ``interval``, such as ``"1 minute"``, the stream processes all available
    files and stops. Restarting with the same folder resumes from the checkpoint.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
    """

    spark: SparkSession
    inbox: str
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, schema: Schema) -> DataFrame:
        """Stream the files under ``inbox`` recursively. Columns missing from a file are null."""
        if not HadoopFileSystem(self.spark, self.inbox).is_folder(self.inbox):
            raise FileNotFoundError(f"Inbox folder not found: {self.inbox}")
        reader = self.spark.readStream.schema(to_ddl(schema)).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(self.inbox)

    def start_updates(
        self, df: DataFrame, on_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start an update-mode query that passes new and changed rows and the batch ID to ``on_batch``."""
        return self.start(df.writeStream.outputMode("update").foreachBatch(on_batch))

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", join_path(self.folder, "progress"))
        settings = dict(STATE_STORE_CONF)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # The query copies the session settings on start, so they can be restored immediately.
        with session_settings(self.spark, settings):
            return writer.trigger(**trigger).start()
