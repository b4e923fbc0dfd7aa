import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from railclock.session import build_session

pytest.register_assert_rewrite("tests.comparison")

# Test queries are short-lived, so C1-only JIT compilation is faster than waiting for C2.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """A session in a time zone with daylight saving time, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def sliced_spark(spark):
    """A session with partition coalescing and auto-broadcast disabled to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def open_files(spark, monkeypatch) -> list[int]:
    """Record each partitioned write's per-task open file limit; 0 means a sort-based write."""
    original_partition_by = DataFrameWriter.partitionBy
    writer_limits = []

    def spy_partition_by(writer, *columns):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return writer_limits


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
