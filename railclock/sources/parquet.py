"""Parquet table I/O: reads with an explicit schema, full overwrites and partition overwrites."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from railclock.schemas import Schema, to_ddl
from railclock.sources.files import HadoopFileSystem, join_path

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table with an explicit schema, keeping partition columns in schema order."""
    df = spark.read.schema(to_ddl(schema)).parquet(path)
    return df if df.columns == list(schema) else df.select(*schema)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    **options: str,
) -> DataFrame:
    """Overwrite the table at ``path`` using the given writer ``options``, then read it back."""
    _build_writer(df, partition_by, "static", rebalance).options(**options).parquet(
        path
    )
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns) if partition_by else stored


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    requested: Iterable[Sequence[object]] = (),
    rebalance: bool = True,
) -> None:
    """Overwrite the partitions present in ``df`` and leave the others untouched.

    Partitions listed in ``requested`` are overwritten even if ``df`` has no rows for them, so an
    empty reload does not leave stale data behind.
    """
    fs = HadoopFileSystem(df.sparkSession, path)
    partition_dirs = [
        _partition_path(path, partition_by, values) for values in requested
    ]
    existing_files = (
        {directory: fs.names(directory) for directory in partition_dirs}
        if fs.exists(path)
        else {}
    )
    _build_writer(df, partition_by, "dynamic", rebalance).parquet(path)
    for directory, old_files in existing_files.items():
        if old_files and fs.names(directory) == old_files:
            df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(directory)


def is_complete(fs: HadoopFileSystem, path: str) -> bool:
    """Return whether ``write_table`` completed at ``path``, based on the ``_SUCCESS`` marker."""
    return fs.exists(join_path(path, "_SUCCESS"))


def _build_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str, rebalance: bool
) -> DataFrameWriter:
    # Rebalancing prevents every task from writing a small file to every partition. Unlike
    # repartitioning, it also splits a skewed partition across multiple tasks.
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def _partition_path(path: str, columns: Sequence[str], values: Sequence[object]) -> str:
    def escape(value: object) -> str:
        return _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )

    return join_path(
        path, *(f"{name}={escape(value)}" for name, value in zip(columns, values))
    )
