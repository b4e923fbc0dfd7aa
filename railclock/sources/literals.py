"""Create small DataFrames from in-memory Python rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railclock.schemas import Schema, to_ddl


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a local relation, so Spark knows its size and needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
