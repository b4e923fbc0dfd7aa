"""Mergeable sketches of each yearly file, for estimating distinct counts without a rescan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railclock.operators.sketches import (
    estimate_distinct_counts,
    build_distinct_sketches,
)
from railclock.schemas import STOP_EVENTS, PARTITION_COLUMNS
from railclock.sources.files import join_path
from railclock.sources.parquet import read_table, replace_partitions

ALL_YEARS = "all"

# Sketched column -> output column for its approximate distinct count.
_APPROX_COUNT_COLUMNS = {
    "trip_id": "approx_trip_ids",
    "train_number": "approx_train_numbers",
}

_SUMMARY_TABLE = "file_summaries.parquet"
_SUMMARY_SCHEMA = {
    **{name: STOP_EVENTS[name] for name in PARTITION_COLUMNS},
    "n_rows": "bigint",
    **dict.fromkeys(_APPROX_COUNT_COLUMNS, "binary"),
}


def refresh_summaries(events: DataFrame, output_dir: str) -> None:
    """Overwrite the summaries of only the service/year partitions present in ``events``."""
    sketches = build_distinct_sketches(
        events, PARTITION_COLUMNS, list(_APPROX_COUNT_COLUMNS)
    )
    replace_partitions(
        sketches,
        join_path(output_dir, _SUMMARY_TABLE),
        PARTITION_COLUMNS,
        rebalance=False,
    )


def estimate_distinct_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Estimate distinct trips and trains per service, by year and overall, from stored sketches."""
    sketches = read_table(spark, join_path(output_dir, _SUMMARY_TABLE), _SUMMARY_SCHEMA)
    periods = F.array(F.col("file_year").cast("string"), F.lit(ALL_YEARS))
    by_period = sketches.withColumn("period", F.explode(periods))
    estimates = estimate_distinct_counts(
        by_period, ["service", "period"], list(_APPROX_COUNT_COLUMNS)
    )
    return estimates.withColumnsRenamed(_APPROX_COUNT_COLUMNS)
