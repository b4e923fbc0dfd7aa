"""Fast approximate queries with bounded memory and documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets.tables import Source, Tables
from railclock.jobs.summaries import estimate_distinct_totals, refresh_summaries
from railclock.operators import sketches
from railclock.schemas import PARTITION_COLUMNS
from railclock.sources.scratch import create_scratch_dir


def approx_delay_quantiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per service and year, within 0.02% rank error."""
    trips = Tables(spark, data_dir).read("trips")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_quantiles(
        trips, "arr_delay", PARTITION_COLUMNS, quantiles
    ).withColumnsRenamed(
        {"n_values": "n_trips", "min": "min_delay", "max": "max_delay"}
    )


def approx_distinct_trips(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate distinct trips and train numbers per yearly file and service from stored sketches."""
    summary_dir = create_scratch_dir(spark, "summaries")
    refresh_summaries(Tables(spark, data_dir).read("stop_events"), summary_dir)
    return estimate_distinct_totals(spark, summary_dir)


def approx_busiest_points(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find the timing points with at least 0.5% of all stop events, to within 0.1%."""
    events = Tables(spark, data_dir).read("stop_events")
    return sketches.estimate_frequent_values(
        events, "point_name", share=0.005, error=0.001
    )
