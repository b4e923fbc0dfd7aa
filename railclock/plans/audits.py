"""Profiling and data-quality checks for the raw input and the tables derived from it."""

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets.tables import Source, Tables
from railclock.operators.profiling import profile_columns, distinct_counts, value_counts
from railclock.operators.quantiles import numeric_summary
from railclock.operators.ranking import preview
from railclock.reports import audits
from railclock.schemas import PARTITION_COLUMNS


def stop_event_file_preview(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the first five rows of each yearly file."""
    first_rows = preview(
        Tables(spark, data_dir).read("stop_events"),
        "source_order",
        within=PARTITION_COLUMNS,
    )
    preview_cols = [
        "trip_id",
        "service_date",
        "point_name",
        "event_type",
        "scheduled_at",
        "observed_at",
    ]
    return first_rows.select(
        *PARTITION_COLUMNS, "row_no", "source_order", *preview_cols
    )


def stop_event_column_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the type, null count and exact distinct count of each stop-event column."""
    return profile_columns(Tables(spark, data_dir).read("stop_events"))


def distinct_trips_and_trains(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return exact distinct counts of trip IDs and train numbers, reading only those two columns."""
    return distinct_counts(
        Tables(spark, data_dir).read("stop_events"), ["trip_id", "train_number"]
    )


def stop_event_value_counts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count stop events per timing point, point type, operator, activity and traction mode."""
    columns = ["point_name", "point_type", "operator_name", "activity", "traction"]
    events = Tables(spark, data_dir).read("stop_events")
    return value_counts(events, columns, keep_null=["point_name"])


def distance_summary(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of distance per yearly file."""
    summary = numeric_summary(
        Tables(spark, data_dir).read("stop_events"), "distance_m", PARTITION_COLUMNS
    )
    distance_cols = ("mean", "stddev", "min", "q1", "median", "q3", "max")
    return summary.withColumnsRenamed({name: f"{name}_m" for name in distance_cols})


def missing_times_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report rows with missing timestamps or other required values, per yearly file."""
    return audits.missing_times(Tables(spark, data_dir).read("stop_events"))


def cleaning_loss(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the rows and trips dropped by each cleaning stage, per yearly file."""
    return audits.cleaning_loss(Tables(spark, data_dir).read("stop_events"))


def duplicate_endpoints(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return departures and arrivals recorded more than once for the same trip and engine."""
    return audits.duplicate_endpoints(Tables(spark, data_dir).read("stop_events"))


def endpoints_first_recorded(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Deduplicate departures and arrivals, keeping the first recorded row."""
    return audits.endpoints_first_recorded(Tables(spark, data_dir).read("stop_events"))


def endpoints_most_complete(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Deduplicate departures and arrivals, keeping the most complete row."""
    return audits.endpoints_most_complete(Tables(spark, data_dir).read("stop_events"))


def ambiguous_endpoints(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return rows that could be either a departure or an arrival, which ingestion drops."""
    return audits.ambiguous_endpoints(Tables(spark, data_dir).read("stop_events"))


def endpoint_coverage(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the trips with a departure, an arrival or both, per yearly file."""
    return audits.endpoint_coverage(Tables(spark, data_dir).read("stop_events"))


def trips_split_across_files(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return trips that ingestion drops because their endpoints are in different yearly files."""
    return audits.trips_split_across_files(Tables(spark, data_dir).read("stop_events"))


def reversed_trips(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return all columns of clean trips that arrive before they depart, to trace bad timestamps."""
    return audits.reversed_trips(Tables(spark, data_dir).read("trips"))


def suspect_trips(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return clean trips that arrive before they depart or have a duplicate ID within their file."""
    return audits.suspect_trips(
        Tables(spark, data_dir).reusable("trips", audits.SUSPECT_COLUMNS)
    )


def trip_table_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Summarize clean trips in one row: duplicate keys, missing times, shared IDs, reversed trips."""
    return audits.trip_table_health(Tables(spark, data_dir).read("trips"))


def multi_code_stations(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return stations that list multiple codes or segments."""
    return audits.multi_code_stations(Tables(spark, data_dir).read("stations_raw"))


def station_code_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report station codes that are unknown, duplicated or lack a region, with affected trips."""
    tables = Tables(spark, data_dir)
    return audits.station_code_audit(tables.read("trips"), tables.read("stations"))


def regularity_column_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the type, null count and distinct count per column of the operator's monthly data."""
    return profile_columns(Tables(spark, data_dir).read("regularity"))


def regularity_month_coverage(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count rows and routes per month in the operator's data, to show missing and sparse months."""
    return audits.month_coverage(Tables(spark, data_dir).read("regularity"))


def station_list_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count missing and populated values per station-list column, and stations per segment."""
    return audits.station_list_profile(Tables(spark, data_dir).read("stations_raw"))
