"""Plans that publish reports and dashboard tables and return the written data."""

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets.tables import Source, Tables
from railclock.jobs import publish
from railclock.jobs.archive import ensure_stored
from railclock.sources.scratch import create_scratch_dir


def annual_delay_report(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Publish annual delays by region, station segment, activity, operator, month and weekday."""
    clean_dir = ensure_stored(Tables(spark, data_dir), "trips", "stations")
    return publish.publish_annual_report(
        spark, clean_dir, create_scratch_dir(spark, "report")
    )


def multi_year_delay_report(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Publish chart-ready late rates per service by region, weekday and hour across all years."""
    clean_dir = ensure_stored(Tables(spark, data_dir), "trips", "stations")
    return publish.publish_multi_year_report(
        spark, clean_dir, create_scratch_dir(spark, "report")
    )


def weather_impact_report(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Publish delays by binned snow, rain, visibility, gusts, and max and min temperature."""
    clean_dir = ensure_stored(
        Tables(spark, data_dir), "trips", "stations", "weather_daily"
    )
    return publish.publish_weather_report(
        spark, clean_dir, create_scratch_dir(spark, "report")
    )


def dashboard_extract(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Publish additive counts and sums that a dashboard can filter and re-aggregate."""
    return publish.refresh_dashboard_extract(
        spark, data_dir, create_scratch_dir(spark, "dashboard")
    )


def dashboard_rollup(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Publish dashboard totals and subtotals, including exact medians, which are not additive."""
    return publish.publish_dashboard_rollup(
        spark, data_dir, create_scratch_dir(spark, "dashboard")
    )
