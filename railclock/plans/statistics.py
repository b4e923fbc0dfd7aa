"""Plans for delay distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets.enrich import attach_dest_region, attach_weather
from railclock.datasets.tables import Source, Tables
from railclock.reports import advice, correlations, distributions


def delay_class_mix(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count trips per delay class by trip length, arrival hour and month."""
    return distributions.delay_class_mix(Tables(spark, data_dir).read("trips"))


def delay_densities(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate densities of arrival delay by trip length, and of departure vs. arrival delay."""
    return distributions.delay_densities(Tables(spark, data_dir).read("trips"))


def delay_propagation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare arrival with departure delay, showing whether delays shrink, persist or grow."""
    return distributions.delay_propagation(Tables(spark, data_dir).read("trips"))


def train_frequency_histogram(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute a histogram of trip counts per train number."""
    return distributions.train_frequency_histogram(
        Tables(spark, data_dir).read("trips")
    )


def trip_ordinal_codes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Ordinal-encode the trips' string columns, including the trip ID, in sorted order."""
    required_columns = [
        "dep_order",
        "scheduled_duration",
        *correlations.ORDINAL_ENCODED_COLUMNS,
    ]
    return correlations.trip_ordinal_codes(
        Tables(spark, data_dir).reusable("trips", required_columns)
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute pairwise correlations between all columns of the enriched trips."""
    return correlations.feature_correlations(Tables(spark, data_dir).enriched_trips())


def late_arrival_correlates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank trip columns by their correlation with the fifteen-minute late flag."""
    return correlations.late_arrival_correlates(
        Tables(spark, data_dir).enriched_trips()
    )


def travel_advice(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Test whether morning, weekend, short-distance and mild-weather trips are late less often."""
    tables = Tables(spark, data_dir)
    trips = attach_dest_region(tables.read("trips"), tables.read("stations"))
    return advice.travel_advice(attach_weather(trips, tables.reusable("weather_daily")))
