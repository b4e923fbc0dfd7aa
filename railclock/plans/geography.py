"""Plans for delay analysis by region, route and network location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets.tables import Source, Tables
from railclock.reports import geography, journeys, network
from railclock.reports.geography import CAPITAL
from railclock.sources.scratch import materialize

LARGE_CITIES = ("Lyon", "Nantes", "Marseille", "Lille")


def delays_by_dest_region(
    spark: SparkSession, data_dir: Source, rank_by: int = 15
) -> DataFrame:
    """Rank destination regions by late rate at the ``rank_by`` threshold across all years."""
    return geography.delays_by_dest_region(
        Tables(spark, data_dir).located_trips(), rank_by
    )


def delays_by_origin_region(
    spark: SparkSession, data_dir: Source, rank_by: int = 15
) -> DataFrame:
    """Rank origin regions by late rate at the ``rank_by`` threshold across all years."""
    return geography.delays_by_origin_region(
        Tables(spark, data_dir).located_trips(), rank_by
    )


def delays_by_segment(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate delays by origin station segment (national, regional or local)."""
    return geography.delays_by_segment(Tables(spark, data_dir).located_trips())


def delays_by_region_month(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the five-minute late rate by destination region and calendar month."""
    return geography.delays_by_region_month(Tables(spark, data_dir).located_trips())


def delays_by_department(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the mean and median arrival delay by destination department."""
    return geography.delays_by_department(Tables(spark, data_dir).located_trips())


def delays_by_corridor(
    spark: SparkSession, data_dir: Source, origin: str = CAPITAL
) -> DataFrame:
    """Rank the high-speed corridors from ``origin`` by fifteen-minute late rate."""
    tables = Tables(spark, data_dir)
    return geography.delays_by_corridor(
        tables.located_trips(), tables.read("label_maps"), origin
    )


def corridor_coverage(
    spark: SparkSession, data_dir: Source, origin: str = CAPITAL
) -> DataFrame:
    """Count high-speed trips from ``origin`` by activity to show gaps in corridor coverage."""
    tables = Tables(spark, data_dir)
    return geography.corridor_coverage(
        tables.located_trips(), tables.read("label_maps"), origin
    )


def delays_by_distance(
    spark: SparkSession, data_dir: Source, n_bins: int = 10, min_trips: int = 5000
) -> DataFrame:
    """Aggregate delays by equal-width bins of trip distance."""
    return geography.delays_by_distance(
        Tables(spark, data_dir).read("trips"), n_bins, min_trips
    )


def route_delays_by_hour(
    spark: SparkSession,
    data_dir: Source,
    origin: str = CAPITAL,
    destinations: Sequence[str] = LARGE_CITIES,
    min_trips: int = 100,
) -> DataFrame:
    """Aggregate delays by departure hour for trips from ``origin`` ending in ``destinations``."""
    trips = Tables(spark, data_dir).read("trips")
    return geography.route_delays_by_hour(trips, origin, destinations, min_trips)


def stop_to_stop_delays(
    spark: SparkSession, data_dir: Source, min_journeys: int = 100
) -> DataFrame:
    """Aggregate delays by departure hour and station pair, including intermediate stops."""
    tables = Tables(spark, data_dir)
    point_names = materialize(journeys.point_names(tables.read("stop_events")), "names")
    return journeys.stop_to_stop_delays(
        tables.reusable("stop_delays"), point_names, min_journeys
    )


def journey_delays_by_hour(
    spark: SparkSession,
    data_dir: Source,
    origin: str = CAPITAL,
    destination: str = LARGE_CITIES[0],
    min_journeys: int = 100,
) -> DataFrame:
    """Aggregate delays by departure hour for trains stopping in ``origin`` then ``destination``."""
    tables = Tables(spark, data_dir)
    point_names = materialize(journeys.point_names(tables.read("stop_events")), "names")
    stops = tables.reusable("stop_delays")
    return journeys.delays_between(
        stops, point_names, origin, destination, min_journeys
    )


def best_departure_slots(
    spark: SparkSession, data_dir: Source, min_trips: int = 10
) -> DataFrame:
    """Return the most and least punctual departure hours for each route with enough trips."""
    return geography.best_departure_slots(
        Tables(spark, data_dir).read("trips"), min_trips
    )


def stop_delays_by_region(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute regional punctuality over all station stops, so through traffic is also counted."""
    tables = Tables(spark, data_dir)
    return network.stop_delays_by_region(
        tables.read("stop_delays"), tables.read("stations")
    )


def section_delay_gain(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the change in delay between each pair of consecutive timing points."""
    return network.section_delay_gain(Tables(spark, data_dir).read("stop_delays"))


def station_dwell_overruns(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the change in delay during dwell time at each station."""
    return network.station_dwell_overruns(Tables(spark, data_dir).read("stop_delays"))


def delay_onset_points(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the timing points where delays first reach five minutes, with recovery statistics."""
    return network.delay_onset_points(Tables(spark, data_dir).read("stop_delays"))
