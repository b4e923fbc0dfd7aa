"""Plans for ranking trips, stations, trains and routes."""

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets.tables import Source, Tables
from railclock.reports import rankings
from railclock.reports.geography import CAPITAL

# Top-N queries scan the trips twice: to rank the groups, then to compute the top groups' medians.
_ROUTE_DELAY_COLUMNS = ("origin_name", "dest_name", "arr_delay")


def extreme_trips(spark: SparkSession, data_dir: Source, n: int = 5) -> DataFrame:
    """Return the most delayed arrivals and the departures furthest ahead of schedule."""
    return rankings.extreme_trips(Tables(spark, data_dir).read("trips"), n)


def worst_busy_stations(
    spark: SparkSession, data_dir: Source, busiest: int = 50, n: int = 10
) -> DataFrame:
    """Return the ``n`` stations with the highest late rate among the busiest destinations."""
    trips = Tables(spark, data_dir).reusable("trips", ["dest_name", "arr_delay"])
    return rankings.worst_busy_stations(trips, busiest, n)


def busy_station_history(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute year-over-year punctuality trends for the 50 busiest destinations."""
    trips = Tables(spark, data_dir).reusable(
        "trips", ["dest_name", "file_year", "arr_delay"]
    )
    return rankings.busy_station_history(trips)


def train_directory(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List each train number with its route, operator, trip count and operating period."""
    return rankings.train_directory(Tables(spark, data_dir).read("trips"))


def worst_train_numbers(
    spark: SparkSession, data_dir: Source, min_trips: int = 10, n: int = 10
) -> DataFrame:
    """Return the ``n`` train numbers with the highest fifteen-minute late rate."""
    columns = ["train_number", *rankings.FIRST_TRIP_ORDER, *_ROUTE_DELAY_COLUMNS]
    trips = Tables(spark, data_dir).reusable("trips", columns)
    return rankings.worst_train_numbers(trips, min_trips, n)


def worst_routes(
    spark: SparkSession,
    data_dir: Source,
    city: str = CAPITAL,
    min_trips: int = 100,
    n: int = 10,
) -> DataFrame:
    """Rank routes with enough trips by sixty-minute late rate, overall and from ``city``."""
    trips = Tables(spark, data_dir).reusable("trips", _ROUTE_DELAY_COLUMNS)
    return rankings.worst_routes(trips, rankings.build_route_scopes(city), min_trips, n)


def busiest_routes(
    spark: SparkSession, data_dir: Source, city: str = CAPITAL, n: int = 10
) -> DataFrame:
    """Return the top routes by trip count with their delays, overall and from ``city``."""
    trips = Tables(spark, data_dir).reusable("trips", _ROUTE_DELAY_COLUMNS)
    return rankings.busiest_routes(trips, rankings.build_route_scopes(city), n)


def busiest_stations(
    spark: SparkSession, data_dir: Source, city: str = CAPITAL, n: int = 10
) -> DataFrame:
    """Return the top origins, destinations, and destinations from ``city`` by trip count."""
    return rankings.busiest_stations(Tables(spark, data_dir).read("trips"), city, n)
