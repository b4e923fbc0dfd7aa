"""Top-N rankings of trips, stations, trains and routes, all with deterministic tie-breaking."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.functions.labels import route_label
from railclock.operators.dedup import first_non_null_by_key
from railclock.operators.filters import filter_min_support
from railclock.operators.profiles import PROFILE_COLUMNS, late_rates, add_median_delay
from railclock.operators.ranking import (
    filter_most_frequent,
    top_n_rows,
    most_frequent_values,
)
from railclock.reports.geography import CAPITAL

FIRST_TRIP_ORDER = ("file_year", "trip_id", "service_date", "dep_order")
_MEAN_DELAY_SQL = "avg(arr_delay) AS mean_delay"


def build_route_scopes(city: str) -> dict[str, str]:
    """Map each route scope name to the origin prefix that selects its routes."""
    return {"all": "", f"from_{city.lower()}": city}


ROUTE_SCOPES = build_route_scopes(CAPITAL)


def extreme_trips(trips: DataFrame, n: int = 5) -> DataFrame:
    """Return the most delayed arrivals and the earliest departures, which often reveal clock errors."""
    output_columns = [
        "dep_order",
        "trip_id",
        "service_date",
        "origin_name",
        "dest_name",
    ]
    output_columns += ["dep_delay", "arr_delay"]
    stack_expr = (
        "stack(2, 'latest_arrival', -arr_delay, 'earliest_departure', dep_delay)"
    )
    scored_trips = trips.selectExpr(
        *output_columns, f"{stack_expr} AS (list_name, score)"
    )
    top_trips = top_n_rows(
        scored_trips, ["score", "dep_order"], n, within=["list_name"]
    )
    return top_trips.select("list_name", "sort_order", *output_columns)


def worst_busy_stations(trips: DataFrame, busiest: int = 50, n: int = 10) -> DataFrame:
    """Return the ``n`` stations with the highest five-minute late rate among the busiest destinations."""
    station_rates = late_rates(
        trips, ["dest_name"], [5, 10, 15], [F.expr(_MEAN_DELAY_SQL)]
    )
    busy_stations = station_rates.orderBy(F.desc("n_trips"), "dest_name").limit(busiest)
    worst_stations = top_n_rows(busy_stations, [F.desc("late_rate_5"), "dest_name"], n)
    with_median = add_median_delay(worst_stations, trips, "dest_name")
    metric_columns = (name for name in PROFILE_COLUMNS if name in with_median.columns)
    return with_median.select("dest_name", "sort_order", *metric_columns)


def busy_station_history(trips: DataFrame, busiest: int = 50) -> DataFrame:
    """Compute yearly late rates for the destinations with the most trips across all years."""
    busy_station_trips = filter_most_frequent(trips, "dest_name", busiest)
    return late_rates(
        busy_station_trips, ["dest_name", "file_year"], thresholds=[5, 15]
    )


def train_directory(trips: DataFrame) -> DataFrame:
    """List each train number with its first trip's route and operator, its trip count and its date range."""
    usage_aggregates = [
        F.count("*").alias("n_trips"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    ]
    label_columns = ["origin_name", "dest_name", "operator_name"]
    return first_non_null_by_key(
        trips, ["train_number"], label_columns, FIRST_TRIP_ORDER, usage_aggregates
    )


def worst_train_numbers(
    trips: DataFrame, min_trips: int = 10, n: int = 10
) -> DataFrame:
    """Return the trains with the highest 15-minute late rate, each with the route of its first trip."""
    first_trip = F.min(F.struct(*FIRST_TRIP_ORDER, "origin_name", "dest_name"))
    route_columns = (
        first_trip[name].alias(name) for name in ("origin_name", "dest_name")
    )
    train_rates = late_rates(
        trips, ["train_number"], extra=[F.expr(_MEAN_DELAY_SQL), *route_columns]
    )
    worst_trains = top_n_rows(
        filter_min_support(train_rates, min_trips),
        [F.desc("late_rate_15"), "train_number"],
        n,
    )
    return add_median_delay(worst_trains, trips, "train_number").select(
        "train_number", "sort_order", "origin_name", "dest_name", *PROFILE_COLUMNS
    )


def worst_routes(
    trips: DataFrame,
    scopes: Mapping[str, str] = ROUTE_SCOPES,
    min_trips: int = 100,
    n: int = 10,
) -> DataFrame:
    """Return the routes with the highest 60-minute late rate per scope, subject to ``min_trips``."""
    return _top_routes(trips, "late_rate_60", scopes, n, min_trips)


def busiest_routes(
    trips: DataFrame, scopes: Mapping[str, str] = ROUTE_SCOPES, n: int = 10
) -> DataFrame:
    """Return the routes with the most trips per scope."""
    return _top_routes(trips, "n_trips", scopes, n, min_trips=0)


def busiest_stations(trips: DataFrame, city: str = CAPITAL, n: int = 10) -> DataFrame:
    """Return the most frequent origins, destinations, and destinations of trips from ``city``."""
    dest_from_city = F.when(F.col("origin_name").startswith(city), F.col("dest_name"))
    endpoints = trips.select(
        F.col("origin_name").alias("origin"),
        F.col("dest_name").alias("destination"),
        dest_from_city.alias(f"destination_from_{city.lower()}"),
    )
    unpivoted = endpoints.unpivot([], None, "list_name", "station_name")
    top_stations = most_frequent_values(
        unpivoted, "station_name", n, within=["list_name"]
    )
    return top_stations.selectExpr(
        "list_name", "station_name", "sort_order", "n_rows AS n_trips"
    )


def _top_routes(
    trips: DataFrame, metric: str, scopes: Mapping[str, str], n: int, min_trips: int
) -> DataFrame:
    """Return the top ``n`` routes by ``metric`` per scope, treating each direction as a separate route."""
    trips_with_route = trips.withColumn(
        "route", route_label("origin_name", "dest_name")
    )
    route_rates = filter_min_support(
        late_rates(trips_with_route, ["route"], extra=[F.expr(_MEAN_DELAY_SQL)]),
        min_trips,
    )
    scope_matches = (
        F.when(F.col("route").startswith(prefix), name)
        for name, prefix in scopes.items()
    )
    scoped_routes = route_rates.withColumn(
        "scope", F.explode(F.array_compact(F.array(*scope_matches)))
    )
    top_routes = top_n_rows(
        scoped_routes, [F.desc(metric), "route"], n, within=["scope"]
    )
    with_median = add_median_delay(top_routes, trips_with_route, "route")
    return with_median.select("scope", "route", "sort_order", *PROFILE_COLUMNS)
