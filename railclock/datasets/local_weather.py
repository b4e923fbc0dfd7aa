"""Station-level weather from the nearest reporting site, instead of regional averages."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.stations import get_station_positions
from railclock.datasets.trips import GROUPING_KEY
from railclock.datasets.weather import (
    to_metric,
    clean_observations,
    aggregate_weather_totals,
)
from railclock.functions.measures import (
    KMH_PER_KNOT,
    MM_PER_INCH,
    fahrenheit_to_celsius,
)
from railclock.functions.times import truncate_to_hour
from railclock.operators.joins import broadcast_if_small, salted_join_to_groups
from railclock.operators.nearest import SiteIndex
from railclock.parallel import run_concurrently
from railclock.sources.scratch import materialize

# Maximum station-to-site distance, in degrees, for matching daily weather to a trip.
LOCAL_RADIUS_DEGREES = 0.5


def aggregate_daily_by_site(
    observations: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Aggregate observations to one row per lowland site and ``obs_date``, in metric units."""
    valid_obs = clean_observations(observations).filter("obs_date IS NOT NULL")
    readings = to_metric(
        aggregate_weather_totals(valid_obs, ["obs_date", "lat", "lon"])
    )
    return readings.selectExpr(
        "obs_date", "lat AS site_lat", "lon AS site_lon", *measures
    )


def aggregate_hourly_by_site(hourly_obs: DataFrame) -> DataFrame:
    """Compute mean temperature, mean rain and max gust per lowland site and wall-clock ``hour``."""
    valid_obs = clean_observations(hourly_obs).filter("read_at IS NOT NULL")
    site_cols = [F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon")]
    return valid_obs.groupBy(truncate_to_hour("read_at").alias("hour"), *site_cols).agg(
        fahrenheit_to_celsius(F.avg("temp_f")).alias("temperature_c"),
        (F.avg("rain_in") * MM_PER_INCH).alias("rain_mm"),
        (F.max("gust_kn") * KMH_PER_KNOT).alias("gust_kmh"),
    )


def attach_nearest_reading(
    df: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    station: str,
    period: str,
    within: float = math.inf,
) -> DataFrame:
    """Add the nearest reading for each row's ``period``, and its ``site_distance`` in degrees.

    ``readings`` must be unique on ``period``, ``site_lat`` and ``site_lon``. The nearest-neighbour
    search runs once per station and period, not per row. Rows with no station coordinates or no
    matching site get nulls.
    """
    df, site_index = run_concurrently(
        df.sparkSession,
        lambda: materialize(df, "visits"),
        lambda: SiteIndex.of(materialize(readings, "readings"), [period]),
    )
    positions = get_station_positions(stations).withColumnRenamed(
        "station_code", station
    )
    visit_counts = df.groupBy(station, period).agg(F.count("*").alias("n_visits"))
    nearest = site_index.nearest(
        visit_counts.join(broadcast_if_small(positions), station, "left"), within
    )
    distance = F.expr("hypot(lat - site_lat, lon - site_lon)")
    matches = materialize(
        nearest.withColumn("site_distance", distance).drop("lat", "lon"), "nearest"
    )
    joined = salted_join_to_groups(
        df, matches, [station, period], "n_visits", F.struct(*df.columns)
    )
    return joined.drop("n_visits")


def attach_local_weather(
    trips: DataFrame, stations: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each trip with the daily gust, max temperature and rain near its destination."""
    readings = aggregate_daily_by_site(observations, ["gust_kmh", "max_c", "rain_mm"])
    return attach_nearest_reading(
        trips.select("dep_order", "dest_code", "service_date", "arr_delay"),
        stations,
        readings.withColumnRenamed("obs_date", "service_date"),
        station="dest_code",
        period="service_date",
        within=LOCAL_RADIUS_DEGREES,
    ).drop("site_distance")


def build_stops_with_hourly_weather(
    events: DataFrame, stations: DataFrame, hourly_obs: DataFrame
) -> DataFrame:
    """Return each stop with hourly readings from the nearest reporting site, at any distance.

    A stop groups the arrival and departure records of one trip and rank, even if other fields are
    null. Its hour comes from the earliest observed time, falling back to the estimated and then
    the scheduled time.
    """
    earliest_times = (
        F.min(name) for name in ("observed_at", "estimated_at", "scheduled_at")
    )
    stops = (
        events.filter("event_type IN ('A', 'D')")
        .groupBy(*GROUPING_KEY, "point_rank")
        .agg(
            F.expr("min(source_order) AS stop_order"),
            F.expr("min_by(point_code, source_order) AS point_code"),
            truncate_to_hour(F.coalesce(*earliest_times)).alias("stop_hour"),
        )
        .select("stop_order", "trip_id", "point_rank", "point_code", "stop_hour")
    )
    readings = aggregate_hourly_by_site(hourly_obs).withColumnRenamed(
        "hour", "stop_hour"
    )
    matched = attach_nearest_reading(
        stops, stations, readings, "point_code", "stop_hour"
    )
    site_cols = ["site_lat", "site_lon", "site_distance"]
    return matched.select(
        *stops.columns, *site_cols, "temperature_c", "rain_mm", "gust_kmh"
    )
