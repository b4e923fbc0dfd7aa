"""Enrich trips with station, calendar, regional weather and service register data.

Each lookup table is broadcast after a size check, which avoids shuffling the trips.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.calendars import flag_holidays
from railclock.datasets.stations import get_station_regions
from railclock.functions.bins import DELAY_BINS
from railclock.operators.filters import select_and_rename, drop_incomplete, filter_range
from railclock.operators.joins import broadcast_if_small
from railclock.schemas import WEATHER_MEASURES

# The weather study starts after the pandemic years, whose traffic was atypical.
WEATHER_YEARS = (2022, 2024)

# Hail and tornadoes are too rare to study.
WEATHER_EVENTS = ("frost", "rain", "snow", "thunder")

UNKNOWN = "unknown"

# Maps each station column to its suffix in the origin_* and dest_* output columns.
_STATION_FIELDS = {
    "station_code": "code",
    "segment": "segment",
    "department_code": "department_code",
    "department_name": "department_name",
    "region_name": "region",
}

STATION_COLUMNS = tuple(
    f"{prefix}_{suffix}"
    for prefix in ("origin", "dest")
    for suffix in _STATION_FIELDS.values()
    if suffix != "code"
)


def attach_stations(
    trips: DataFrame, stations: DataFrame, prefixes: Sequence[str] = ("origin", "dest")
) -> DataFrame:
    """Add the segment, department and region of the origin and/or destination station.

    Unmatched codes yield nulls. Duplicate codes in ``stations`` fan out the trip rows; the station
    code audit reports these.
    """
    stations = broadcast_if_small(stations)
    for prefix in prefixes:
        renames = {
            column: f"{prefix}_{suffix}" for column, suffix in _STATION_FIELDS.items()
        }
        trips = trips.join(
            select_and_rename(stations, renames), f"{prefix}_code", "left"
        )
    return trips


def attach_dest_region(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add only ``dest_region``. Unlike ``attach_stations``, this never duplicates a trip."""
    regions = get_station_regions(stations).toDF("dest_code", "dest_region")
    return trips.join(broadcast_if_small(regions), "dest_code", "left")


def enrich_trips(
    trips: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add origin and destination station columns, ``is_holiday`` and ``delay_class`` (0 to 8)."""
    enriched = flag_holidays(attach_stations(trips, stations), holidays)
    return enriched.withColumn("delay_class", DELAY_BINS.index("arr_delay"))


def attach_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Join daily weather on ``dest_region`` and service date, and add a ``has_weather`` flag."""
    daily_weather = weather.selectExpr(
        "region_name AS dest_region",
        "obs_date AS service_date",
        "true AS has_weather",
        *WEATHER_MEASURES,
        *WEATHER_EVENTS,
    )
    joined = trips.join(
        broadcast_if_small(daily_weather), ["dest_region", "service_date"], "left"
    )
    return joined.fillna(False, subset=["has_weather"])


def build_weather_study_trips(
    trips: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    years: tuple[int, int] = WEATHER_YEARS,
) -> DataFrame:
    """Filter trips to a range of years and join their stations and destination weather."""
    filtered_trips = filter_range(trips, "file_year", *years)
    return attach_weather(attach_stations(filtered_trips, stations), weather)


def attach_service_category(trips: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``category`` and ``activity_family`` from the service register for the trip's year.

    Conflicting entries resolve to the minimum. Unmatched trips get ``unknown`` in both columns.
    """
    join_keys = {
        "ref_year": "file_year",
        "activity": "arr_activity",
        "operator_name": "operator_name",
    }
    label_cols = ["category", "activity_family"]
    lookup = (
        drop_incomplete(register, label_cols)
        .groupBy(*join_keys)
        .agg(F.min(F.struct(*label_cols)).alias("entry"))
        .select(*join_keys, "entry.*")
        .withColumnsRenamed(join_keys)
    )
    joined = trips.join(broadcast_if_small(lookup), list(join_keys.values()), "left")
    return joined.fillna(UNKNOWN, subset=label_cols)
