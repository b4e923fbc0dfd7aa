"""Station dimension: one row per station code, with position, segment, department and region."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railclock.functions.stations import (
    highest_priority_segment,
    department_code,
    split_list_field,
    parse_position,
    station_code,
)
from railclock.operators.filters import drop_incomplete
from railclock.operators.joins import broadcast_if_small
from railclock.schemas import STATIONS


def explode_station_codes(raw: DataFrame) -> DataFrame:
    """Explode ``uic_codes`` into one row per ``uic_code``, keeping stations with no codes."""
    return raw.withColumn("uic_code", F.explode_outer(split_list_field("uic_codes")))


def append_stations(stations: DataFrame, extra: DataFrame) -> DataFrame:
    """Append stations missing from the published list, filling absent columns with nulls."""
    return stations.unionByName(extra, allowMissingColumns=True)


def attach_departments(stations: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the department's name and region, or nulls for an unknown department."""
    return stations.join(broadcast_if_small(departments), "department_code", "left")


def build_stations(
    raw: DataFrame, extra: DataFrame, departments: DataFrame
) -> DataFrame:
    """Build the station table. Rows are not deduplicated, so station codes may not be unique."""
    parsed = explode_station_codes(raw).withColumns(
        {
            **parse_position("geo_position"),
            "segment": highest_priority_segment("segments"),
            "station_code": station_code("uic_code"),
            "department_code": department_code("commune_code"),
        }
    )
    return attach_departments(append_stations(parsed, extra), departments).select(
        *STATIONS
    )


def find_stations(
    stations: DataFrame,
    *columns: str,
    equals: str | None = None,
    contains: str | None = None
) -> DataFrame:
    """Filter stations by exact match, substring match or both on any of ``columns``."""

    def matches(value: Column) -> Column:
        is_equal = F.lit(True) if equals is None else value == equals
        return is_equal if contains is None else is_equal & value.contains(contains)

    return stations.filter(reduce(or_, (matches(F.col(name)) for name in columns)))


def get_station_regions(stations: DataFrame) -> DataFrame:
    """Return one region per station code (the minimum on conflict), so joins cannot fan out."""
    valid_stations = drop_incomplete(stations, ["station_code", "region_name"])
    return valid_stations.groupBy("station_code").agg(
        F.expr("min(region_name) AS region_name")
    )


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return one position per station code, resolving conflicts by lowest ``lat``, then ``lon``."""
    valid_stations = drop_incomplete(stations, ["station_code", "lat", "lon"])
    positions = valid_stations.groupBy("station_code").agg(
        F.expr("min(struct(lat, lon)) AS spot")
    )
    return positions.select("station_code", "spot.*")
