"""Table schemas, key columns and shared column groups.

Numeric-looking codes are stored as strings to preserve leading zeros. Timestamps are local
wall-clock times without a time zone. Missing numeric values are null, never NaN.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Arrival delay in minutes at or above which a train counts as late.
LATE_THRESHOLDS = (5, 10, 15, 30, 60)
LATE_FLAGS = tuple(f"late_{minutes}" for minutes in LATE_THRESHOLDS)

# High-speed, regional, long-distance and suburban trains.
SERVICES = ("slo", "ter", "tet", "idfm")

# The operator's six delay cause categories.
CAUSES = (
    "external",
    "infrastructure",
    "traffic",
    "rolling_stock",
    "station",
    "passengers",
)

# Each partition corresponds to one source file and is loaded or overwritten as a unit.
PARTITION_COLUMNS = ("service", "file_year")

# Composite key for a single train run. Trip IDs are reused, so trip_id alone is not unique.
TRIP_KEY = (
    *PARTITION_COLUMNS,
    "trip_id",
    "service_date",
    "train_number",
    "origin_code",
    "origin_name",
    "dest_code",
    "dest_name",
    "operator_name",
)

TIME_COLUMNS = ("scheduled_at", "observed_at", "estimated_at")

# Stop events with a null in any of these columns are excluded when building trips.
REQUIRED_COLUMNS = (
    "trip_id",
    "service_date",
    "train_number",
    "origin_code",
    "origin_name",
    "dest_code",
    "dest_name",
    "operator_code",
    "operator_name",
    "activity_code",
    "activity",
    "point_code",
    "distance_m",
    "event_type",
    "engine",
    "traction",
    *TIME_COLUMNS,
)

# The audited wide load also requires the point type and name.
WIDE_REQUIRED_COLUMNS = (*REQUIRED_COLUMNS, "point_type", "point_name")

WEATHER_MEASURES = ("gust_kmh", "max_c", "min_c", "rain_mm", "snow_cm", "visibility_km")

# Order matches the character positions in an observation's flags field.
WEATHER_FLAGS = ("frost", "rain", "snow", "hail", "thunder", "tornado")

STOP_EVENTS = {
    "source_order": "bigint",
    "service": "string",
    "file_year": "int",
    "trip_id": "string",
    "service_date": "date",
    "train_number": "string",
    "origin_code": "string",
    "origin_type": "string",
    "origin_name": "string",
    "dest_code": "string",
    "dest_type": "string",
    "dest_name": "string",
    "operator_code": "string",
    "operator_name": "string",
    "activity_code": "string",
    "activity": "string",
    "point_rank": "int",
    "point_code": "string",
    "point_type": "string",
    "point_name": "string",
    "line_code": "string",
    "km_post": "string",
    "distance_m": "double",
    "event_type": "string",
    **dict.fromkeys(TIME_COLUMNS, "timestamp_ntz"),
    "engine": "string",
    "composition": "string",
    "traction": "string",
}

STOP_EVENT_LINES = {
    "line_order": "bigint",
    "file_name": "string",
    "service": "string",
    "file_year": "int",
    "line_text": "string",
}

WEATHER_OBS = {
    "site_id": "string",
    "site_name": "string",
    "obs_date": "date",
    "lat": "double",
    "lon": "double",
    "elevation_m": "double",
    "gust_kn": "double",
    "max_f": "double",
    "min_f": "double",
    "rain_in": "double",
    "snow_in": "double",
    "visibility_mi": "double",
    "flags": "string",
}

WEATHER_HOURLY = {
    "reading_order": "bigint",
    "site_id": "string",
    "read_at": "timestamp_ntz",
    **dict.fromkeys(
        ("lat", "lon", "elevation_m", "temp_f", "rain_in", "gust_kn"), "double"
    ),
}

REGULARITY = {
    "month_start": "date",
    "service_scope": "string",
    "origin_name": "string",
    "dest_name": "string",
    "mean_duration": "double",
    "planned": "bigint",
    "cancelled": "bigint",
    "late_departures": "bigint",
    "late_arrivals": "bigint",
    "mean_arrival_delay": "double",
    "late_over_15": "bigint",
    "late_over_30": "bigint",
    "late_over_60": "bigint",
    **{f"pct_{cause}": "double" for cause in CAUSES},
    "cancel_comment": "string",
    "departure_comment": "string",
    "arrival_comment": "string",
}

STATIONS_RAW = dict.fromkeys(
    (
        "station_name",
        "short_code",
        "segments",
        "geo_position",
        "commune_code",
        "uic_codes",
    ),
    "string",
)

EXTRA_STATIONS = dict.fromkeys(
    ("station_code", "station_name", "department_code"), "string"
)

DEPARTMENTS = dict.fromkeys(
    ("department_code", "department_name", "region_name"), "string"
)

PLACES = {
    "place_id": "bigint",
    "place_name": "string",
    "lat": "double",
    "lon": "double",
    "area": "string",
}

LABEL_MAPS = dict.fromkeys(("map_name", "from_label", "to_label"), "string")

HOLIDAYS = {
    "holiday_date": "date",
    "holiday_year": "int",
    "holiday_zone": "string",
    "holiday_name": "string",
}

PERIOD_NOTES = {
    "period_kind": "string",
    "note_year": "int",
    "period_no": "int",
    "note": "string",
}

ACTIVITY_REF = {
    "activity_code": "string",
    "activity": "string",
    "operator_code": "string",
    "operator_name": "string",
    "ref_year": "int",
    "activity_family": "string",
    "category": "string",
    "authority": "string",
    "brand": "string",
}

BASE_TRIPS = {
    "dep_order": "bigint",
    **{name: STOP_EVENTS[name] for name in TRIP_KEY},
    "dep_activity": "string",
    "arr_activity": "string",
    "dep_engine": "string",
    "arr_engine": "string",
    "dep_scheduled": "timestamp_ntz",
    "dep_observed": "timestamp_ntz",
    "arr_scheduled": "timestamp_ntz",
    "arr_observed": "timestamp_ntz",
    "distance_m": "bigint",
}

WIDE_BASE_TRIPS = {
    **BASE_TRIPS,
    "distance_m": "double",
    "dep_point_type": "string",
    "arr_point_type": "string",
}

TRIP_FEATURES = {
    "dep_delay": "double",
    "arr_delay": "double",
    **dict.fromkeys(LATE_FLAGS, "boolean"),
    "scheduled_duration": "double",
    "duration_class": "string",
    "observed_duration": "double",
    **dict.fromkeys(("month", "iso_week", "weekday", "dep_hour", "arr_hour"), "int"),
}

TRIPS = {**BASE_TRIPS, **TRIP_FEATURES}

WIDE_TRIPS = {**WIDE_BASE_TRIPS, **TRIP_FEATURES}

STATIONS = {
    "station_code": "string",
    "station_name": "string",
    "short_code": "string",
    "segment": "string",
    "commune_code": "string",
    "uic_code": "string",
    "lat": "double",
    "lon": "double",
    **DEPARTMENTS,
}

WEATHER_DAILY = {
    "region_name": "string",
    "obs_date": "date",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
    **dict.fromkeys(WEATHER_FLAGS, "boolean"),
}

STOP_DELAYS = {
    "stop_order": "bigint",
    **{name: STOP_EVENTS[name] for name in TRIP_KEY},
    "point_rank": "int",
    "point_code": "string",
    "dep_hour": "int",
    "is_call": "boolean",
    "in_delay": "double",
    "out_delay": "double",
    "prev_point_code": "string",
    "delay_gain": "double",
}

TABLES: Mapping[str, Schema] = {
    "stop_events": STOP_EVENTS,
    "stop_event_lines": STOP_EVENT_LINES,
    "weather_obs": WEATHER_OBS,
    "weather_hourly": WEATHER_HOURLY,
    "regularity": REGULARITY,
    "stations_raw": STATIONS_RAW,
    "extra_stations": EXTRA_STATIONS,
    "departments": DEPARTMENTS,
    "places": PLACES,
    "label_maps": LABEL_MAPS,
    "holidays": HOLIDAYS,
    "period_notes": PERIOD_NOTES,
    "activity_ref": ACTIVITY_REF,
    "trips": TRIPS,
    "wide_trips": WIDE_TRIPS,
    "stations": STATIONS,
    "weather_daily": WEATHER_DAILY,
    "stop_delays": STOP_DELAYS,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
