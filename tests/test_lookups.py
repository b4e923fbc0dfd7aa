"""Tests for the station, weather and calendar lookup tables and their joins to trips."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from railclock import schemas
from railclock.datasets import calendars, enrich, local_weather
from railclock.datasets.stations import build_stations, find_stations
from railclock.datasets.weather import build_weather
from railclock.reports.audits import station_code_audit
from tests.rows import (
    START,
    make_event,
    make_trip_events,
    only,
    make_stop_events_df,
    table,
    make_trips_df,
    values,
)

DAY = START.date()


@pytest.fixture
def stations(spark):
    raw_rows = [
        ("Double", "DBL", "B;A", "45.0, 2.0", "06123", "87000001;87000013"),
        ("Sans code", None, None, None, None, None),
    ]
    return build_stations(
        table(spark, schemas.STATIONS_RAW, raw_rows),
        table(spark, schemas.EXTRA_STATIONS, [("000013", "Ajout", "99")]),
        table(spark, schemas.DEPARTMENTS, [("06", "Six", "Sud")]),
    )


def make_observations_df(spark, *row_overrides):
    defaults = {
        "site_id": "1",
        "obs_date": DAY,
        "lat": 45.0,
        "lon": 2.0,
        "elevation_m": 10.0,
    }
    return table(
        spark,
        schemas.WEATHER_OBS,
        [{**defaults, **overrides} for overrides in row_overrides],
    )


def make_daily_weather_df(spark, *row_overrides):
    places_df = table(spark, schemas.PLACES, [(1, "Ici", 45.0, 2.0, "south")])
    label_maps_df = table(spark, schemas.LABEL_MAPS, [("area", "south", "Sud")])
    return build_weather(
        make_observations_df(spark, *row_overrides), places_df, label_maps_df
    )


def test_build_stations_explodes_codes_into_rows(stations):
    assert dict(stations.dtypes) == schemas.STATIONS
    assert values(
        stations, "station_code", "station_name", "segment", "region_name"
    ) == [
        ("000001", "Double", "A", "Sud"),
        ("000013", "Ajout", None, None),
        ("000013", "Double", "A", "Sud"),
        (None, "Sans code", None, None),
    ]


def test_find_stations_by_exact_match_or_substring(stations):
    assert find_stations(stations, "station_name", equals="Double").count() == 2
    assert find_stations(stations, "station_name", equals="double").count() == 0
    assert (
        only(find_stations(stations, "station_name", contains=" co"))["uic_code"]
        is None
    )


def test_duplicate_station_code_fans_out_join_and_is_reported_by_audit(spark, stations):
    trips_df = make_trips_df(
        spark,
        [
            make_trip_events(1, dest_code="000013"),
            make_trip_events(2, dest_code="000099"),
        ],
    )
    assert values(
        enrich.attach_stations(trips_df, stations), "dest_code", "dest_region"
    ) == [
        ("000013", "Sud"),
        ("000013", None),
        ("000099", None),
    ]
    assert values(
        station_code_audit(trips_df, stations), "station_code", "problem", "n_trips"
    ) == [
        ("000013", "repeated", 1),
        ("000099", "unknown", 1),
    ]


def test_weather_keeps_sites_below_500_metres_and_excludes_sentinel_elevations(spark):
    elevations = (499.0, 500.0, 99.99, None)
    row_overrides = [
        {"elevation_m": elevation, "obs_date": DAY + timedelta(offset)}
        for offset, elevation in enumerate(elevations)
    ]
    assert values(make_daily_weather_df(spark, *row_overrides), "obs_date") == [DAY]


def test_daily_regional_weather_aggregates_extremes_means_and_flags(spark):
    daily_df = make_daily_weather_df(
        spark,
        {
            "gust_kn": 10.0,
            "max_f": 95.0,
            "min_f": 50.0,
            "rain_in": 1.0,
            "flags": "010000",
        },
        {
            "gust_kn": 999.9,
            "max_f": 41.0,
            "min_f": 32.0,
            "rain_in": 0.0,
            "flags": "000010",
        },
        {"rain_in": 99.99, "snow_in": 999.9},
    )
    assert dict(daily_df.dtypes) == schemas.WEATHER_DAILY
    row = only(daily_df)
    assert [row[name] for name in schemas.WEATHER_MEASURES] == [
        18.52,
        35,
        0,
        12.7,
        None,
        None,
    ]
    assert [name for name in schemas.WEATHER_FLAGS if row[name]] == ["rain", "thunder"]


def test_holidays_on_same_date_do_not_duplicate_trips_but_are_both_counted(spark):
    holidays_df = table(
        spark, schemas.HOLIDAYS, [(DAY, 2024, "z", "Une"), (DAY, 2024, "z", "Deux")]
    )
    trips_df = make_trips_df(
        spark, [make_trip_events(1), make_trip_events(2, day=date(2024, 3, 16))]
    )
    assert values(calendars.flag_holidays(trips_df, holidays_df), "is_holiday") == [
        False,
        True,
    ]
    weeks_df = calendars.build_week_calendar(holidays_df, 2024, school_weeks=[11])
    assert weeks_df.count() == 52
    assert values(weeks_df.filter("n_holidays > 0 OR is_school_holiday")) == [
        (11, 2, True)
    ]


def test_days_between_holiday_and_weekend_are_bridge_days(spark):
    week = [date(2024, 5, day) for day in range(6, 13)]
    holidays_df = table(
        spark, "holiday_date date", [(week[1],), (week[3],), (week[6],)]
    )
    days_df = table(spark, "service_date date", [(day,) for day in week])
    day_types = [
        day_type
        for _, day_type in values(calendars.classify_days(days_df, holidays_df))
    ]
    assert day_types == [
        "bridge",
        "holiday",
        "workday",
        "holiday",
        "bridge",
        "weekend",
        "holiday",
    ]


def test_local_weather_uses_nearest_site_with_same_day_observation(spark, stations):
    days = [DAY + timedelta(offset) for offset in range(3)]
    observations_df = make_observations_df(
        spark,
        {"obs_date": days[0], "lat": 45.1},
        {"obs_date": days[0], "lat": 45.5, "max_f": 50.0},
        {"obs_date": days[1], "lat": 45.5, "max_f": 50.0},
        {"obs_date": days[2], "lat": 45.501, "max_f": 50.0},
    )
    trips_df = make_trips_df(
        spark, [make_trip_events(1, day=day, dest_code="000013") for day in days]
    )
    result_df = local_weather.attach_local_weather(trips_df, stations, observations_df)
    assert values(result_df, "service_date", "site_lat", "max_c") == [
        (days[0], 45.1, None),
        (days[1], 45.5, 10),
        (days[2], None, None),
    ]


def test_stops_join_hourly_weather_from_nearest_site_without_distance_limit(
    spark, stations
):
    def make_timestamp(hour, minute=40):
        return datetime(2024, 3, 15, hour, minute)

    unobserved = {"observed_at": None}
    rows = [
        make_event("D", "000001", make_timestamp(7), point_rank=1),
        make_event("A", "000001", make_timestamp(6), point_rank=1),
        make_event(
            "A",
            "000001",
            make_timestamp(1),
            point_rank=2,
            estimated_at=make_timestamp(7),
            **unobserved
        ),
        make_event(
            "A",
            "000001",
            make_timestamp(8),
            trip_id=None,
            estimated_at=None,
            **unobserved
        ),
        make_event("A", "000001", make_timestamp(9), point_rank=4),
        make_event("A", "unlisted", make_timestamp(6), point_rank=5),
        make_event("P", "000001", make_timestamp(6), point_rank=6),
    ]
    readings = [
        (6, 45.5, 2, 14),
        (6, 45.25, 2, 32),
        (6, 45.25, 2, 50),
        (7, 45, 2, 9999.9),
    ]
    hourly_rows = [
        {
            "read_at": make_timestamp(hour, 59),
            "lat": lat,
            "lon": lon,
            "elevation_m": 0,
            "temp_f": temp_f,
        }
        for hour, lat, lon, temp_f in [*readings, (8, 15, 42, 95)]
    ]
    result_df = local_weather.build_stops_with_hourly_weather(
        make_stop_events_df(spark, rows),
        stations,
        table(spark, schemas.WEATHER_HOURLY, hourly_rows),
    )
    assert values(
        result_df, "stop_order", "stop_hour", "site_distance", "temperature_c"
    ) == [
        (0, make_timestamp(6, 0), 0.25, 5),
        (2, make_timestamp(7, 0), 0, None),
        (3, make_timestamp(8, 0), 50, 35),
        (4, make_timestamp(9, 0), None, None),
        (5, make_timestamp(6, 0), None, None),
    ]
