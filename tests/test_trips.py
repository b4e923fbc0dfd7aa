"""Tests for transforming stop events into trips and stop delays."""

from railclock import schemas
from railclock.datasets.stops import assign_point_regions, stop_delays
from railclock.datasets.trips import (
    build_trips,
    clean_trips,
    build_trips_with_estimates,
)
from railclock.reports import audits
from tests.rows import (
    make_arrival,
    make_departure,
    make_event,
    make_trip_events,
    only,
    make_stop_events_df,
    table,
    make_trips_df,
    values,
)


def test_clean_trips_produces_expected_schema_and_features(spark):
    trips = clean_trips(
        make_stop_events_df(
            spark, [make_departure(-30), make_event("P", "9"), make_arrival(300)]
        )
    )
    assert dict(trips.dtypes) == schemas.TRIPS
    assert {name: only(trips)[name] for name in schemas.TRIP_FEATURES} == {
        "dep_delay": -0.5,
        "arr_delay": 5,
        "late_5": True,
        **dict.fromkeys(schemas.LATE_FLAGS[1:], False),
        "scheduled_duration": 90,
        "duration_class": "1h30-3h",
        "observed_duration": 95.5,
        "month": 3,
        "iso_week": 11,
        "weekday": 4,
        "dep_hour": 7,
        "arr_hour": 9,
    }


def test_nulls_drop_trip_only_in_required_columns(spark):
    nullable_columns = [
        name
        for name in schemas.STOP_EVENTS
        if name not in ("source_order", *schemas.PARTITION_COLUMNS)
    ]
    rows = [
        row
        for name in nullable_columns
        for row in (
            {**make_departure(trip_id=name), name: None},
            make_arrival(trip_id=name),
        )
    ]
    retained_trip_ids = values(build_trips(make_stop_events_df(spark, rows)), "trip_id")
    assert set(retained_trip_ids) == set(nullable_columns) - set(
        schemas.REQUIRED_COLUMNS
    )


def test_round_trip_is_kept_unless_endpoints_are_pass_through_events(spark):
    rows = [
        make_event(kind, "000001", trip_id=trip_id, dest_code="000001")
        for trip_id, kinds in (("stops", "DA"), ("passes", "PI"))
        for kind in kinds
    ]
    events = make_stop_events_df(spark, rows)
    assert values(build_trips(events), "trip_id") == ["stops"]
    assert values(audits.ambiguous_endpoints(events), "trip_id") == ["passes", "passes"]


def test_deduplication_keeps_lowest_source_order_regardless_of_engine_or_partition(
    spark,
):
    rows = [
        make_arrival(120, engine="Y", source_order=9),
        make_departure(source_order=5),
        make_arrival(420, engine="X", source_order=7),
    ]
    trip = only(clean_trips(make_stop_events_df(spark, rows).repartition(3)))
    assert (trip["dep_order"], trip["arr_delay"], trip["arr_engine"]) == (5, 7, "X")


def test_distance_uses_arrival_value_without_subtracting_departure(spark):
    events = make_stop_events_df(
        spark, [make_departure(distance_m=500.0), make_arrival(distance_m=1000.9)]
    )
    assert only(build_trips(events))["distance_m"] == 1000
    assert only(build_trips(events, wide=True))["distance_m"] == 1000.9


def test_wide_load_falls_back_to_later_duplicate_when_first_has_nulls(spark):
    rows = [
        make_departure(),
        make_arrival(60, point_name=None),
        make_arrival(120, point_type="XA"),
    ]
    trips = clean_trips(make_stop_events_df(spark, rows), wide=True)
    assert dict(trips.dtypes) == schemas.WIDE_TRIPS
    assert values(trips, "arr_delay", "arr_point_type") == [(2, "XA")]


def test_endpoints_in_different_files_are_not_paired(spark):
    assert build_trips(
        make_stop_events_df(spark, [make_departure(), make_arrival(file_year=2025)])
    ).isEmpty()


def test_estimates_flag_only_otherwise_dropped_trips_as_rescued(spark):
    rows = [
        make_departure(trip_id="lost"),
        make_arrival(60, trip_id="lost", observed_at=None),
        make_departure(trip_id="copied"),
        make_arrival(60, trip_id="copied", observed_at=None),
        make_arrival(600, trip_id="copied"),
    ]
    trips = build_trips_with_estimates(make_stop_events_df(spark, rows))
    assert values(trips, "trip_id", "arr_delay", "arr_estimated", "is_rescued") == [
        ("copied", 1, True, False),
        ("lost", 1, True, True),
    ]


def test_reversed_trips_are_reported_but_kept(spark):
    trips = make_trips_df(
        spark,
        [
            make_trip_events(1, minutes=-1),
            make_trip_events(2, minutes=0),
            make_trip_events(3),
        ],
    )
    assert values(audits.reversed_trips(trips), "trip_id", "duration_class") == [
        ("00000001", None)
    ]
    assert only(
        audits.trip_table_health(trips.union(trips.filter("trip_id = '00000003'")))
    ) == {
        "n_repeated_keys": 1,
        "n_missing_times": 0,
        "n_repeated_ids": 1,
        "n_reversed": 1,
    }


def test_delay_gain_requires_consecutive_point_ranks(spark):
    rows = [
        make_event("D", "a", late_s=60, point_rank=1),
        make_event("A", "b", late_s=180, point_rank=2),
        make_event("D", "b", late_s=120, point_rank=2),
        make_event("P", "c", late_s=90, point_rank=3),
        make_event("A", "e", late_s=0, point_rank=5),
    ]
    stops = stop_delays(make_stop_events_df(spark, rows))
    assert values(
        stops, "point_code", "is_call", "in_delay", "out_delay", "delay_gain"
    ) == [
        ("a", True, None, 1, None),
        ("b", True, 3, 2, 2),
        ("c", False, 1.5, 1.5, -0.5),
        ("e", True, 0, None, None),
    ]


def test_previous_point_is_resolved_for_trip_with_thousands_of_points(sliced_spark):
    ranks = [*range(-5, 2100), 2**31 - 2, 2**31 - 1]
    rows = [make_event("P", str(rank), point_rank=rank) for rank in ranks]
    stops = stop_delays(make_stop_events_df(sliced_spark, rows))
    assert values(stops, "point_rank", "prev_point_code") == [
        (rank, str(rank - 1) if rank - 1 in ranks else None) for rank in ranks
    ]


def test_points_inherit_nearest_station_region_with_alphabetical_tie_break(spark):
    routes = {"main": ["west", "j1", "j2", "j3", "east"], "island": ["x", "y"]}
    rows = [
        make_event("P", code, trip_id=trip_id, point_rank=rank)
        for trip_id, codes in routes.items()
        for rank, code in enumerate(codes)
    ]
    station_rows = [
        ("west", "B"),
        ("east", "A"),
        ("east", "C"),
        ("x", None),
        ("unused", "D"),
    ]
    stations = table(spark, "station_code string, region_name string", station_rows)
    assert values(
        assign_point_regions(stop_delays(make_stop_events_df(spark, rows)), stations)
    ) == [
        ("east", "A", 0),
        ("j1", "B", 1),
        ("j2", "A", 2),
        ("j3", "A", 1),
        ("west", "B", 0),
        ("x", None, None),
        ("y", None, None),
    ]
