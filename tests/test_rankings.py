"""Tests for tie-breaking, thresholds and scopes in top-N reports, using hand-computed values."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from railclock import schemas
from railclock.reports import geography, rankings
from tests.rows import (
    make_arrival,
    make_departure,
    make_trip_events,
    only,
    table,
    make_trips_df,
    values,
)


def make_trips_with_delays(spark, *groups):
    """Build a trips DataFrame from ``(overrides, delays)`` pairs, with one trip per delay."""
    trip_numbers = count()
    trip_events = [
        make_trip_events(next(trip_numbers), delay, **overrides)
        for overrides, delays in groups
        for delay in delays
    ]
    return make_trips_df(spark, trip_events)


def make_route(origin, dest):
    return {"origin_name": origin, "dest_name": dest}


@pytest.fixture(scope="module")
def network(spark):
    return make_trips_with_delays(
        spark,
        (make_route("Paris-Est", "Metz"), [60, 0, 10]),
        (make_route("Metz", "Paris-Est"), [59.5, 5, 5, 1]),
        (make_route("Lyon", "Metz"), [0, 0, 90]),
        (make_route("paris", "Nice"), [120, 120]),
    )


def test_worst_routes_must_exceed_min_trips_and_break_ties_by_route_name(network):
    worst_df = rankings.worst_routes(network, min_trips=2)
    assert values(
        worst_df, "scope", "sort_order", "route", "late_rate_60", "median_delay"
    ) == [
        ("all", 1, "Lyon → Metz", 1 / 3, 0),
        ("all", 2, "Paris-Est → Metz", 1 / 3, 10),
        ("all", 3, "Metz → Paris-Est", 0, 5),
        ("from_paris", 1, "Paris-Est → Metz", 1 / 3, 10),
    ]


def test_busiest_routes_returns_top_n_per_scope(network):
    busiest_df = rankings.busiest_routes(network, n=2)
    assert values(
        busiest_df, "scope", "sort_order", "route", "n_trips", "mean_delay"
    ) == [
        ("all", 1, "Metz → Paris-Est", 4, 17.625),
        ("all", 2, "Lyon → Metz", 3, 30),
        ("from_paris", 1, "Paris-Est → Metz", 3, 70 / 3),
    ]


def test_busiest_stations(network):
    assert values(rankings.busiest_stations(network, n=2)) == [
        ("destination", "Metz", 1, 6),
        ("destination", "Paris-Est", 2, 4),
        ("destination_from_paris", "Metz", 1, 3),
        ("origin", "Lyon", 2, 3),
        ("origin", "Metz", 1, 4),
    ]


def test_worst_busy_stations_ranks_only_busiest_stations(network):
    worst_df = rankings.worst_busy_stations(network, busiest=2)
    assert values(
        worst_df, "sort_order", "dest_name", "late_rate_5", "median_delay"
    ) == [
        (1, "Paris-Est", 0.75, 5),
        (2, "Metz", 0.5, 5),
    ]


def test_extreme_trips_keep_implausible_delays_and_break_ties_by_file_order(spark):
    delays = {"a": (-60, 600), "b": (-6000, 600_000), "c": (-60, 600)}
    trip_events = [
        [make_departure(dep, trip_id=trip_id), make_arrival(arr, trip_id=trip_id)]
        for trip_id, (dep, arr) in delays.items()
    ]
    extremes_df = rankings.extreme_trips(make_trips_df(spark, trip_events), n=2)
    assert values(extremes_df, "list_name", "sort_order", "trip_id") == [
        ("earliest_departure", 1, "b"),
        ("earliest_departure", 2, "a"),
        ("latest_arrival", 1, "b"),
        ("latest_arrival", 2, "a"),
    ]


def test_best_departure_slots_exclude_low_volume_hours_and_break_ties_by_earliest_hour(
    spark,
):
    delays_by_hour = {6: [9], 7: [5, 0], 8: [0, 4.5], 9: [0, 0], 10: [0, 30]}
    trips_df = make_trips_with_delays(
        spark,
        *(({"hour": hour}, delays) for hour, delays in delays_by_hour.items()),
        (make_route("A", "B"), [0]),
    )
    row = only(geography.best_departure_slots(trips_df, min_trips=1))
    assert list(row.values())[2:] == [9, 3 / 9, 4, 8, 0, 7, 0.5]


def test_corridor_delays_exclude_unmapped_activities_and_coverage_reports_them(spark):
    mappings = [("TAGV a", "Est"), ("TAGV ?", "Inconnu"), ("TAGV nul", None)]
    overrides = [
        ("corridor_override", "Bretagne", "Ouest"),
        ("corridor_override", "Sud", None),
    ]
    label_maps_df = table(
        spark,
        schemas.LABEL_MAPS,
        [("corridor", *mapping) for mapping in mappings] + overrides,
    )
    trips_df = make_trips_with_delays(
        spark,
        ({"activity": "TAGV a", "dest_name": "Bretagne"}, [14.5, 0]),
        ({"activity": "TAGV ?", "dest_name": "Bretagne"}, [15]),
        ({"activity": "TAGV ?", "dest_name": "Sud"}, [0]),
        ({"activity": "TAGV nul"}, [99]),
        ({"activity": "TAGV new"}, [99, 99, 99]),
        ({"activity": "TAGV a", "origin_name": "Lyon"}, [99]),
        ({"activity": "tagv a"}, [99]),
    ).withColumn("dest_region", F.col("dest_name"))
    corridors_df = geography.delays_by_corridor(trips_df, label_maps_df)
    assert values(corridors_df, "sort_order", "corridor", "n_trips") == [
        (1, "Ouest", 1),
        (2, "Est", 2),
        (3, "Inconnu", 1),
    ]
    assert values(geography.corridor_coverage(trips_df, label_maps_df)) == [
        ("TAGV ?", "Inconnu", 2, 2),
        ("TAGV a", "Est", 2, 3),
        ("TAGV new", None, 3, 1),
        ("TAGV nul", None, 1, 4),
    ]
