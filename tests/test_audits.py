"""Tests for data quality audits, using rows with known defects."""

from datetime import date

import pytest

from railclock import schemas
from railclock.reports import audits
from tests.rows import (
    make_arrival,
    make_departure,
    make_event,
    make_trip_events,
    make_stop_events_df,
    table,
    make_trips_df,
    values,
)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        make_departure(),
        make_departure(),
        make_departure(engine="Y"),
        make_event("P", "on the way"),
        make_arrival(),
    ]
    rows += [
        make_departure(trip_id="half"),
        make_arrival(trip_id="half", observed_at=None),
    ]
    rows += [
        make_departure(trip_id="renumbered"),
        make_arrival(trip_id="renumbered", train_number="9"),
    ]
    rows += [
        make_arrival(
            trip_id="blind", scheduled_at=None, observed_at=None, estimated_at=None
        )
    ]
    rows += [make_arrival(trip_id=None), make_arrival(trip_id="", engine="")]
    return make_stop_events_df(spark, rows)


def test_cleaning_loss_is_reported_per_stage(events):
    stages = values(audits.cleaning_loss(events).drop(*schemas.PARTITION_COLUMNS))
    assert {stage: metrics for stage, *metrics in stages} == {
        "raw": [12, 5, 0, 0],
        "complete": [9, 4, 3 / 12, 1 / 5],
        "endpoints": [8, 4, 4 / 12, 1 / 5],
        "deduplicated": [7, 4, 5 / 12, 1 / 5],
        "trips": [1, 1, 11 / 12, 4 / 5],
    }


def test_endpoint_coverage_identifies_trips_by_trip_id_only(events):
    assert values(audits.endpoint_coverage(events)) == [("slo", 2024, 4, 2, 1, 1, 0.5)]


def test_missing_times_counts_a_row_in_multiple_categories(events):
    assert values(audits.missing_times(events)) == [
        ("slo", 2024, 12, 2, 1, 1, 1, 3, 2 / 12)
    ]


def test_suspect_trips_allows_equal_times_and_counts_duplicate_ids_per_file(spark):
    trip_events = [
        make_trip_events(1, -90),
        make_trip_events(2, -91),
        make_trip_events(2, train_number="9"),
        make_trip_events(3, -91),
    ]
    suspects_df = audits.suspect_trips(
        make_trips_df(spark, [*trip_events, make_trip_events(1, service="ter")])
    )
    assert values(suspects_df, "dep_order", "is_reversed", "n_same_id") == [
        (2, True, 2),
        (4, False, 2),
        (6, True, 1),
    ]


def test_station_profile_counts_empty_strings_as_filled_and_does_not_split_lists(spark):
    stations_df = table(
        spark, "name string, segments string", [("", "A;B"), ("NA", "B;A"), {}] * 2
    )
    assert values(audits.station_list_profile(stations_df)) == [
        ("filled", "name", 4),
        ("filled", "segments", 4),
        ("missing", "name", 2),
        ("missing", "segments", 2),
        ("segments", "A;B", 2),
        ("segments", "B;A", 2),
    ]


def test_month_coverage_includes_months_without_data(spark):
    routes = [("A", "B"), ("A", "B"), ("B", "A"), ("A", None)]
    rows = [(date(2023, 12, 31), None, *route) for route in routes] + [
        (date(2024, 2, 1),),
        (None,),
    ]
    assert values(audits.month_coverage(table(spark, schemas.REGULARITY, rows))) == [
        (date(2023, 12, 1), 4, 2),
        (date(2024, 1, 1), 0, 0),
        (date(2024, 2, 1), 1, 0),
    ]
