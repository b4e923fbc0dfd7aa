"""Tests for stop-to-stop journeys and missing-time interpolation against hand-computed results."""

import re
from datetime import timedelta

import pytest

from railclock.datasets import gaps
from railclock.datasets.stops import stop_delays
from railclock.reports import journeys
from tests.rows import START, make_event, make_stop_events_df, values


def make_stop_event(rank, kind, minutes, delay_minutes=None, code=None, **overrides):
    """Build a stop event scheduled `minutes` after START; `observed_at` is null if no delay is given."""
    row = make_event(
        kind,
        code or str(rank),
        START + timedelta(minutes=minutes),
        60 * (delay_minutes or 0),
    )
    null_fields = {"observed_at": None} if delay_minutes is None else {}
    return {**row, "point_rank": rank, **null_fields, **overrides}


def test_missing_times_are_interpolated_by_scheduled_time(spark):
    rows = [
        make_stop_event(1, "D", 0),
        make_stop_event(2, "P", 10, 2),
        make_stop_event(3, "A", 20),
        make_stop_event(3, "D", 40),
        make_stop_event(4, "A", 50, 10),
    ]
    rows += [
        make_stop_event(4, "D", 50),
        make_stop_event(4, "D", 50, 7),
        make_stop_event(5, "P", 45),
        make_stop_event(6, "A", 60, 0),
        make_stop_event(6, "x", 61),
    ]
    filled_df = gaps.fill_missing_times(make_stop_events_df(spark, rows))
    assert values(
        filled_df, "source_order", "before_order", "after_order", "filled_delay"
    ) == [
        (0, None, 1, None),
        (2, 1, 4, 4),
        (3, 1, 4, 8),
        (5, 4, 6, 10),
        (7, 6, 8, None),
    ]
    assert set(values(filled_df, "source_delay")) == {0}


@pytest.fixture(scope="module")
def loop(spark):
    """Return stop delays and point names for a round trip.

    The train departs its second stop in the next clock hour and passes a junction without stopping.
    """
    rows = [
        make_stop_event(1, "D", 0, 0, "p", point_name="Paris-Est"),
        make_stop_event(2, "A", 50, 5, "m", point_name="Metz"),
        make_stop_event(2, "D", 55, 6, "m", point_name="METZ"),
        make_stop_event(3, "P", 70, 9, point_name=None),
        make_stop_event(4, "A", 80, 15, "q", point_name="Paris-Nord"),
        make_stop_event(5, "A", 90, 30, "p", point_name=None),
    ]
    events = make_stop_events_df(spark, rows)
    return stop_delays(events), journeys.point_names(events)


def test_journeys_pair_each_departure_with_later_arrivals_at_other_stations(loop):
    report = journeys.stop_to_stop_delays(*loop)
    assert values(report, "from_name", "to_name", "dep_hour", "median_delay") == [
        ("METZ", "Paris-Est", 9, 30),
        ("METZ", "Paris-Nord", 9, 15),
        ("Paris-Est", "METZ", 8, 5),
        ("Paris-Est", "Paris-Nord", 8, 15),
    ]


def test_journeys_are_pre_aggregated_before_shuffling_by_group(loop, capsys):
    journeys.stop_to_stop_delays(*loop).explain()
    shuffle_inputs = re.findall(r"Exchange .*dep_hour.*\n(.*)", capsys.readouterr().out)
    assert len(shuffle_inputs) == 3
    median_node, final_count_node, partial_count_node = shuffle_inputs
    assert "functions=[partial_count(1)]" in partial_count_node
    assert "functions=[count(1)]" in final_count_node
    assert "median_delay" in median_node


def test_journeys_drop_null_keys_and_duplicates_and_compute_exact_medians(sliced_spark):
    def make_trip_rows(trip_id, delay, to_code="b"):
        common_fields = {"trip_id": trip_id, "point_name": None}
        return [
            make_stop_event(1, "D", 0, 0, "a", **common_fields),
            make_stop_event(2, "A", 60, delay, point_code=to_code, **common_fields),
        ]

    delays = [-30, 0, 0, 0.125, 5, 6000]
    rows = [
        row for i, delay in enumerate(delays) for row in make_trip_rows(str(i), delay)
    ] * 2
    rows += [
        *make_trip_rows(None, 7),
        *make_trip_rows("unseen", None),
        *make_trip_rows("uncoded", 7, None),
        *make_trip_rows("", 9, ""),
    ]
    events = make_stop_events_df(sliced_spark, rows)
    report = journeys.stop_to_stop_delays(
        stop_delays(events), journeys.point_names(events)
    )
    assert values(
        report, "to_code", "to_name", "n_journeys", "median_delay", "late_rate_5"
    ) == [
        ("", None, 1, 9, 1),
        ("b", None, 6, 0.0625, 2 / 6),
    ]


def test_empty_stops_produce_no_journeys(loop):
    stops, point_names = loop
    assert journeys.stop_to_stop_delays(
        stops.filter("point_rank < 0"), point_names
    ).isEmpty()


def test_delays_between_aggregates_all_stations_in_a_city(loop):
    for min_journeys, expected_enough in ((1, True), (2, False)):
        report = journeys.delays_between(
            *loop, "ME", "Paris", min_journeys=min_journeys
        )
        actual = values(
            report, "dep_hour", "n_journeys", "median_delay", "enough_journeys"
        )
        assert actual == [(9, 2, 22.5, expected_enough)]


def test_points_are_merged_and_linked_across_rank_buckets_in_one_shuffle(spark, capsys):
    rows = [
        make_stop_event(1022, "D", 0, 1),
        make_stop_event(1023, "A", 10, 2),
        make_stop_event(1023, "D", 12, 4),
        make_stop_event(1023, "D", 12, 9),
    ]
    stops = stop_delays(
        make_stop_events_df(
            spark,
            [
                *rows,
                make_stop_event(1024, "A", 20, 7),
                make_stop_event(1026, "A", 30, 8),
            ],
        )
    )
    stops.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert values(stops, "point_rank", "prev_point_code", "delay_gain") == [
        (1022, None, None),
        (1023, "1022", 1),
        (1024, "1023", 3),
        (1026, None, None),
    ]
