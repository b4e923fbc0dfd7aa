"""Tests for report thresholds, options and calculations against hand-computed results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from railclock import schemas
from railclock.datasets.stops import stop_delays
from railclock.reports import (
    advice,
    audits,
    geography,
    network,
    overviews,
    rankings,
    services,
    timing,
)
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


def test_group_at_min_trips_is_unmasked_but_flagged_insufficient(spark):
    trips = make_trips_df(
        spark, [make_trip_events(1), make_trip_events(2), make_trip_events(3, hour=9)]
    )
    hourly_df = timing.delays_by_hour(trips, min_trips=1)
    coverage = values(hourly_df, "dep_hour", "enough_trips", "covered_trips")
    assert coverage == [(8, True, 2), (9, False, 2)]
    weekday_hour_df = timing.delays_by_weekday_hour(trips, min_trips=2)
    assert values(weekday_hour_df, "dep_hour", "n_late_5", "late_rate_5") == [
        (8, 0, 0),
        (9, 0, None),
    ]


def test_late_december_maps_to_week_one_of_file_year_or_iso_year(spark):
    trips = make_trips_df(
        spark,
        [
            make_trip_events(1, day=date(2024, 1, 2)),
            make_trip_events(2, day=date(2024, 12, 30)),
        ],
    )
    notes = table(
        spark, schemas.PERIOD_NOTES, [("week", 2024, 1, note) for note in "bab"]
    )
    columns = ("file_year", "iso_week", "n_trips", "notes")
    assert values(timing.delays_by_week(trips, notes), *columns) == [
        (2024, 1, 2, "a; b")
    ]
    assert values(timing.delays_by_week(trips, notes, use_iso_year=True), *columns) == [
        (2024, 1, 1, "a; b"),
        (2025, 1, 1, None),
    ]


def test_baseline_window_counts_calendar_days_including_days_without_trips(spark):
    delays_by_offset = {0: (0, 20), 28: (20, 20, 20), 57: (20, 20, 20)}
    trip_events = [
        make_trip_events(trip_number, delay, day=date(2024, 1, 1) + timedelta(offset))
        for offset, delays in delays_by_offset.items()
        for trip_number, delay in enumerate(delays)
    ]
    daily_rows = values(timing.disruption_days(make_trips_df(spark, trip_events)))
    assert [row[-3:] for row in daily_rows] == [
        (0, None, False),
        (2, 0.5, True),
        (0, None, False),
    ]


def test_trips_with_identical_distances_fall_in_middle_bin(spark):
    bins = geography.delays_by_distance(
        make_trips_df(spark, [make_trip_events(1), make_trip_events(2)]), min_trips=1
    )
    assert bins.count() == 10
    assert values(bins.filter("enough_trips"), "bin_index", "bin_label") == [
        (4, "399 - 400")
    ]


def test_rankings_drop_small_groups_and_break_ties_lexicographically(spark):
    trip_counts = {"9": 2, "10": 2, "010": 2, "1": 1}
    trip_events = [
        make_trip_events(i, 20, train_number=train)
        for train, count in trip_counts.items()
        for i in range(count)
    ]
    ranked_df = rankings.worst_train_numbers(
        make_trips_df(spark, trip_events), min_trips=1, n=2
    )
    assert values(ranked_df, "sort_order", "train_number") == [(1, "010"), (2, "10")]


@pytest.mark.parametrize(
    ("second_share", "share", "points"), [(20.0, 25, 2.5), (None, 10, 1)]
)
def test_cause_shares_weight_routes_by_trains_operated(
    spark, second_share, share, points
):
    base_row = {"month_start": date(2024, 3, 1), "cancelled": 5}
    rows = [
        {**base_row, "planned": 105, "late_arrivals": 10, "pct_external": 40.0},
        {**base_row, "planned": 305, "late_arrivals": 30, "pct_external": second_share},
        {**base_row, "planned": 50, "month_start": date(2023, 3, 1)},
    ]
    shares = services.cause_shares(table(spark, schemas.REGULARITY, rows), year=2024)
    row = only(services.cause_contributions(shares))
    assert (row["share_external"], row["points_external"]) == (share, points)
    assert (row["share_traffic"], row["share_total"]) == (0, share)


def test_official_punctuality_threshold_hides_delays_on_longer_trips(spark):
    trips = make_trips_df(
        spark,
        [
            make_trip_events(duration, 9, minutes=duration)
            for duration in (89, 90, 180, -1)
        ],
    )
    row = only(
        services.official_punctuality(trips, table(spark, schemas.REGULARITY, []))
    )
    assert (row["n_trips"], row["flat_rate"], row["n_hidden"]) == (3, 1, 2)


def test_rollup_applies_grouping_sets_and_filters_and_distinguishes_null_from_total(
    spark,
):
    trips = make_trips_df(
        spark,
        [
            make_trip_events(1, 1),
            make_trip_events(2, 3),
            make_trip_events(3, 50, hour=9),
        ],
    )
    trips_with_region = trips.withColumn(
        "dest_region", F.when(F.col("arr_delay") > 2, "Sud")
    )
    rollup = overviews.dashboard_rollup(
        trips_with_region, [["dest_region"], []], {"dep_hour": [8]}
    )
    assert values(rollup, "set_no", "dest_region", "median_delay") == [
        (0, "Sud", 3),
        (0, None, 1),
        (1, None, 2),
    ]


def test_advice_helps_only_if_risk_ratio_confidence_interval_is_below_one(spark):
    def make_trip_rows(service, is_short, n_late, n_trips):
        return [(service, is_short, i < n_late) for i in range(n_trips)]

    rows = make_trip_rows("slo", True, 10, 100) + make_trip_rows("slo", False, 40, 100)
    rows += (
        make_trip_rows("ter", True, 1, 10)
        + make_trip_rows("ter", False, 4, 10)
        + make_trip_rows("ter", None, 5, 5)
    )
    rows += make_trip_rows("tet", True, 1, 2)
    df = table(spark, "service string, short boolean, late_5 boolean", rows)
    advice_df = advice.travel_advice(df, {"go_short": "short"})
    assert values(advice_df, "service", "n_ignoring", "risk_ratio", "verdict") == [
        ("slo", 100, 0.25, "helps"),
        ("ter", 10, 0.25, "unclear"),
        ("tet", 0, None, "unclear"),
    ]
    slo_row = only(advice_df.filter("service = 'slo'"))
    assert (slo_row["ratio_low"], slo_row["ratio_high"]) == pytest.approx(
        (0.13247, 0.47181), abs=1e-5
    )


def test_mild_weather_requires_all_readings_non_null_and_within_thresholds(spark):
    readings = [
        (20.0, 0.0, 10.0),
        (20.0, 0.0, None),
        (35.0, None, None),
        (None, None, None),
    ]
    weather_df = table(spark, "max_c double, rain_mm double, gust_kmh double", readings)
    trips = weather_df.selectExpr(
        "*", "'slo' AS service", "false AS late_5", "true AS has_weather"
    )
    advice_df = advice.travel_advice(
        trips, {"mild": advice.ADVICE_CONDITIONS["mild_weather"]}
    )
    assert values(advice_df, "n_following", "n_ignoring") == [(1, 1)]


def test_delay_onset_during_dwell_is_attributed_to_that_station(spark):
    records = [
        ("D", "a", 1, 0),
        ("A", "b", 2, 241),
        ("D", "b", 2, 301),
        ("A", "c", 3, 120),
    ]
    rows = [
        make_event(kind, code, late_s=delay_s, point_rank=rank)
        for kind, code, rank, delay_s in records
    ]
    stops = stop_delays(make_stop_events_df(spark, rows))
    assert values(network.delay_onset_points(stops)) == [("b", 1, 0, 1, 2)]
    overruns = network.station_dwell_overruns(stops)
    assert values(overruns, "point_code", "n_calls", "n_overran_1") == [("b", 1, 1)]


def test_trip_is_split_only_if_no_file_contains_both_endpoints(spark):
    rows = [
        make_departure(60, trip_id="split", file_year=2023),
        make_arrival(600, trip_id="split"),
        make_arrival(900, trip_id="split", file_year=2025),
        make_departure(trip_id="loaded", file_year=2023),
        make_departure(trip_id="loaded"),
        make_arrival(trip_id="loaded"),
        make_departure(trip_id="never arrives", file_year=2023),
        make_departure(trip_id="never arrives"),
    ]
    split_trips = audits.trips_split_across_files(make_stop_events_df(spark, rows))
    columns = ["trip_id", "dep_file_year", "arr_file_year", "dep_delay", "arr_delay"]
    assert values(split_trips, *columns) == [("split", 2023, 2024, 1, 10)]
