"""Tests for sort order, thresholds and nulls in overview reports, using hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from railclock import schemas
from railclock.reports import climate, distributions, overviews, services, timing
from tests.rows import (
    make_arrival,
    make_departure,
    make_trip_events,
    table,
    make_trips_df,
    values,
)


@pytest.fixture(scope="module")
def located(spark):
    trip_events = [
        make_trip_events(1, 15, date(2024, 10, 1), dest_name="Sud", operator_name="b"),
        make_trip_events(2, 0, date(2024, 10, 1), dest_name="Sud", operator_name="b"),
        make_trip_events(3, 5, date(2024, 2, 1), dest_name="Nord", operator_name="c"),
        make_trip_events(
            4, 14, date(2024, 2, 1), hour=9, dest_name="Est", operator_name="Z"
        ),
    ]
    null_columns = dict.fromkeys(
        ["origin_region", "origin_segment"], F.lit(None).cast("string")
    )
    return make_trips_df(spark, trip_events).withColumns(
        {"dest_region": F.col("dest_name"), **null_columns}
    )


def test_annual_report_sorts_each_section_independently(located):
    report_df = overviews.annual_report(located)
    sections = {}
    for section, _, value in values(report_df, "section", "sort_order", "group_value"):
        sections.setdefault(section, []).append(value)
    assert sections == {
        "dest_region": ["Sud", "Est", "Nord"],
        "operator_name": ["Z", "c", "b"],
        "arr_activity": ["TAGV essai"],
        "month": ["2", "10"],
        "weekday": ["1", "3"],
    }
    assert set(values(report_df, "section_trips")) == {4}


def test_multi_year_report_lists_low_volume_hours_but_excludes_them_from_total(located):
    report_df = overviews.multi_year_report(located, min_hour_trips=1)
    hours_df = report_df.filter("section = 'dep_hour' AND threshold IN (5, 15)").drop(
        "service", "section"
    )
    assert values(hours_df) == [
        ("8", 5, 2 / 3, 3, True, 3),
        ("8", 15, 1 / 3, 3, True, 3),
        ("9", 5, 1, 1, False, 3),
        ("9", 15, 0, 1, False, 3),
    ]
    other_sections_df = report_df.filter("section != 'dep_hour'")
    assert set(values(other_sections_df, "enough_trips", "section_trips")) == {
        (True, 4)
    }


def test_monthly_late_rate_is_null_without_trips_and_zero_without_late_trips(spark):
    trip_events = [
        make_trip_events(1, 5, date(2023, 12, 31), file_year=2024),
        make_trip_events(2, 4, date(2023, 1, 1)),
    ]
    trips_df = make_trips_df(
        spark, [*trip_events, make_trip_events(3, day=date(2018, 7, 1))]
    )
    comparison_df = timing.year_over_year(trips_df, {5: [2023, 2024], 15: [2024]})
    assert comparison_df.columns == [
        "month",
        "late_5_2023",
        "late_5_2024",
        "late_15_2024",
    ]
    assert values(comparison_df) == [(1, 0, None, None), (12, None, 1, 0)]


def test_delay_propagation_rounds_down_and_uses_exclusive_bounds(spark):
    delay_seconds = [
        (-30, -30),
        (-30, -31),
        (-300, -1),
        (300, 299),
        (-6000, 0),
        (0, 36_000),
    ]
    trip_events = [
        [
            make_departure(dep, trip_id=f"{dep}{arr}"),
            make_arrival(arr, trip_id=f"{dep}{arr}"),
        ]
        for dep, arr in delay_seconds
    ]
    assert values(
        distributions.delay_propagation(make_trips_df(spark, trip_events))
    ) == [
        (-5, -5, 3, 1, 1, 1),
        (5, 0, 1, 1, 0, 0),
    ]


def test_service_category_uses_smallest_complete_reference_row_for_trip_year(spark):
    join_keys = {
        "activity": "TAGV essai",
        "operator_name": "Rail Essai",
        "ref_year": 2024,
    }
    labels = [("b", "a"), ("a", "z"), ("a", "z"), ("A", None)]
    reference_rows = [
        {**join_keys, "category": category, "activity_family": family}
        for category, family in labels
    ]
    trips_df = make_trips_df(
        spark,
        [
            make_trip_events(1, 2),
            make_trip_events(2, 7),
            make_trip_events(3, 1, date(2023, 1, 1)),
        ],
    )
    report_df = services.delays_by_service_category(
        trips_df, table(spark, schemas.ACTIVITY_REF, reference_rows)
    )
    assert values(report_df, *report_df.columns[:4], "median_delay") == [
        (2023, "unknown", "unknown", 1, 1),
        (2024, "a", "z", 2, 4.5),
    ]


def test_national_confidence_interval_requires_two_regions_and_is_not_clipped_at_zero(
    spark,
):
    measures_schema = "rain_mm double, max_c double, gust_kmh double, snow_cm double"
    monthly_df = table(
        spark,
        f"obs_year int, month int, {measures_schema}",
        [(2024, 1, 0, 7), (2024, 1, 2)],
    )
    assert values(
        climate.national_weather_trend(monthly_df).drop("obs_year", "month")
    ) == [
        ("gust_kmh", 0, None, None, None),
        ("max_c", 1, 7, None, None),
        ("rain_mm", 2, 1, pytest.approx(-0.96), pytest.approx(2.96)),
        ("snow_cm", 0, None, None, None),
    ]
