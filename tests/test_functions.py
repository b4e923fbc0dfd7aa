"""Tests for column expressions, using hand-computed expected values."""

from datetime import date, datetime

import pytest

from railclock.functions import labels, measures, stations, times
from railclock.functions.bins import (
    DELAY_BINS,
    DURATION_BINS,
    WEATHER_BINS,
    EqualWidthBins,
)
from railclock.functions.columns import parse_decimal, non_null_count, recode
from tests.rows import only, collect_records, table


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on column ``x`` for each input, in order."""

    def evaluate(expression, data_type, *inputs):
        df = table(spark, {"x": data_type}, [(value,) for value in inputs])
        return [row["y"] for row in collect_records(df.select(expression.alias("y")))]

    return evaluate


@pytest.mark.parametrize(
    ("start", "end", "minutes", "seconds"),
    [
        ("2024-03-15 08:00:00", "2024-03-15 07:59:30", -0.5, -30),
        ("2024-03-15 08:00:01.5", "2024-03-15 08:00:00", -0.025, -1),
        ("2024-03-31 01:30:00", "2024-03-31 03:30:00", 120, 7200),
        ("2024-03-31 02:30:00", "2024-03-31 03:30:00", 60, 3600),
        ("2024-10-27 01:30:00", "2024-10-27 03:30:00", 120, 7200),
    ],
)
def test_delays_are_wall_clock_differences(spark, start, end, minutes, seconds):
    rows = [(datetime.fromisoformat(start), datetime.fromisoformat(end))]
    delays_df = table(spark, "a timestamp_ntz, b timestamp_ntz", rows).select(
        times.delay_minutes("a", "b"), times.whole_delay_seconds("a", "b")
    )
    assert tuple(delays_df.first()) == (minutes, seconds)


def test_truncate_to_hour_preserves_hour_in_session_timezone_dst_gap(apply):
    dst_gap_time = datetime(2024, 3, 31, 2, 59, 59, 5)
    assert apply(times.truncate_to_hour("x"), "timestamp_ntz", dst_gap_time) == [
        datetime(2024, 3, 31, 2)
    ]


def test_late_threshold_is_inclusive(apply):
    flags = apply(times.late_flags("x")["late_5"], "double", 299 / 60, 5.0, None)
    assert flags == [False, True, None]


def test_calendar_parts_at_year_boundary(apply):
    days = (date(2024, 12, 30), date(2020, 12, 31))
    assert apply(times.calendar_parts("x")["iso_week"], "date", *days) == [1, 53]
    assert apply(times.calendar_parts("x")["weekday"], "date", *days) == [0, 3]
    assert apply(times.iso_year("x"), "date", *days) == [2025, 2020]


def test_bins_include_their_lower_edge_only(apply):
    bin_labels = apply(DURATION_BINS.label("x"), "double", -0.1, 0, 89.9, 90, 180, None)
    assert bin_labels == [None, "<1h30", "<1h30", "1h30-3h", ">3h", None]
    assert apply(DELAY_BINS.index("x"), "double", -1e9, -10, -0.5, 0, 60) == [
        0,
        1,
        2,
        3,
        8,
    ]


def test_weather_bin_null_handling_depends_on_measure(apply):
    assert apply(WEATHER_BINS["max_c"].lower("x"), "double", -0.1, 35, None) == [
        None,
        35,
        None,
    ]
    bin_labels = apply(WEATHER_BINS["rain_mm"].label("x"), "double", None, 15)
    assert bin_labels == ["0 to 5", "15 and over"]


def test_equal_width_bins_include_their_upper_edge(apply):
    bins = EqualWidthBins(0, 100, 10)
    assert apply(bins.index("x"), "bigint", 0, 10, 11, 100) == [0, 0, 1, 9]
    assert bins.edges[:2] == [-0.1, 10]


def test_equal_width_bins_expand_zero_width_range(apply):
    bins = EqualWidthBins(1000, 1000, 10)
    (index,) = apply(bins.index("x"), "bigint", 1000)
    assert (bins.edges[0], bins.edges[-1]) == (999, 1001)
    assert bins.edges[index] < 1000 <= bins.edges[index + 1]


def test_parse_decimal_accepts_only_plain_decimals(apply):
    inputs = (
        "-1.5",
        "+2",
        ".5",
        "3.",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "12 km",
        "1\n",
        "",
    )
    assert apply(parse_decimal("x"), "string", *inputs) == [
        -1.5,
        2,
        0.5,
        3,
        *[None] * 7,
    ]


def test_station_field_parsing(apply):
    positions = ("48.5, -2.25", "46.5", "inconnue", " 1 ,2,3", None)
    parsed = stations.parse_position("x")
    assert apply(parsed["lat"], "string", *positions) == [48.5, 46.5, None, 1, None]
    assert apply(parsed["lon"], "string", *positions) == [-2.25, None, None, 2, None]
    assert apply(
        stations.highest_priority_segment("x"), "string", "B;A", "C", "A;"
    ) == ["A", "C", ""]
    assert apply(stations.station_code("x"), "string", "87000012", "12") == [
        "000012",
        "12",
    ]
    assert apply(stations.department_code("x"), "string", "06123", "2A004") == [
        "06",
        "2A",
    ]


def test_metric_conversions(spark):
    columns = ("gust_kn", "max_f", "min_f", "rain_in", "snow_in", "visibility_mi")
    imperial_df = table(
        spark, dict.fromkeys(columns, "double"), [(10, 95, 32, 1, 1, 10)]
    )
    metric_row = imperial_df.select(*measures.metric_measures().values()).first()
    assert list(metric_row) == pytest.approx([18.52, 35, 0, 25.4, 2.54, 16.0934])


def test_distances_are_truncated_toward_zero(apply):
    assert apply(measures.truncate_to_metres("x"), "double", 12.7, -12.7) == [12, -12]


@pytest.mark.parametrize(
    ("flags", "raised"),
    [("010010", {"rain", "thunder"}), ("10000", {"frost"}), ("", set())],
)
def test_weather_flags_are_parsed_by_position(spark, flags, raised):
    row = only(
        table(spark, "x string", [(flags,)]).withColumns(
            measures.parse_weather_flags("x")
        )
    )
    assert {name for name, value in row.items() if value is True} == raised


def test_label_lookups_and_column_helpers(apply):
    assert apply(labels.weekday_name("x"), "int", 6, 0, 7) == [
        "Dimanche",
        "Lundi",
        None,
    ]
    assert apply(labels.month_name("x"), "int", 12, 1) == ["Décembre", "Janvier"]
    assert apply(labels.route_label("x", "x"), "string", "A", None) == ["A → A", None]
    assert apply(labels.format_kilometre_range("x", "x"), "double", -999, 1999) == [
        "0 - 0",
        "1 - 1",
    ]
    assert apply(recode("x", {"a": "b"}), "string", "a", "c", None) == ["b", None, None]
    assert apply(non_null_count(["x", "x"]), "string", "", None) == [2, 0]
