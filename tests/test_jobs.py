"""Tests for write jobs: reruns, partial reloads and recovery from interrupted runs."""

import gzip
import logging
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from railclock.datasets.tables import Selection, Tables
from railclock.jobs import delivery, resume, summaries
from railclock.jobs.normalize import (
    is_lossless_split,
    normalize_stop_events,
    restore_stop_events,
)
from railclock.schemas import REQUIRED_COLUMNS
from tests.rows import make_trip_events, make_stop_events_df, make_trips_df, values

YEARS = (2022, 2023, 2024)


@pytest.fixture
def clean(spark, tmp_path):
    return Tables(spark, tmp_path / "clean")


def make_trip_in_year(year, trip_number=1, late_min=0):
    return make_trip_events(trip_number, late_min, day=date(year, 6, 1))


def list_data_files(path, year):
    return sorted(Path(path).rglob(f"file_year={year}/*.parquet"))


def test_stored_bytes_counts_only_selected_partitions(spark, clean):
    clean.write(
        "trips", make_trips_df(spark, [make_trip_in_year(year) for year in YEARS])
    )
    partition_bytes = sum(
        file.stat().st_size for file in list_data_files(clean.path("trips"), 2023)
    )
    assert (
        Tables(spark, Selection(clean.folder, years=[2023])).stored_bytes("trips")
        == partition_bytes
    )


@pytest.fixture
def corrections(spark, clean):
    clean.write(
        "trips",
        make_trips_df(
            spark,
            [
                make_trip_in_year(2022),
                make_trip_in_year(2024, 1),
                make_trip_in_year(2024, 2),
            ],
        ),
    )
    return make_trips_df(
        spark, [make_trip_in_year(2024, 2, late_min=30), make_trip_in_year(2018, 3)]
    )


EXPECTED_MERGED_ROWS = [(2018, False), (2022, False), (2024, False), (2024, True)]


def test_merge_upserts_trips_and_is_idempotent(clean, corrections):
    unaffected_files = list_data_files(clean.path("trips"), 2022)
    outcomes_df = delivery.merge_trips(clean, corrections)
    assert values(outcomes_df, "file_year", "outcome") == [
        (2018, "added"),
        (2024, "replaced"),
    ]
    rows_after_first_merge = values(clean.read("trips"))

    delivery.merge_trips(clean, corrections)
    delivery.merge_trips(clean, corrections.limit(0))
    assert values(clean.read("trips")) == rows_after_first_merge
    assert values(clean.read("trips"), "file_year", "late_30") == EXPECTED_MERGED_ROWS
    assert list_data_files(clean.path("trips"), 2022) == unaffected_files


def test_new_year_summaries_merge_with_stored_summaries(spark, tmp_path):
    for rows in (
        [*make_trip_in_year(2023, 1), *make_trip_in_year(2023, 2)],
        [*make_trip_in_year(2024, 2), *make_trip_in_year(2024, 3)],
    ):
        summaries.refresh_summaries(make_stop_events_df(spark, rows), str(tmp_path))
    totals_df = summaries.estimate_distinct_totals(spark, str(tmp_path))
    assert values(totals_df, "period", "approx_trip_ids") == [
        ("2023", 2),
        ("2024", 2),
        ("all", 3),
    ]


def test_lossless_check_detects_swapped_values_and_dropped_duplicates(spark, tmp_path):
    events_df = make_stop_events_df(
        spark,
        [*make_trip_events(1, line_code="x"), *make_trip_events(2, line_code="x")],
    )
    runs_df, points_df = normalize_stop_events(events_df, str(tmp_path))
    assert is_lossless_split(
        events_df, runs_df, points_df.orderBy(F.desc("source_order"))
    )

    swapped_columns_df = points_df.withColumns(
        {"line_code": F.col("km_post"), "km_post": F.col("line_code")}
    )
    swapped_runs_df = points_df.withColumn("run_order", 2 - F.col("run_order"))
    assert not is_lossless_split(events_df, runs_df, swapped_columns_df)
    assert not is_lossless_split(events_df, runs_df, swapped_runs_df)
    assert not is_lossless_split(
        events_df.union(events_df).union(events_df), runs_df, points_df
    )


def test_lossless_check_joins_one_row_per_run(spark, tmp_path, monkeypatch):
    events_df = make_stop_events_df(
        spark, [*make_trip_events(1), *make_trip_events(2)] * 10
    )
    runs_df, points_df = normalize_stop_events(events_df, str(tmp_path))
    assert all(
        ".zstd." in path for path in [*runs_df.inputFiles(), *points_df.inputFiles()]
    )
    assert not is_lossless_split(events_df, runs_df.union(runs_df), points_df)
    original_join = type(events_df).join
    join_row_counts = []

    def spy_join(left, right, *args):
        join_row_counts.append((left.count(), right.count()))
        return original_join(left, right, *args)

    monkeypatch.setattr(type(events_df), "join", spy_join)
    assert is_lossless_split(events_df, runs_df, points_df)
    assert join_row_counts == [(2, 2)]
