"""Tests for normalizing stop events into runs and points: scans, validation and edge cases."""

import pytest
from pyspark.sql import functions as F
from railclock.jobs import normalize
from tests.rows import make_departure, make_trip_events, make_stop_events_df, values


def intercept(monkeypatch, writer_name, table_name, transform):
    """Patch a writer in ``normalize`` to apply ``transform`` when one table is read back."""
    original_writer = getattr(normalize, writer_name)

    def patched_writer(df, path, **options):
        stored_df = original_writer(df, path, **options)
        return transform(stored_df) if path.endswith(table_name) else stored_df

    monkeypatch.setattr(normalize, writer_name, patched_writer)


def with_row_counter(df, accumulator):
    @F.udf("boolean")
    def count_row():
        accumulator.add(1)
        return True

    return df.filter(count_row.asNondeterministic()())


def test_events_are_scanned_twice_and_stored_points_once(spark, tmp_path, monkeypatch):
    events_read, points_read = (spark.sparkContext.accumulator(0) for _ in range(2))
    events_df = make_stop_events_df(
        spark, [*make_trip_events(1), *make_trip_events(2)] * 5
    )
    intercept(
        monkeypatch,
        "write_table",
        "points.parquet",
        lambda df: with_row_counter(df, points_read),
    )
    normalize.normalize_stop_events(
        with_row_counter(events_df, events_read), str(tmp_path)
    )
    assert (events_read.value, points_read.value) == (40, 20)


def test_preserves_null_keys_empty_strings_and_duplicate_rows(spark, tmp_path):
    rows = [
        make_departure(trip_id=None),
        make_departure(trip_id=None, engine="Y"),
        make_departure(trip_id=""),
        {},
    ]
    events_df = make_stop_events_df(
        spark, [*rows, make_departure(source_order=9), make_departure(source_order=9)]
    )
    runs_df, points_df = normalize.normalize_stop_events(events_df, str(tmp_path))
    assert values(
        runs_df, "run_order", "trip_id", "n_events", "n_points", "n_engines"
    ) == [
        (0, None, 2, 1, 2),
        (2, "", 1, 1, 1),
        (3, None, 1, 0, 0),
        (9, "00000001", 2, 1, 1),
    ]
    assert values(normalize.restore_stop_events(runs_df, points_df)) == values(
        events_df
    )


def test_empty_input_produces_empty_tables(spark, tmp_path):
    runs_df, points_df = normalize.normalize_stop_events(
        make_stop_events_df(spark, []), str(tmp_path)
    )
    assert runs_df.isEmpty() and points_df.isEmpty()
