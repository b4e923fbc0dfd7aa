"""Helpers for building and collecting small test tables. All names, codes and times are synthetic."""

import csv
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from railclock import schemas
from railclock.datasets.trips import clean_trips

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

START = datetime(2024, 3, 15, 8)

_DEFAULT_EVENT = {
    "service": "slo",
    "file_year": 2024,
    "trip_id": "00000001",
    "service_date": START.date(),
    "train_number": "0601",
    "origin_code": "000001",
    "origin_name": "Paris-Essai",
    "dest_code": "000002",
    "dest_name": "Lyon-Essai",
    "operator_code": "0001",
    "operator_name": "Rail Essai",
    "activity_code": "AAA",
    "activity": "TAGV essai",
    "point_type": "BV",
    "point_name": "Essai",
    "engine": "X",
    "traction": "E",
}


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from dicts (missing columns are null) or tuples in column order."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def table(spark, schema, rows):
    """Create a DataFrame; ``schema`` is a mapping or a DDL string such as ``"a int, b string"``."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def write_parquet(data_dir, table_name, rows) -> None:
    pq.write_table(
        make_arrow_table(schemas.TABLES[table_name], rows),
        Path(data_dir, f"{table_name}.parquet"),
    )


def make_event(event_type, point_code, scheduled=START, late_s=0, **overrides) -> dict:
    observed = scheduled + timedelta(seconds=late_s)
    timestamps = {
        "scheduled_at": scheduled,
        "observed_at": observed,
        "estimated_at": observed,
    }
    event_fields = {
        "event_type": event_type,
        "point_code": point_code,
        "distance_m": 0.0,
        **timestamps,
    }
    return {**_DEFAULT_EVENT, **event_fields, **overrides}


def make_departure(late_s=0, start=START, **overrides) -> dict:
    code = overrides.get("origin_code", _DEFAULT_EVENT["origin_code"])
    return {**make_event("D", code, start, late_s, point_rank=1), **overrides}


def make_arrival(late_s=0, start=START, minutes=90, **overrides) -> dict:
    code = overrides.get("dest_code", _DEFAULT_EVENT["dest_code"])
    scheduled = start + timedelta(minutes=minutes)
    return {
        **make_event("A", code, scheduled, late_s, point_rank=2, distance_m=400_000.0),
        **overrides,
    }


def make_trip_events(
    number, late_min=0.0, day: date = START.date(), hour=8, minutes=90, **overrides
):
    """Return the departure and arrival events of one complete trip."""
    start = datetime(day.year, day.month, day.day, hour)
    trip_fields = {
        "trip_id": f"{number:08d}",
        "service_date": day,
        "file_year": day.year,
        **overrides,
    }
    return [
        make_departure(0, start, **trip_fields),
        make_arrival(late_min * 60, start, minutes, **trip_fields),
    ]


def with_source_order(rows) -> list[dict]:
    """Set each row's ``source_order`` to its position, unless the row already has one."""
    return [{"source_order": position, **row} for position, row in enumerate(rows)]


def make_stop_events_df(spark, rows):
    return table(spark, schemas.STOP_EVENTS, with_source_order(rows))


def make_trips_df(spark, trips):
    return clean_trips(
        make_stop_events_df(spark, [row for events in trips for row in events])
    )


def values(df, *columns) -> list:
    """Collect rows as tuples, or as scalars if one column is given, sorted with nulls last."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def only(df) -> dict:
    (row,) = collect_records(df)
    return row
