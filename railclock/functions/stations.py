"""Parsing of the station list's composite fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName, parse_decimal

LIST_SEPARATOR = ";"


def split_list_field(text: ColumnOrName) -> Column:
    """Split a multi-valued field into an array, keeping empty elements."""
    return F.split(text, LIST_SEPARATOR)


def parse_position(text: ColumnOrName) -> dict[str, Column]:
    """Parse ``lat`` and ``lon`` from text such as ``48.8, 2.3``; a malformed coordinate is null."""
    parts = F.split(text, ",")
    return {
        name: parse_decimal(F.trim(F.get(parts, index)))
        for index, name in enumerate(("lat", "lon"))
    }


def highest_priority_segment(segments: ColumnOrName) -> Column:
    """Return a station's highest-priority segment: A (national), B (regional) or C (local)."""
    return F.array_min(split_list_field(segments))


def station_code(uic_code: ColumnOrName) -> Column:
    """Extract the six-character code that identifies a station in stop events."""
    return F.right(uic_code, F.lit(6))


def department_code(commune_code: ColumnOrName) -> Column:
    """Extract the department code from a commune code."""
    return F.substring(commune_code, 1, 2)
