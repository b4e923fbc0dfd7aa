"""Unit conversions and parsing of the weather source's flag field."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName, as_column
from railclock.schemas import WEATHER_FLAGS

# Imperial-to-metric conversion factors.
KMH_PER_KNOT = 1.852
MM_PER_INCH = 25.4
CM_PER_INCH = 2.54
KM_PER_MILE = 1.60934


def truncate_to_metres(distance: ColumnOrName) -> Column:
    """Truncate a distance toward zero to whole metres."""
    return as_column(distance).cast("bigint")


def fahrenheit_to_celsius(fahrenheit: ColumnOrName) -> Column:
    """Convert degrees Fahrenheit to degrees Celsius."""
    return (as_column(fahrenheit) - 32) * 5 / 9


def metric_measures() -> dict[str, Column]:
    """Return expressions that convert the six imperial weather columns to metric units."""
    return {
        "gust_kmh": F.col("gust_kn") * KMH_PER_KNOT,
        "max_c": fahrenheit_to_celsius("max_f"),
        "min_c": fahrenheit_to_celsius("min_f"),
        "rain_mm": F.col("rain_in") * MM_PER_INCH,
        "snow_cm": F.col("snow_in") * CM_PER_INCH,
        "visibility_km": F.col("visibility_mi") * KM_PER_MILE,
    }


def parse_weather_flags(flags: ColumnOrName) -> dict[str, Column]:
    """Parse the flag field into one boolean column per character; short values are not padded."""
    flags = as_column(flags)
    return {
        name: flags.substr(position, 1) == "1"
        for position, name in enumerate(WEATHER_FLAGS, start=1)
    }
