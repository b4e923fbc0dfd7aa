"""Typed readers for the published station, weather, calendar and regularity files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railclock.sources import layouts
from railclock.sources.csv_files import read_csv


def read_stations(spark: SparkSession, path: str, exact: bool = False) -> DataFrame:
    """Read the semicolon-delimited station list. Quoted values may contain semicolons."""
    return read_csv(spark, path, layouts.STATIONS_RAW, exact)


def read_departments(spark: SparkSession, path: str, exact: bool = False) -> DataFrame:
    """Read department names and regions, keeping codes such as ``06`` and ``2A`` as strings."""
    return read_csv(spark, path, layouts.DEPARTMENTS, exact)


def read_weather(
    spark: SparkSession, paths: str | Sequence[str], exact: bool = False
) -> DataFrame:
    """Read daily weather observations in imperial units. Sites are keyed by position only."""
    columns = [
        name
        for name in layouts.WEATHER_OBS.schema
        if name not in ("site_id", "site_name")
    ]
    return read_csv(spark, paths, layouts.WEATHER_OBS.only(columns), exact)


def read_holidays(spark: SparkSession, path: str, exact: bool = False) -> DataFrame:
    """Read public holidays. Dates are not unique, since two holidays can coincide."""
    return read_csv(spark, path, layouts.HOLIDAYS, exact)


def read_regularity(spark: SparkSession, path: str, exact: bool = False) -> DataFrame:
    """Read the operator's monthly statistics per route, parsing ``2024-03`` as ``2024-03-01``."""
    return read_csv(spark, path, layouts.REGULARITY, exact)
