"""Load the station, weather and lookup tables into the clean directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.stations import build_stations
from railclock.datasets.tables import Tables
from railclock.datasets.weather import build_weather
from railclock.reports.climate import covered_regions
from railclock.sources import layouts
from railclock.sources.csv_files import read_csv
from railclock.sources.readers import read_departments, read_stations, read_weather
from railclock.sources.scratch import cached

log = logging.getLogger(__name__)


def import_table(
    clean: Tables, name: str, paths: str | Sequence[str], exact: bool = False
) -> DataFrame:
    """Import a CSV table that needs type casts but no cleaning, such as holidays or the gazetteer."""
    return clean.write(
        name, read_csv(clean.spark, paths, layouts.PLAIN_TABLES[name], exact)
    )


def ingest_stations(
    clean: Tables, stations_csv: str, departments_csv: str, exact: bool = False
) -> DataFrame:
    """Rebuild the station table, including the rows of ``extra_stations`` if that table exists."""
    raw_stations = read_stations(clean.spark, stations_csv, exact)
    departments = read_departments(clean.spark, departments_csv, exact)
    null_counts = raw_stations.agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in raw_stations.columns)
    ).first()
    log.info("Nulls per column of the station list: %s", null_counts.asDict())
    extra_stations = clean.read_stored("extra_stations")
    return clean.write(
        "stations", build_stations(raw_stations, extra_stations, departments)
    )


def ingest_weather(
    clean: Tables,
    paths: str | Sequence[str],
    years: Sequence[int] | None = None,
    exact: bool = False,
) -> DataFrame:
    """Overwrite the daily weather for the years in the files, or only for ``years`` if given.

    The files must contain all observations for those years. Requires the ``places`` and
    ``label_maps`` tables.
    """
    obs = read_weather(clean.spark, paths, exact)
    if years is not None:
        obs = obs.filter(F.year("obs_date").isin(list(years)))
    with cached(obs):
        daily_weather = build_weather(
            obs, clean.read("places"), clean.read("label_maps")
        )
        clean.replace("weather_daily", daily_weather, [(year,) for year in years or ()])
    stored_weather = clean.read("weather_daily")
    for coverage in sorted(covered_regions(stored_weather).collect()):
        log.info("%s has weather on %d days from %s to %s", *coverage)
    return stored_weather
