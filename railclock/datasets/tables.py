"""Access to a folder of Parquet tables, each named ``<table>.parquet``, for jobs and reports."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railclock import schemas
from railclock.datasets.enrich import (
    WEATHER_YEARS,
    attach_stations,
    enrich_trips,
    build_weather_study_trips,
)
from railclock.datasets.stations import build_stations
from railclock.datasets.stops import stop_delays
from railclock.datasets.trips import clean_trips
from railclock.datasets.weather import build_weather
from railclock.operators.filters import filter_values
from railclock.sources.files import HadoopFileSystem, join_path
from railclock.sources.literals import create_literal_table
from railclock.sources.parquet import read_table, replace_partitions, write_table
from railclock.sources.scratch import materialize


class TableSpec(NamedTuple):
    """The build function and raw input tables of a clean table."""

    build: Callable[..., DataFrame]
    inputs: Sequence[str]


TABLE_SPECS = {
    "trips": TableSpec(clean_trips, ["stop_events"]),
    "stop_delays": TableSpec(stop_delays, ["stop_events"]),
    "stations": TableSpec(
        build_stations, ["stations_raw", "extra_stations", "departments"]
    ),
    "weather_daily": TableSpec(build_weather, ["weather_obs", "places", "label_maps"]),
}

_PARTITION_COLUMNS = {
    "stop_events": schemas.PARTITION_COLUMNS,
    "trips": schemas.PARTITION_COLUMNS,
    "wide_trips": schemas.PARTITION_COLUMNS,
    "stop_delays": schemas.PARTITION_COLUMNS,
    "weather_daily": ("obs_year",),
}


class Selection(NamedTuple):
    """A folder of tables filtered by service and file year; None means no filter.

    Any plan accepts it in place of a folder path. Lookup and weather tables are not filtered, and
    excluded partitions are pruned.
    """

    folder: str
    services: Sequence[str] | None = None
    years: Sequence[int] | None = None


Source = str | Selection


class Tables:
    """Typed access to the tables in ``source``, with missing tables read from ``fallbacks``.

    A clean table is read if it is stored and derived from the raw tables if it is not. The same
    report therefore runs on a raw extract and, far more cheaply, on an ingested clean folder.
    Writes always go to ``source``.
    """

    def __init__(self, spark: SparkSession, source: Source, *fallbacks: Source):
        self.spark = spark
        self.source = source
        self._searched = [
            location if isinstance(location, Selection) else Selection(str(location))
            for location in (source, *fallbacks)
        ]

    @property
    def folder(self) -> str:
        """The output folder. Raises for a ``Selection``: a merge would drop filtered-out trips."""
        if isinstance(self.source, Selection):
            raise ValueError(
                f"A selection from {self.source.folder} can be read but not written"
            )
        return str(self.source)

    def path(self, name: str) -> str:
        """Return the output path of a table."""
        return _table_path(self.folder, name)

    def holds(self, name: str) -> bool:
        """Return whether a table exists in the primary source, ignoring fallbacks."""
        return self._holder(name) is self._searched[0]

    def find(self, name: str) -> str | None:
        """Return the path of a stored table, or None if it does not exist."""
        location = self._holder(name)
        return _table_path(location.folder, name) if location else None

    def stored_bytes(self, name: str) -> int:
        """Return the size of a stored table in bytes, counting only the selected files."""
        location = self._holder(name)
        path = self.find(name)
        if location.services is None and location.years is None:
            return HadoopFileSystem(self.spark, path).size(path)
        files = (
            self.read(name)
            .select("_metadata.file_path", "_metadata.file_size")
            .distinct()
        )
        return files.agg(F.sum("file_size")).first()[0] or 0

    def read(self, name: str) -> DataFrame:
        """Read a stored table, or derive a clean table from the raw tables if it is not stored."""
        if location := self._holder(name):
            schema = schemas.TABLES[name]
            df = read_table(self.spark, _table_path(location.folder, name), schema)
            if set(schemas.PARTITION_COLUMNS) <= set(schema):
                return filter_values(
                    df, service=location.services, file_year=location.years
                )
            return df
        if name not in TABLE_SPECS:
            folders = " or ".join(str(candidate.folder) for candidate in self._searched)
            raise FileNotFoundError(f"No {name}.parquet in {folders}")
        return self.derive(name)

    def reusable(self, name: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Like ``read``, but materialize a derived table so multi-pass jobs compute it once."""
        df = self.read(name).select(*columns)
        return df if self.find(name) else materialize(df, name)

    def derive(self, name: str) -> DataFrame:
        """Rebuild a clean table from the raw tables, ignoring any stored copy."""
        return TABLE_SPECS[name].build(*map(self.read, TABLE_SPECS[name].inputs))

    def read_stored(self, name: str) -> DataFrame:
        """Read a stored table, or return an empty DataFrame if it is missing; never derive it."""
        stored_path = self.find(name)
        return (
            self.read(name)
            if stored_path
            else create_literal_table(self.spark, [], schemas.TABLES[name])
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a whole table and read it back."""
        write_table(
            _with_partition_columns(name, df),
            self.path(name),
            _PARTITION_COLUMNS.get(name, ()),
        )
        return self.read(name)

    def replace(
        self, name: str, df: DataFrame, partitions: Sequence[Sequence[object]] = ()
    ) -> None:
        """Overwrite only the partitions present in ``df`` or listed in ``partitions``.

        The rebalance shuffle is skipped when exactly one partition is listed.
        """
        output_df = _with_partition_columns(name, df)
        rebalance = len(partitions) != 1
        replace_partitions(
            output_df, self.path(name), _PARTITION_COLUMNS[name], partitions, rebalance
        )

    def located_trips(self) -> DataFrame:
        """Return trips joined to their origin and destination stations."""
        return attach_stations(self.read("trips"), self.read("stations"))

    def enriched_trips(self) -> DataFrame:
        """Return trips with their stations, holiday flag and delay class."""
        return enrich_trips(
            self.read("trips"), self.read("stations"), self.read("holidays")
        )

    def weather_trips(self, daily_weather: DataFrame | None = None) -> DataFrame:
        """Return the weather study trips, joined to their destination region's weather.

        The study covers ``WEATHER_YEARS`` unless the selection specifies years. The daily weather
        is materialized first so that the broadcast decision uses its actual size.
        """
        daily_weather = (
            self.reusable("weather_daily") if daily_weather is None else daily_weather
        )
        selected_years = self._searched[0].years
        year_range = (
            (min(selected_years), max(selected_years))
            if selected_years
            else WEATHER_YEARS
        )
        return build_weather_study_trips(
            self.read("trips"), self.read("stations"), daily_weather, year_range
        )

    def _holder(self, name: str) -> Selection | None:
        for location in self._searched:
            path = _table_path(location.folder, name)
            if HadoopFileSystem(self.spark, path).exists(path):
                return location
        return None


def _table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def _with_partition_columns(name: str, df: DataFrame) -> DataFrame:
    return (
        df.withColumn("obs_year", F.year("obs_date")) if name == "weather_daily" else df
    )
