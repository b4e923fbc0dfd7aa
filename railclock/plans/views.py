"""Row-level views of trips, stops and weather sites."""

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets import enrich, gaps, local_weather, stops, trips, weather
from railclock.datasets.tables import Source, Tables
from railclock.jobs.archive import ensure_stored, export_table
from railclock.schemas import PARTITION_COLUMNS, WEATHER_MEASURES
from railclock.sources.readers import read_holidays
from railclock.sources.scratch import create_scratch_dir


def trips_build(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Build one row per complete trip from its first recorded departure and arrival."""
    return trips.build_trips(Tables(spark, data_dir).read("stop_events"))


def trips_with_estimates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Build trips, falling back to the source's estimated times when observations are missing."""
    return trips.build_trips_with_estimates(Tables(spark, data_dir).read("stop_events"))


def trips_enrich(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Enrich all stored trips with origin and destination data, a holiday flag and delay class."""
    source_tables = Tables(spark, data_dir)
    clean_tables = Tables(spark, ensure_stored(source_tables, "trips", "stations"))
    calendar_csv = export_table(
        source_tables, "holidays", create_scratch_dir(spark, "calendar")
    )
    holidays = read_holidays(spark, calendar_csv, exact=True)
    enriched = enrich.enrich_trips(
        clean_tables.read("trips"), clean_tables.read("stations"), holidays
    )
    trip_columns = [
        "dep_order",
        *PARTITION_COLUMNS,
        "trip_id",
        "service_date",
        "origin_code",
        "dest_code",
        "arr_delay",
    ]
    return enriched.select(
        *trip_columns, *enrich.STATION_COLUMNS, "is_holiday", "delay_class"
    )


def trips_with_weather(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join trips from 2022 to 2024 to the daily weather in their destination region."""
    trip_columns = [
        "dep_order",
        "file_year",
        "service_date",
        "dest_region",
        "arr_delay",
    ]
    weather_trips = Tables(spark, data_dir).weather_trips()
    return weather_trips.select(
        *trip_columns, "has_weather", *WEATHER_MEASURES, *enrich.WEATHER_EVENTS
    )


def trips_with_local_weather(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join each trip to the daily weather at the reporting site nearest its destination."""
    tables = Tables(spark, data_dir)
    return local_weather.attach_local_weather(
        tables.read("trips"), tables.read("stations"), tables.read("weather_obs")
    )


def weather_site_regions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Map each low-elevation weather site to the region of its nearest gazetteer place."""
    tables = Tables(spark, data_dir)
    observations = weather.clean_observations(tables.read("weather_obs"))
    place_index = weather.build_place_index(tables.read("places"))
    return weather.assign_site_regions(
        observations, place_index, tables.read("label_maps")
    )


def stop_delays(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Write and return the delays for each trip and timing point."""
    clean_tables = Tables(spark, create_scratch_dir(spark, "stops"))
    stored_df = clean_tables.write(
        "stop_delays", Tables(spark, data_dir).read("stop_delays")
    )
    stop_columns = [
        "stop_order",
        "trip_id",
        "service_date",
        "dest_code",
        "point_rank",
        "point_code",
    ]
    return stored_df.select(
        *stop_columns,
        "is_call",
        "in_delay",
        "out_delay",
        "prev_point_code",
        "delay_gain"
    )


def stops_with_hourly_weather(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join each stop to hourly weather at the nearest reporting site, with the site's distance."""
    tables = Tables(spark, data_dir)
    return local_weather.build_stops_with_hourly_weather(
        tables.read("stop_events"),
        tables.read("stations"),
        tables.read("weather_hourly"),
    )


def stop_times_fill(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Interpolate delays for unobserved stop events and return them with the source's estimates."""
    return gaps.fill_missing_times(Tables(spark, data_dir).read("stop_events"))


def point_regions_fill(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Assign each timing point the region of the nearest known station in the rail network."""
    tables = Tables(spark, data_dir)
    return stops.assign_point_regions(
        tables.read("stop_delays"), tables.read("stations")
    )
