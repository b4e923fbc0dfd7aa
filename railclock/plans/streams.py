"""Plans that replay archived tables through streaming jobs in micro-batches, with a restart."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railclock.datasets.tables import Source, Tables
from railclock.schemas import REQUIRED_COLUMNS, TRIP_KEY, PARTITION_COLUMNS
from railclock.streaming import stations, trips, weather
from railclock.streaming.feed import StreamConfig
from railclock.streaming.replay import replay_as_stream

# Stop events are replayed out of order in chunks of consecutive rows, so many trips span batches.
_ROWS_PER_CHUNK = 64


def stream_trips(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Build cleaned trips by matching departure and arrival events across micro-batches."""
    output_dir = _replay_events(spark, data_dir, trips.start_trips)
    measure_columns = [
        "dep_observed",
        "arr_observed",
        "distance_m",
        "dep_delay",
        "arr_delay",
    ]
    return (
        trips.trip_table(spark, output_dir)
        .read()
        .select("dep_order", *TRIP_KEY, *measure_columns)
    )


def stream_open_trips(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return trips still missing a departure or arrival event after all files are processed."""
    output_dir = _replay_events(spark, data_dir, trips.start_open_trips)
    output_columns = [
        "trip_id",
        "service_date",
        "train_number",
        "missing_role",
        "observed_at",
        "n_rows",
    ]
    return (
        trips.open_trip_table(spark, output_dir)
        .read()
        .select("source_order", *PARTITION_COLUMNS, *output_columns)
    )


def stream_daily_punctuality(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Incrementally update punctuality by service and day as stop events arrive."""
    output_dir = _replay_events(spark, data_dir, trips.start_daily_punctuality)
    return trips.daily_punctuality_table(spark, output_dir).read()


def stream_station_delay_windows(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate arrival delays by station in hourly windows, including intermediate stops."""
    columns = [*stations.ARRIVAL_KEY, "event_type"]
    output_dir = _replay_events(
        spark, data_dir, stations.start_station_windows, columns
    )
    return stations.station_window_table(spark, output_dir).read()


def stream_weather_daily(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Incrementally update regional daily weather as late observations and new sites arrive."""
    tables = Tables(spark, data_dir)
    places = tables.read("places")
    label_maps = tables.read("label_maps")
    start_query = partial(weather.start_weather, places=places, label_maps=label_maps)
    output_dir = replay_as_stream(
        tables.read("weather_obs"), start_query, deal_by="site_id"
    )
    return weather.read_current_weather(spark, output_dir)


def _replay_events(
    spark: SparkSession,
    data_dir: Source,
    start: Callable[[StreamConfig], StreamingQuery],
    columns: Sequence[str] = (*PARTITION_COLUMNS, *REQUIRED_COLUMNS),
) -> str:
    events = (
        Tables(spark, data_dir).read("stop_events").select("source_order", *columns)
    )
    return replay_as_stream(
        events, start, deal_by=F.expr(f"source_order DIV {_ROWS_PER_CHUNK}")
    )
