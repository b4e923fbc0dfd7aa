"""Streaming aggregation of arrival delays by station and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railclock.functions.times import delay_minutes, truncate_to_hour
from railclock.operators.filters import drop_incomplete
from railclock.operators.profiles import late_count_aggregates
from railclock.schemas import STOP_EVENTS
from railclock.sources.files import join_path
from railclock.streaming.feed import StreamConfig
from railclock.streaming.keyed_table import KeyedTable

# Deduplication key for arrival events.
ARRIVAL_KEY = ("trip_id", "point_code", "scheduled_at", "observed_at")

STATION_WINDOWS = {
    "point_code": "string",
    "window_start": "timestamp_ntz",
    "n_arrivals": "bigint",
    "mean_delay": "double",
    "max_delay": "double",
    "n_late_5": "bigint",
}

_WINDOW_KEY = ("point_code", "window_start")


def station_window_table(spark: SparkSession, stream_dir: str) -> KeyedTable:
    """Return the table of hourly aggregates maintained by ``start_station_windows``."""
    path = join_path(stream_dir, "station_windows")
    return KeyedTable(spark, path, STATION_WINDOWS, _WINDOW_KEY, "window_start")


def start_station_windows(feed: StreamConfig) -> StreamingQuery:
    """Aggregate deduplicated arrivals into hourly event-time windows, including all late data.

    Distinct arrivals are stored in a table partitioned by day, and the windows affected by each
    batch are recomputed from it. The query itself is stateless, which avoids unbounded state.
    """
    schema = {name: STOP_EVENTS[name] for name in ARRIVAL_KEY}
    path = join_path(feed.folder, "arrivals")
    arrivals_table = KeyedTable(feed.spark, path, schema, ARRIVAL_KEY, "observed_at")
    windows_table = station_window_table(feed.spark, feed.folder)
    derived_columns = {
        "window_start": truncate_to_hour("observed_at"),
        "arr_delay": delay_minutes("scheduled_at", "observed_at"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = arrivals_table.upsert(batch_df.distinct(), batch_id)
        metrics_df = (
            arrivals_table.read(days=arrivals_table.days_in(upserted_df))
            .withColumns(derived_columns)
            .groupBy(*_WINDOW_KEY)
            .agg(
                F.expr("count(*) AS n_arrivals"),
                F.expr("avg(arr_delay) AS mean_delay"),
                F.expr("max(arr_delay) AS max_delay"),
                *late_count_aggregates([5]),
            )
        )
        affected_df = (
            upserted_df.withColumns(derived_columns).select(*_WINDOW_KEY).distinct()
        )
        windows_table.upsert(
            metrics_df.join(affected_df, list(_WINDOW_KEY), "left_semi"), batch_id
        )

    arrivals_df = feed.read(STOP_EVENTS).filter("event_type = 'A'").select(*ARRIVAL_KEY)
    return feed.start_updates(drop_incomplete(arrivals_df), process_batch)
