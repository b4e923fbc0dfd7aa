"""Streaming queries that match departures to arrivals with no limit on the time between them.

Matching reuses the batch load's aggregation, with incomplete trips held in Spark's state store. It
selects by ``source_order`` and has no watermark, so results do not depend on batching or order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railclock.datasets.trips import (
    ARRIVAL,
    DEPARTURE,
    GROUPING_KEY,
    clean_trips,
    pivot_trips,
    tag_endpoints,
)
from railclock.operators.profiles import late_count_aggregates
from railclock.schemas import LATE_THRESHOLDS, STOP_EVENTS, TRIP_KEY, TRIPS
from railclock.sources.files import join_path
from railclock.sources.scratch import cached
from railclock.streaming.feed import StreamConfig
from railclock.streaming.keyed_table import KeyedTable

_KEY_COLUMNS = {name: TRIPS[name] for name in TRIP_KEY}

OPEN_TRIPS = {
    "source_order": "bigint",
    **_KEY_COLUMNS,
    "missing_role": "string",
    "observed_at": "timestamp_ntz",
    "n_rows": "bigint",
}

DAILY_PUNCTUALITY = {
    "service": "string",
    "service_date": "date",
    "n_trips": "bigint",
    "mean_delay": "double",
    "max_delay": "double",
    **{f"n_late_{minutes}": "bigint" for minutes in LATE_THRESHOLDS},
}

_SERVICE_DAY_KEY = ("service", "service_date")


def trip_table(spark: SparkSession, stream_dir: str) -> KeyedTable:
    """Return the table of cleaned trips maintained by ``start_trips``."""
    return KeyedTable(
        spark, join_path(stream_dir, "trips"), TRIPS, GROUPING_KEY, "service_date"
    )


def open_trip_table(spark: SparkSession, stream_dir: str) -> KeyedTable:
    """Return the table of incomplete trips maintained by ``start_open_trips``."""
    path = join_path(stream_dir, "open_trips")
    is_open = "missing_role IS NOT NULL"
    return KeyedTable(
        spark, path, OPEN_TRIPS, GROUPING_KEY, "service_date", keep=is_open
    )


def daily_punctuality_table(spark: SparkSession, stream_dir: str) -> KeyedTable:
    """Return the table of daily service metrics maintained by ``start_daily_punctuality``."""
    path = join_path(stream_dir, "daily_punctuality")
    return KeyedTable(spark, path, DAILY_PUNCTUALITY, _SERVICE_DAY_KEY, "service_date")


def start_trips(feed: StreamConfig) -> StreamingQuery:
    """Upsert every trip that a batch completes or corrects."""
    trips_df = clean_trips(feed.read(STOP_EVENTS))
    return feed.start_updates(trips_df, trip_table(feed.spark, feed.folder).upsert)


def start_open_trips(feed: StreamConfig) -> StreamingQuery:
    """Track trips missing a departure or an arrival, and delete them once they are complete."""
    endpoints_df = tag_endpoints(feed.read(STOP_EVENTS))
    paired_df = pivot_trips(
        endpoints_df, {"observed": "observed_at"}, [F.expr("count(*) AS n_rows")]
    )
    trip_status_df = paired_df.selectExpr(
        "*",
        "coalesce(dep_order, arr_order) AS source_order",
        "coalesce(dep_observed, arr_observed) AS observed_at",
        f"""CASE WHEN dep_order IS NULL THEN '{DEPARTURE}'
            WHEN arr_order IS NULL THEN '{ARRIVAL}' END AS missing_role""",
    )
    table = open_trip_table(feed.spark, feed.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Apply changes to open or previously open trips. Most arrive complete and need no delete."""
        with cached(batch_df):
            previous_df = table.read(before=batch_id, days=table.days_in(batch_df))
            open_keys_df = previous_df.selectExpr(*GROUPING_KEY, "true AS was_open")
            # Force a sort-merge join: the files compress well, so Spark would broadcast a large table.
            changes_df = batch_df.join(
                open_keys_df.hint("merge"), list(GROUPING_KEY), "left"
            )
            table.upsert(changes_df.filter(f"was_open OR {table.keep}"), batch_id)

    return feed.start_updates(trip_status_df, process_batch)


def start_daily_punctuality(feed: StreamConfig) -> StreamingQuery:
    """Recompute punctuality metrics for the days affected by each batch.

    A correction can retract a day's maximum delay, which a running aggregate cannot handle.
    Per-trip delays are therefore stored, and each affected day is re-aggregated from them.
    """
    schema = {**_KEY_COLUMNS, "arr_delay": "double"}
    path = join_path(feed.folder, "delays")
    delays_table = KeyedTable(feed.spark, path, schema, GROUPING_KEY, "service_date")
    daily_table = daily_punctuality_table(feed.spark, feed.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = delays_table.upsert(batch_df, batch_id)
        metrics_df = (
            delays_table.read(days=delays_table.days_in(upserted_df))
            .groupBy(*_SERVICE_DAY_KEY)
            .agg(
                F.expr("count(*) AS n_trips"),
                F.expr("avg(arr_delay) AS mean_delay"),
                F.expr("max(arr_delay) AS max_delay"),
                *late_count_aggregates(),
            )
        )
        daily_table.upsert(metrics_df, batch_id)

    return feed.start_updates(
        clean_trips(feed.read(STOP_EVENTS)).select(*schema), process_batch
    )
