"""Streaming aggregation of weather observations by region and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railclock.datasets import weather
from railclock.schemas import WEATHER_DAILY, WEATHER_OBS
from railclock.sources.files import join_path
from railclock.streaming.feed import StreamConfig
from railclock.streaming.keyed_table import KeyedTable


def read_current_weather(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Read the daily weather table maintained by ``start_weather``, including ``n_obs``."""
    return _weather_table(spark, stream_dir).read().select(*WEATHER_DAILY, "n_obs")


def start_weather(
    feed: StreamConfig, places: DataFrame, label_maps: DataFrame
) -> StreamingQuery:
    """Incrementally merge each batch of observations into the daily regional aggregates.

    Sites are mapped to regions per batch, so new sites need no restart. Rows store sums and counts
    so that means cover the whole day. Each batch merges with the table snapshot from before that
    batch, which makes reprocessing idempotent.
    """
    table = _weather_table(feed.spark, feed.folder)
    place_index = weather.build_place_index(places)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        obs_df = weather.clean_observations(batch_df).filter("obs_date IS NOT NULL")
        enriched_df = weather.attach_site_region(
            obs_df, weather.assign_site_regions(obs_df, place_index, label_maps)
        )
        new_df = weather.aggregate_weather_totals(enriched_df, table.key).withColumn(
            "n_new", F.col("n_obs")
        )
        previous_df = table.read(
            before=batch_id, days=table.days_in(obs_df)
        ).withColumn("n_new", F.lit(0))
        merged_df = weather.merge_totals(
            new_df.union(previous_df.select(*new_df.columns)), table.key
        )
        table.upsert(weather.to_metric(merged_df.filter("n_new > 0")), batch_id)

    return feed.start_updates(feed.read(WEATHER_OBS), process_batch)


def _weather_table(spark: SparkSession, stream_dir: str) -> KeyedTable:
    schema = {**WEATHER_DAILY, **weather.TOTALS_SCHEMA}
    path = join_path(stream_dir, "weather_daily")
    return KeyedTable(spark, path, schema, weather.REGION_DAY_KEY, "obs_date")
