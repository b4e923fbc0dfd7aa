"""Pre-departure trip features and the late-arrival label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.calendars import flag_holidays
from railclock.datasets.enrich import attach_dest_region, attach_weather
from railclock.functions.times import hour_of_day

LABEL_COLUMN = "late_15"
TRAIN, TEST = "train", "test"
LAST_TRAINING_YEAR = 2023

# Use the scheduled hour to avoid target leakage: the actual hour would reveal a late departure.
FEATURES = {
    "weekday": "int",
    "month": "int",
    "scheduled_hour": "int",
    "is_holiday": "boolean",
    "distance_m": "bigint",
    "scheduled_duration": "double",
    "dep_activity": "string",
    "origin_code": "string",
    "dest_code": "string",
    "dest_region": "string",
    "gust_kmh": "double",
    "rain_mm": "double",
    "max_c": "double",
}
CATEGORICAL_FEATURES = tuple(
    name for name, dtype in FEATURES.items() if dtype == "string"
)
WEATHER_FEATURES = ("gust_kmh", "rain_mm", "max_c")


def assign_train_test_split(
    trips: DataFrame, stations: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return one row per trip with ``dest_region`` and ``split``, holding out later years."""
    split = F.when(F.col("file_year") <= last_training_year, TRAIN).otherwise(TEST)
    return attach_dest_region(trips, stations).withColumn("split", split)


def build_feature_table(
    trips: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Return one row per trip with its split, ``FEATURES`` and label. Nulls are not imputed."""
    enriched = attach_weather(
        assign_train_test_split(trips, stations, last_training_year), weather
    )
    enriched = flag_holidays(enriched, holidays).withColumn(
        "scheduled_hour", hour_of_day("dep_scheduled")
    )
    return enriched.select("dep_order", "split", *FEATURES, LABEL_COLUMN)


def filter_split(features: DataFrame, split: str) -> DataFrame:
    """Return the rows of the training or test split."""
    return features.filter(F.col("split") == split)
