"""Linear correlations between delays and other trip features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railclock.datasets.enrich import STATION_COLUMNS, WEATHER_EVENTS
from railclock.functions.bins import DURATION_BINS, WEATHER_BINS
from railclock.operators.correlation import (
    correlation_matrix,
    get_paired_column,
    rank_features_by_correlation,
    correlation_sort_order,
)
from railclock.operators.encoding import NULL_CODE, encode_as_numeric, ordinal_encode
from railclock.operators.filters import fill_missing
from railclock.operators.ranking import rank_groups
from railclock.schemas import BASE_TRIPS, LATE_FLAGS, TRIPS, WEATHER_MEASURES

TARGET_COLUMN = "late_15"
DELAY_COLUMNS = ("dep_delay", "arr_delay", *LATE_FLAGS)
POST_HOC_COLUMNS = ("dep_delay", "observed_duration", "dep_observed", "arr_observed")

ORDINAL_ENCODED_COLUMNS = tuple(
    name
    for name, dtype in BASE_TRIPS.items()
    if dtype == "string" and name != "service"
)

_BINNED_WEATHER = {
    "gust_bin": "gust_kmh",
    "rain_bin": "rain_mm",
    "max_bin": "max_c",
    "min_bin": "min_c",
}


def trip_ordinal_codes(trips: DataFrame) -> DataFrame:
    """Ordinal-encode trip string columns in sorted order, and duration classes in bin order.

    Scans ``trips`` twice.
    """
    duration_code = _duration_code().cast("bigint").alias("duration_class")
    encoded = ordinal_encode(
        trips.select("dep_order", *ORDINAL_ENCODED_COLUMNS, duration_code),
        ORDINAL_ENCODED_COLUMNS,
    )
    return encoded.withColumnsRenamed(
        {name: f"{name}_index" for name in encoded.columns[1:]}
    )


def encode_trips_as_numeric(enriched_trips: DataFrame) -> DataFrame:
    """Encode every feature column of the enriched trips as a numeric value."""
    columns = [
        *(name for name in TRIPS if name != "dep_order"),
        *STATION_COLUMNS,
        "is_holiday",
    ]
    return encode_as_numeric(
        enriched_trips.withColumn("duration_class", _duration_code()).select(*columns)
    )


def feature_correlations(enriched_trips: DataFrame) -> DataFrame:
    """Compute pairwise correlations between all feature columns of the enriched trips."""
    encoded = encode_trips_as_numeric(enriched_trips)
    return correlation_matrix(encoded, encoded.columns).drop("n_pairs")


def late_arrival_correlates(enriched_trips: DataFrame) -> DataFrame:
    """Rank trip features by correlation with ``late_15``, excluding the outcome columns."""
    outcome_columns = ["arr_delay", *LATE_FLAGS]
    return rank_features_by_correlation(
        encode_trips_as_numeric(enriched_trips),
        TARGET_COLUMN,
        outcome_columns,
        POST_HOC_COLUMNS,
    )


def weather_correlations(trips: DataFrame) -> DataFrame:
    """Compute pairwise correlations among delay and weather columns.

    ``late_15_order`` ranks the weather columns by their correlation with ``late_15``.
    """
    weather_columns = [*WEATHER_MEASURES, *WEATHER_EVENTS]
    matrix = correlation_matrix(trips, [*DELAY_COLUMNS, *weather_columns])
    flagged = matrix.withColumn(
        "is_ranked", get_paired_column(TARGET_COLUMN).isin(weather_columns)
    )
    ranked = rank_groups(
        flagged,
        correlation_sort_order(get_paired_column(TARGET_COLUMN)),
        within=["is_ranked"],
    )
    return ranked.selectExpr(
        *matrix.columns, "if(is_ranked, sort_order, NULL) AS late_15_order"
    )


def binned_weather_correlations(trips: DataFrame) -> DataFrame:
    """Compute correlations among delays and weather bins, imputing missing measures as 0 before binning."""
    bin_columns = {
        name: F.coalesce(WEATHER_BINS[measure].index(measure), F.lit(NULL_CODE))
        for name, measure in _BINNED_WEATHER.items()
    }
    binned = fill_missing(trips, list(_BINNED_WEATHER.values())).withColumns(
        bin_columns
    )
    return correlation_matrix(binned, [*DELAY_COLUMNS, "snow_cm", *bin_columns])


def _duration_code() -> Column:
    return F.coalesce(DURATION_BINS.index("scheduled_duration"), F.lit(NULL_CODE))
