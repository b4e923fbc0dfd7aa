"""Aggregate daily site observations in imperial units into one metric row per region and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.label_maps import apply_label_map
from railclock.functions.measures import metric_measures, parse_weather_flags
from railclock.operators.filters import drop_incomplete, replace_sentinels_with_null
from railclock.operators.joins import broadcast_if_small
from railclock.operators.nearest import SiteIndex
from railclock.schemas import WEATHER_DAILY, WEATHER_FLAGS
from railclock.sources.scratch import materialize

# Sentinel values the source uses for missing measurements.
SENTINELS = (99.99, 999.9, 9999.9)

REGION_DAY_KEY = ("region_name", "obs_date")

# These columns take the worst reading across sites; the others are averaged.
_MIN_MAX_AGGREGATES = {
    **dict.fromkeys(("gust_kn", "max_f", *WEATHER_FLAGS), "max"),
    "min_f": "min",
}
_MEAN_COLUMNS = ("rain_in", "snow_in", "visibility_mi")

# Output schema of ``aggregate_weather_totals``, excluding the grouping keys.
TOTALS_SCHEMA = {
    **{
        name: "boolean" if name in WEATHER_FLAGS else "double"
        for name in _MIN_MAX_AGGREGATES
    },
    **{f"{name}_sum": "double" for name in _MEAN_COLUMNS},
    **{f"{name}_count": "bigint" for name in _MEAN_COLUMNS},
    "n_obs": "bigint",
}


def filter_lowland_sites(obs: DataFrame, elevation_limit_m: float = 500) -> DataFrame:
    """Drop sites of unknown elevation and mountain sites, which do not reflect trackside weather."""
    return obs.filter(F.col("elevation_m") < elevation_limit_m)


def clean_observations(obs: DataFrame) -> DataFrame:
    """Replace sentinel values with null and keep lowland observations that have coordinates."""
    return drop_incomplete(
        filter_lowland_sites(replace_sentinels_with_null(obs, SENTINELS)),
        ["lat", "lon"],
    )


def get_distinct_sites(obs: DataFrame) -> DataFrame:
    """Return one row per lat/lon, with ``n_obs``. Site ids are not used because sites relocate."""
    return obs.groupBy("lat", "lon").agg(F.expr("count(*) AS n_obs"))


def build_place_index(places: DataFrame) -> SiteIndex:
    """Index the gazetteer for nearest-neighbour search, keeping the lowest id per lat/lon."""
    unique_places = places.groupBy("lat", "lon").agg(
        F.expr("min(place_id) AS place_id"), F.expr("min_by(area, place_id) AS area")
    )
    return SiteIndex.of(
        unique_places.selectExpr(
            "place_id", "area", "lat AS site_lat", "lon AS site_lon"
        )
    )


def attach_nearest_place(sites: DataFrame, places: SiteIndex) -> DataFrame:
    """Add the nearest place's ``place_id`` and ``area``, at any distance; the lowest id wins ties."""
    return places.nearest(sites).drop("site_lat", "site_lon")


def assign_site_regions(
    obs: DataFrame, places: SiteIndex, label_maps: DataFrame
) -> DataFrame:
    """Map each lat/lon in the output of ``clean_observations`` to its region; null if abroad."""
    sites_with_place = attach_nearest_place(get_distinct_sites(obs), places)
    sites_with_region = apply_label_map(
        sites_with_place, label_maps, "area", "area", "region_name"
    )
    return sites_with_region.select(
        "lat", "lon", "place_id", "area", "region_name", "n_obs"
    )


def attach_site_region(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Join ``region_name`` onto observations, dropping those without a date or a region."""
    regions = sites.filter("region_name IS NOT NULL").select(
        "lat", "lon", "region_name"
    )
    return obs.filter("obs_date IS NOT NULL").join(
        broadcast_if_small(regions), ["lat", "lon"]
    )


def aggregate_weather_totals(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial aggregates (min, max, sum, count) per key that ``merge_totals`` can merge."""
    agg_exprs = [
        f"{agg_func}({name}) AS {name}"
        for name, agg_func in _MIN_MAX_AGGREGATES.items()
    ]
    agg_exprs += [
        f"{agg_func}({name}) AS {name}_{agg_func}"
        for name in _MEAN_COLUMNS
        for agg_func in ("sum", "count")
    ]
    grouped = obs.withColumns(parse_weather_flags("flags")).groupBy(*keys)
    return grouped.agg(*map(F.expr, agg_exprs), F.expr("count(*) AS n_obs"))


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates from ``aggregate_weather_totals`` into one row per key."""
    measure_columns = (name for name in totals.columns if name not in keys)
    return totals.groupBy(*keys).agg(
        *(
            F.expr(f"{_MIN_MAX_AGGREGATES.get(name, 'sum')}({name}) AS {name}")
            for name in measure_columns
        )
    )


def to_metric(totals: DataFrame) -> DataFrame:
    """Add the six metric measures to the output of ``aggregate_weather_totals``."""
    mean_exprs = (
        f"try_divide({name}_sum, {name}_count) AS {name}" for name in _MEAN_COLUMNS
    )
    return (
        totals.selectExpr("*", *mean_exprs)
        .withColumns(metric_measures())
        .drop(*_MEAN_COLUMNS)
    )


def build_regional_daily_weather(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Build the daily weather table from clean observations and ``assign_site_regions`` output."""
    totals = aggregate_weather_totals(attach_site_region(obs, sites), REGION_DAY_KEY)
    return to_metric(totals).select(*WEATHER_DAILY)


def build_weather(
    obs: DataFrame, places: DataFrame, label_maps: DataFrame
) -> DataFrame:
    """Build the daily weather table from raw observations, without deduplicating readings.

    The site-to-region lookup is materialized first so that its size is known. It can then be
    broadcast, and the observations need no shuffle between the scan and the aggregation.
    """
    clean_obs = clean_observations(obs)
    sites = materialize(
        assign_site_regions(clean_obs, build_place_index(places), label_maps), "sites"
    )
    return build_regional_daily_weather(clean_obs, sites)
