"""Plans for weather statistics and the impact of weather on delays.

Plans that join trips to regional weather default to 2022 to 2024, which excludes the atypical
traffic of the pandemic, unless a selection specifies other years.
"""

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets.enrich import attach_dest_region
from railclock.datasets.tables import Source, Tables
from railclock.jobs.publish import publish_balanced_sample
from railclock.operators.quantiles import numeric_summary
from railclock.reports import climate, correlations, weather_impact
from railclock.schemas import WEATHER_MEASURES
from railclock.sources.scratch import create_scratch_dir


def weather_monthly_by_region(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Average weather by region and month to show heat waves, storms and snowy periods."""
    return climate.regional_monthly_weather(
        Tables(spark, data_dir).read("weather_daily")
    )


def weather_national_trend(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute national monthly weather as the mean over regions, with a 95% confidence interval."""
    return climate.national_weather_trend(weather_monthly_by_region(spark, data_dir))


def weather_histograms(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute 50-bin histograms of site elevations and unit-converted daily weather measures."""
    tables = Tables(spark, data_dir)
    return climate.weather_histograms(
        tables.read("weather_daily"), tables.read("weather_obs")
    )


def weather_region_coverage(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count days and trips with weather data per region to detect mismatched region names."""
    tables = Tables(spark, data_dir)
    daily_weather = tables.reusable("weather_daily")
    trips = tables.weather_trips(daily_weather)
    return climate.weather_region_coverage(
        trips, daily_weather, tables.read("departments")
    )


def weather_summary(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the min, max and exact quartiles of trip weather to help choose bin edges."""
    trips = Tables(spark, data_dir).weather_trips()
    readings = trips.unpivot([], list(WEATHER_MEASURES), "measure", "reading")
    return numeric_summary(readings, "reading", ["measure"])


def delays_by_snow_depth(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate delays by snow depth at the destination; missing values count as no snow."""
    trips = Tables(spark, data_dir).weather_trips()
    return weather_impact.delays_by_measure(trips, "snow_cm")


def delays_by_rainfall(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate delays by daily rainfall at the destination; missing values count as no rain."""
    trips = Tables(spark, data_dir).weather_trips()
    return weather_impact.delays_by_measure(trips, "rain_mm")


def delays_by_visibility(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate delays by visibility at the destination; missing values go in the lowest bin."""
    trips = Tables(spark, data_dir).weather_trips()
    return weather_impact.delays_by_measure(trips, "visibility_km")


def delays_by_gust(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate delays by daily maximum gust speed in the destination region."""
    trips = Tables(spark, data_dir).weather_trips()
    return weather_impact.delays_by_measure(trips, "gust_kmh")


def delays_by_max_temp(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate delays by daily maximum temperature at the destination; bins start at 0 C."""
    return weather_impact.delays_by_measure(
        Tables(spark, data_dir).weather_trips(), "max_c"
    )


def delays_by_min_temp(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate delays by daily minimum temperature at the destination; bins start at -15 C."""
    return weather_impact.delays_by_measure(
        Tables(spark, data_dir).weather_trips(), "min_c"
    )


def delays_by_weather_event(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare delays on days with and without thunder, snow, rain and frost at the destination."""
    return weather_impact.delays_by_weather_event(
        Tables(spark, data_dir).weather_trips()
    )


def extreme_weather_risk(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate how much heat, cold, heavy rain and gales raise each region's late-arrival risk."""
    return weather_impact.extreme_weather_risk(Tables(spark, data_dir).weather_trips())


def weather_spells(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each region's heat waves, cold snaps, wet spells and storms with their late rates."""
    tables = Tables(spark, data_dir)
    trips = attach_dest_region(tables.read("trips"), tables.read("stations"))
    return weather_impact.weather_spells(trips, tables.read("weather_daily"))


def weather_correlations(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Correlate delay and weather columns, ranking the latter by correlation with lateness."""
    return correlations.weather_correlations(Tables(spark, data_dir).weather_trips())


def binned_weather_correlations(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Correlate delays with binned rather than raw weather values."""
    return correlations.binned_weather_correlations(
        Tables(spark, data_dir).weather_trips()
    )


def weather_balanced_sample(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Write a balanced sample of trips stratified by gust bin and compare it with all trips."""
    return publish_balanced_sample(spark, data_dir, create_scratch_dir(spark, "sample"))
