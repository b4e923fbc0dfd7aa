"""Weather reports for checking that the data is plausible and captures known extreme events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.weather import SENTINELS, filter_lowland_sites
from railclock.operators.distributions import histogram
from railclock.operators.filters import replace_sentinels_with_null
from railclock.schemas import WEATHER_MEASURES

# Z-score for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def regional_monthly_weather(daily_weather: DataFrame) -> DataFrame:
    """Average daily weather by region and month, weighting days equally regardless of observation count."""
    measures = ("gust_kmh", "max_c", "min_c", "rain_mm", "snow_cm")
    month_keys = (
        F.expr("year(obs_date) AS obs_year"),
        F.expr("month(obs_date) AS month"),
    )
    return daily_weather.groupBy(*month_keys, "region_name").agg(
        F.expr("count(*) AS n_days"),
        *(F.expr(f"avg({name}) AS {name}") for name in measures),
    )


def national_weather_trend(monthly_weather: DataFrame) -> DataFrame:
    """Compute the unweighted mean across regions per month and measure, with a 95% confidence interval."""
    month_keys = ["obs_year", "month"]
    unpivoted = monthly_weather.unpivot(
        month_keys, ["max_c", "rain_mm", "gust_kmh", "snow_cm"], "measure", "value"
    )
    margin_of_error = (
        f"try_divide({Z_SCORE_95}d * stddev_samp(value), sqrt(count(value)))"
    )
    return unpivoted.groupBy(*month_keys, "measure").agg(
        F.expr("count(value) AS n_regions"),
        F.expr("avg(value) AS mean_value"),
        F.expr(f"avg(value) - {margin_of_error} AS band_low"),
        F.expr(f"avg(value) + {margin_of_error} AS band_high"),
    )


def weather_histograms(
    daily_weather: DataFrame, observations: DataFrame, bins: int = 50
) -> DataFrame:
    """Compute histograms of the daily measures, and of elevations before and after the lowland filter."""
    elevations = replace_sentinels_with_null(
        observations.select("elevation_m"), SENTINELS
    )
    measure_values = (
        daily_weather.unpivot([], list(WEATHER_MEASURES), "measure", "value")
        .union(elevations.select(F.lit("elevation_all"), "elevation_m"))
        .union(
            filter_lowland_sites(elevations).select(
                F.lit("elevation_lowland"), "elevation_m"
            )
        )
    )
    return histogram(measure_values, "value", by="measure", bins=bins)


def covered_regions(daily_weather: DataFrame) -> DataFrame:
    """Return the day count and date range for each region with weather data."""
    return daily_weather.groupBy("region_name").agg(
        F.expr("count(*) AS n_days"),
        F.expr("min(obs_date) AS first_date"),
        F.expr("max(obs_date) AS last_date"),
    )


def weather_region_coverage(
    trips: DataFrame, daily_weather: DataFrame, departments: DataFrame
) -> DataFrame:
    """Count weather days and trips with matched weather for each region name in either source.

    A region spelled differently in the two sources appears as one row with trips but no days and
    another with days but no trips. ``trips`` must already be joined to regional weather.
    """
    department_regions = departments.selectExpr(
        "region_name", "true AS in_departments"
    ).distinct()
    trip_counts = trips.groupBy(F.expr("dest_region AS region_name")).agg(
        F.expr("count(*) AS n_trips"), F.expr("count_if(has_weather) AS n_with_weather")
    )
    return (
        department_regions.join(covered_regions(daily_weather), "region_name", "full")
        .join(trip_counts, "region_name", "left")
        .fillna(
            {"in_departments": False, "n_days": 0, "n_trips": 0, "n_with_weather": 0}
        )
    )
