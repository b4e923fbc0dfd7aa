"""Plans for delay analysis by time of day and calendar period."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railclock.datasets.calendars import SCHOOL_WEEKS_2024
from railclock.datasets.tables import Source, Tables
from railclock.reports import timing
from railclock.reports.geography import CAPITAL

log = logging.getLogger(__name__)


def delays_by_weekday(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute late rates by day of the week."""
    return timing.delays_by_weekday(Tables(spark, data_dir).read("trips"))


def delays_by_month(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute late rates by calendar month across all years."""
    return timing.delays_by_month(Tables(spark, data_dir).read("trips"))


def delays_by_hour(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate delays by departure hour, flagging hours with a sufficient sample size."""
    return timing.delays_by_hour(Tables(spark, data_dir).read("trips"))


def delays_by_weekday_hour(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute late rates by weekday and departure hour; rates are null for small samples."""
    return timing.delays_by_weekday_hour(Tables(spark, data_dir).read("trips"))


def delays_by_week(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate delays by year and week, annotated with strikes and other events."""
    tables = Tables(spark, data_dir)
    return timing.delays_by_week(tables.read("trips"), tables.read("period_notes"))


def holiday_week_delays(
    spark: SparkSession,
    data_dir: Source,
    origin: str = CAPITAL,
    year: int = 2024,
    school_weeks: Sequence[int] = SCHOOL_WEEKS_2024,
) -> DataFrame:
    """Aggregate weekly delays from ``origin`` in ``year``, marking public and school holidays."""
    if year != 2024 and school_weeks is SCHOOL_WEEKS_2024:
        raise ValueError(
            f"Give the school_weeks of {year}; only those of 2024 are built in"
        )
    tables = Tables(spark, data_dir)
    trips = tables.read("trips")
    holidays = tables.read("holidays")
    return timing.holiday_week_delays(trips, holidays, year, school_weeks, origin)


def monthly_history(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the monthly late-rate time series, annotated with events that explain the peaks."""
    tables = Tables(spark, data_dir)
    return timing.monthly_history(tables.read("trips"), tables.read("period_notes"))


def year_over_year(
    spark: SparkSession,
    data_dir: Source,
    five_minute_years: Sequence[int] = range(2019, 2025),
    fifteen_minute_years: Sequence[int] = range(2022, 2025),
) -> DataFrame:
    """Compare monthly late rates across the given years."""
    years_by_threshold = {5: five_minute_years, 15: fifteen_minute_years}
    return timing.year_over_year(
        Tables(spark, data_dir).read("trips"), years_by_threshold
    )


def holiday_effect(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare delays on public holidays and bridge days with regular weekends and workdays."""
    tables = Tables(spark, data_dir)
    return timing.holiday_effect(tables.read("trips"), tables.read("holidays"))


def disruption_days(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each day's late rate with a trailing four-week baseline and flag spikes."""
    return timing.disruption_days(Tables(spark, data_dir).read("trips"))


def delay_factor_effects(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate late rates by weekday, month, hour and activity, each adjusted for the others."""
    fit = timing.delay_factor_effects(Tables(spark, data_dir).read("trips"))
    log_level = logging.INFO if fit.converged else logging.WARNING
    log.log(
        log_level,
        "Fit converged: %s (largest residual %.1e)",
        fit.converged,
        fit.largest_residual,
    )
    return fit.effects.withColumnRenamed("n_rows", "n_trips")
