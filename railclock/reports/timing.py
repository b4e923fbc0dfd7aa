"""Delay reports by weekday, hour, week, month, year and day type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.calendars import (
    annotate_periods,
    classify_days,
    build_week_calendar,
)
from railclock.functions.labels import month_name, weekday_name
from railclock.functions.times import hour_of_day, iso_year
from railclock.operators.effects import AdditiveFit, fit_additive_effects
from railclock.operators.filters import filter_prefix, filter_values, mask_low_support
from railclock.operators.profiles import (
    PROFILE_COLUMNS,
    fill_empty_bins,
    delay_profile,
    late_count_aggregates,
    late_rates,
    report_total,
)


def delays_by_weekday(trips: DataFrame) -> DataFrame:
    """Return the delay profile per weekday, counting night trains on their service date."""
    name_col = weekday_name("weekday").alias("weekday_name")
    return delay_profile(trips, ["weekday"]).select(
        "weekday", name_col, *PROFILE_COLUMNS
    )


def delays_by_month(trips: DataFrame) -> DataFrame:
    """Return the delay profile per calendar month."""
    name_col = month_name("month").alias("month_name")
    return delay_profile(trips, ["month"]).select("month", name_col, *PROFILE_COLUMNS)


def delays_by_hour(trips: DataFrame, min_trips: int = 2000) -> DataFrame:
    """Return the delay profile per observed departure hour.

    ``enough_trips`` flags hours with more than ``min_trips`` trips, and ``covered_trips`` is the
    total trip count across those hours.
    """
    hourly = delay_profile(trips, ["dep_hour"])
    flagged = hourly.withColumn("enough_trips", F.col("n_trips") > min_trips)
    return flagged.withColumn("covered_trips", report_total(where="enough_trips"))


def delays_by_weekday_hour(trips: DataFrame, min_trips: int = 400) -> DataFrame:
    """Return late rates per weekday and departure hour, masking groups below ``min_trips``."""
    rates = late_rates(trips, ["weekday", "dep_hour"], extra=late_count_aggregates([5]))
    return mask_low_support(rates, min_trips)


def delays_by_week(
    trips: DataFrame, notes: DataFrame, use_iso_year: bool = False
) -> DataFrame:
    """Return the delay profile per year and ISO week, annotated with known events.

    Trips are grouped by ``file_year``, so the last days of December can fall into week 1 of the
    same year. With ``use_iso_year`` they fall into week 1 of the next year instead.
    """
    if use_iso_year:
        trips = trips.withColumn("file_year", iso_year("service_date"))
    weekly = delay_profile(trips, ["file_year", "iso_week"])
    return annotate_periods(weekly, notes, "week", "iso_week")


def holiday_week_delays(
    trips: DataFrame,
    holidays: DataFrame,
    year: int,
    school_weeks: Sequence[int],
    origin: str,
) -> DataFrame:
    """Return the weekly delay profile for a year and origin, with public and school holidays."""
    filtered = filter_prefix(filter_values(trips, file_year=[year]), origin_name=origin)
    calendar = build_week_calendar(holidays, year, school_weeks)
    return fill_empty_bins(
        delay_profile(filtered, ["iso_week"]), calendar, ["iso_week"]
    )


def monthly_history(trips: DataFrame, notes: DataFrame) -> DataFrame:
    """Return late rates per year and month, annotated with the events that explain peaks."""
    return annotate_periods(
        late_rates(trips, ["file_year", "month"]), notes, "month", "month"
    )


def year_over_year(
    trips: DataFrame, years_by_threshold: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Pivot monthly late rates into ``late_<minutes>_<year>`` columns, null if no trips ran."""
    series = [
        (minutes, year)
        for minutes, years in years_by_threshold.items()
        for year in years
    ]
    rate_exprs = (
        f"avg(if(file_year = {year}, int(arr_delay >= {minutes}), NULL)) AS late_{minutes}_{year}"
        for minutes, year in series
    )
    filtered = filter_values(trips, file_year=sorted({year for _, year in series}))
    return filtered.groupBy("month").agg(*map(F.expr, rate_exprs))


def holiday_effect(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each service's delay profile on holidays, bridge days, weekends and workdays."""
    return delay_profile(classify_days(trips, holidays), ["service", "day_kind"])


def disruption_days(
    trips: DataFrame, baseline_days: int = 28, factor: float = 2, min_late: int = 3
) -> DataFrame:
    """Compare each day's 15-minute late rate with the preceding ``baseline_days`` calendar days.

    ``is_peak`` flags days with at least ``min_late`` late trains and a late rate of at least
    ``factor`` times the baseline rate.
    """
    daily = late_rates(
        trips, ["service_date"], thresholds=[], extra=late_count_aggregates([15])
    )
    # Offset 0 holds the day's own counts; positive offsets add them to later days' baselines.
    exploded = daily.withColumn(
        "offset", F.expr(f"explode(sequence(0, {baseline_days}))")
    )
    totals = exploded.groupBy(
        F.expr("date_add(service_date, offset) AS service_date")
    ).agg(
        F.expr("sum(if(offset = 0, n_trips, 0)) AS n_trips"),
        F.expr("sum(if(offset = 0, n_late_15, 0)) AS n_late_15"),
        F.expr("sum(if(offset > 0, n_trips, 0)) AS baseline_trips"),
        F.expr("sum(if(offset > 0, n_late_15, 0)) AS baseline_late"),
    )
    rates = totals.filter("n_trips > 0").selectExpr(
        "service_date",
        "n_trips",
        "n_late_15",
        "try_divide(n_late_15, n_trips) AS late_rate_15",
        "baseline_trips",
        "try_divide(baseline_late, baseline_trips) AS baseline_rate",
    )
    peak_condition = (
        f"n_late_15 >= {min_late} AND late_rate_15 >= {float(factor)}d * baseline_rate"
    )
    return rates.withColumn("is_peak", F.expr(f"coalesce({peak_condition}, false)"))


def delay_factor_effects(trips: DataFrame) -> AdditiveFit:
    """Fit additive effects of weekday, month, hour and activity on the 5-minute late rate."""
    features = trips.withColumn("scheduled_hour", hour_of_day("dep_scheduled"))
    factor_levels = {
        "weekday": range(7),
        "month": range(1, 13),
        "scheduled_hour": range(24),
    }
    return fit_additive_effects(
        features, "late_5", factor_levels, open_factor="dep_activity"
    )
