"""Multi-dimensional summary reports, each computed in a single pass over location-enriched trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.functions.columns import recode
from railclock.functions.times import whole_delay_seconds
from railclock.operators.filters import filter_values
from railclock.operators.profiles import (
    delay_profile,
    late_count_aggregates,
    late_rates,
    delay_profile_from_counts,
    report_total,
    unpivot_sections,
    unpivot_rates,
)
from railclock.operators.ranking import rank_groups

# Maps each annual report section to its primary sort expression. Ties are broken by group_value.
ANNUAL_SECTIONS = {
    "dest_region": "-late_rate_15",
    "origin_region": "-late_rate_15",
    "origin_segment": "NULL",
    "arr_activity": "-late_rate_5",
    "operator_name": "-late_rate_5",
    "month": "int(group_value)",
    "weekday": "int(group_value)",
}

MULTI_YEAR_SECTIONS = ("dest_region", "weekday", "dep_hour")

DASHBOARD_DIMENSIONS = (
    "file_year",
    "operator_name",
    "origin_name",
    "dest_name",
    "dest_region",
    "month",
    "weekday",
    "dep_hour",
)

# Grouping sets for the dashboard's default views. A full cube would have 256.
DASHBOARD_GROUPING_SETS = (
    (),
    ("file_year",),
    ("file_year", "month"),
    ("file_year", "operator_name"),
    ("file_year", "dest_region"),
    ("weekday", "dep_hour"),
    ("origin_name", "dest_name"),
    ("file_year", "origin_name", "dest_name"),
)


def annual_report(trips: DataFrame) -> DataFrame:
    """Compute the yearly delay profile for every value in each of the ``ANNUAL_SECTIONS``."""
    partition_keys = ["file_year", "section"]
    sections = unpivot_sections(
        trips, list(ANNUAL_SECTIONS), ["file_year", "arr_delay"]
    )
    profile = delay_profile(sections, [*partition_keys, "group_value"])
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {sort_expr}" for name, sort_expr in ANNUAL_SECTIONS.items()
    )
    sort_keys = [F.expr(f"CASE section {when_clauses} END"), "group_value"]
    return rank_groups(
        profile.withColumn("section_trips", report_total(partition_keys)),
        sort_keys,
        partition_keys,
    )


def multi_year_report(trips: DataFrame, min_hour_trips: int = 20_000) -> DataFrame:
    """Compute each service's late rates across all years by region, weekday and hour, one row per threshold.

    An hour must have more than ``min_hour_trips`` trips to be flagged ``enough_trips`` and be
    included in ``section_trips``.
    """
    keys = ["service", "section", "group_value"]
    sections = unpivot_sections(trips, MULTI_YEAR_SECTIONS, ["service", "arr_delay"])
    has_enough_trips = F.expr(f"section != 'dep_hour' OR n_trips > {min_hour_trips}")
    rates = late_rates(sections, keys).withColumn("enough_trips", has_enough_trips)
    rates = rates.withColumn(
        "section_trips", report_total(["service", "section"], "enough_trips")
    )
    return unpivot_rates(rates).select(
        *keys, "threshold", "late_rate", "n_trips", "enough_trips", "section_trips"
    )


def dashboard_extract(trips: DataFrame) -> DataFrame:
    """Pre-aggregate additive counts and sums by the dashboard dimensions, so any selection can be rolled up."""
    delay_seconds = F.sum(whole_delay_seconds("arr_scheduled", "arr_observed")).alias(
        "delay_seconds"
    )
    grouped = trips.groupBy(*DASHBOARD_DIMENSIONS)
    return grouped.agg(
        F.expr("count(*) AS n_trips"), delay_seconds, *late_count_aggregates()
    )


def dashboard_rollup(
    trips: DataFrame,
    grouping_sets: Sequence[Sequence[str]] = DASHBOARD_GROUPING_SETS,
    filters: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Compute delay profiles for multiple grouping sets, identified by ``set_no``.

    Medians are not additive, so every subtotal is computed from the trips rather than the extract.
    """
    dimensions = [
        name
        for name in DASHBOARD_DIMENSIONS
        if any(name in keys for keys in grouping_sets)
    ]

    def compute_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in keys
        )

    set_no = recode(
        F.grouping_id(),
        {compute_grouping_id(keys): i for i, keys in enumerate(grouping_sets)},
    )
    counts = (
        filter_values(trips, **(filters or {}))
        .withColumnRenamed("arr_delay", "delay")
        .groupingSets(
            [["delay", *keys] for keys in grouping_sets], "delay", *dimensions
        )
        .agg(set_no.alias("set_no"), F.expr("count(*) AS n"))
    )
    return delay_profile_from_counts(counts, ["set_no", *dimensions])
