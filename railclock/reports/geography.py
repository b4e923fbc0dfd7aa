"""Delay reports by region, department, corridor, distance and route."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.label_maps import apply_label_map, classify_corridor
from railclock.functions.bins import EqualWidthBins
from railclock.functions.labels import format_kilometre_range
from railclock.functions.times import hour_of_day
from railclock.operators.filters import filter_prefix
from railclock.operators.profiles import (
    fill_empty_bins,
    delay_counts,
    delay_profile,
    late_count_aggregates,
    late_rates,
    delay_profile_from_counts,
    ranked_profile,
)
from railclock.operators.ranking import rank_groups
from railclock.sources.scratch import materialize

# Prefixes that identify the capital's station names and high-speed activity codes.
CAPITAL = "Paris"
HIGH_SPEED_CODE = "TAGV"


def delays_by_dest_region(trips: DataFrame, rank_by: int = 15) -> DataFrame:
    """Compute the delay profile per destination region, ranked by descending late rate."""
    return ranked_profile(trips, "dest_region", rank_by)


def delays_by_origin_region(trips: DataFrame, rank_by: int = 15) -> DataFrame:
    """Compute the delay profile per origin region, ranked by descending late rate."""
    return ranked_profile(trips, "origin_region", rank_by)


def delays_by_segment(trips: DataFrame) -> DataFrame:
    """Compute the delay profile per origin station segment (national, regional or local)."""
    return delay_profile(trips, ["origin_segment"])


def delays_by_region_month(trips: DataFrame) -> DataFrame:
    """Compute the five-minute late rate per destination region and month of the year."""
    return late_rates(trips, ["dest_region", "month"], thresholds=[5])


def delays_by_department(trips: DataFrame) -> DataFrame:
    """Compute the mean and median delay per destination department, ranked by department code."""
    trips_with_department = trips.filter("dest_department_code IS NOT NULL")
    keys = ["dest_department_code", "dest_department_name"]
    profile = delay_profile(
        trips_with_department, keys, thresholds=[], keep_null_keys=True
    )
    renamed = profile.withColumnRenamed("dest_department_name", "department_name")
    return rank_groups(renamed, ["dest_department_code"])


def delays_by_corridor(
    trips: DataFrame, label_maps: DataFrame, origin: str = CAPITAL
) -> DataFrame:
    """Compute the delay profile per high-speed corridor from ``origin``, ranked by descending late rate."""
    high_speed_trips = filter_prefix(
        trips, origin_name=origin, arr_activity=HIGH_SPEED_CODE
    )
    return ranked_profile(
        classify_corridor(high_speed_trips, label_maps), "corridor", rank_by=15
    )


def corridor_coverage(
    trips: DataFrame, label_maps: DataFrame, origin: str = CAPITAL
) -> DataFrame:
    """Count high-speed trips from ``origin`` per activity, including unmapped ones the corridor report omits."""
    high_speed_trips = filter_prefix(
        trips, origin_name=origin, arr_activity=HIGH_SPEED_CODE
    )
    counts = late_rates(high_speed_trips, ["arr_activity"], thresholds=[])
    labelled = apply_label_map(
        counts, label_maps, "corridor", "arr_activity", "corridor"
    )
    coverage = labelled.select("arr_activity", "corridor", "n_trips")
    return rank_groups(coverage, [F.desc("n_trips"), "arr_activity"])


def delays_by_distance(
    trips: DataFrame, n_bins: int = 10, min_trips: int = 5000
) -> DataFrame:
    """Compute the delay profile per equal-width distance bin, including empty bins."""
    counts = materialize(delay_counts(trips, ["distance_m"]), "distances")
    min_distance, max_distance = counts.agg(
        F.min("distance_m"), F.max("distance_m")
    ).first()
    bins = EqualWidthBins(min_distance or 0, max_distance or 0, n_bins)

    binned = counts.groupBy(bins.index("distance_m").alias("bin_index"), "delay")
    profile = delay_profile_from_counts(
        binned.agg(F.sum("n").alias("n")), ["bin_index"]
    )

    edges = F.lit(bins.edges)
    index = F.col("id").cast("int")
    all_bins = trips.sparkSession.range(
        0 if min_distance is None else n_bins, numPartitions=1
    ).select(
        index.alias("bin_index"),
        edges[index].alias("bin_lower"),
        edges[index + 1].alias("bin_upper"),
        format_kilometre_range(edges[index], edges[index + 1]).alias("bin_label"),
    )
    filled_profile = fill_empty_bins(profile, all_bins, ["bin_index"])
    return filled_profile.withColumn("enough_trips", F.col("n_trips") > min_trips)


def route_delays_by_hour(
    trips: DataFrame, origin: str, destinations: Sequence[str], min_trips: int = 100
) -> DataFrame:
    """Compute the hourly delay profile from ``origin`` to each destination, matching by name prefix."""
    matching_cities = F.filter(
        F.lit(list(destinations)), lambda city: F.startswith("dest_name", city)
    )
    route_trips = filter_prefix(trips, origin_name=origin).withColumn(
        "dest_city", F.explode(matching_cities)
    )
    hourly_profile = delay_profile(route_trips, ["dest_city", "dep_hour"])
    return hourly_profile.withColumn("enough_trips", F.col("n_trips") > min_trips)


def best_departure_slots(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Find each route's scheduled departure hours with the lowest and highest five-minute late rate.

    Only hours with more than ``min_trips`` trips are eligible. Ties go to the earlier hour.
    """
    route_keys = ["origin_name", "dest_name"]
    trips_with_hour = trips.withColumn("hour", hour_of_day("dep_scheduled"))
    hourly_rates = late_rates(
        trips_with_hour,
        [*route_keys, "hour"],
        thresholds=[5],
        extra=late_count_aggregates([5]),
    )
    is_eligible = F.col("n_trips") > min_trips
    rate = F.when(is_eligible, F.col("late_rate_5"))
    route_stats = hourly_rates.groupBy(*route_keys).agg(
        F.sum("n_trips").alias("route_trips"),
        (F.sum("n_late_5") / F.sum("n_trips")).alias("route_rate"),
        F.count_if(is_eligible).alias("n_slots"),
        F.min_by("hour", F.when(is_eligible, F.struct(rate, "hour"))).alias(
            "best_hour"
        ),
        F.min(rate).alias("best_rate"),
        F.min_by("hour", F.when(is_eligible, F.struct(-rate, "hour"))).alias(
            "worst_hour"
        ),
        F.max(rate).alias("worst_rate"),
    )
    return route_stats.filter("n_slots > 0").withColumnRenamed("route_trips", "n_trips")
