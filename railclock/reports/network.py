"""Stop-level and section-level punctuality reports, built from the stop delays table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.stations import get_station_regions
from railclock.datasets.trips import GROUPING_KEY
from railclock.operators.joins import broadcast_if_small
from railclock.operators.profiles import (
    PROFILE_COLUMNS,
    delay_counts,
    delay_profile_from_counts,
)
from railclock.schemas import TRIP_KEY

# Tolerance in minutes: above the floating-point error of subtracting two doubles, below a microsecond.
_ROUNDING_TOLERANCE = 1e-9


def stop_delays_by_region(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the arrival delay profile per region over all station calls, including intermediate stops."""
    regions = get_station_regions(stations).withColumnRenamed(
        "station_code", "point_code"
    )
    calls = stops.filter("is_call AND in_delay IS NOT NULL")
    calls = calls.join(broadcast_if_small(regions), "point_code")

    # Aggregate by delay and by trip in a single pass. Rows from the per-trip set have a null in_delay.
    grouping_sets = [["region_name", "in_delay"], ["region_name", *TRIP_KEY]]
    call_counts = calls.groupingSets(
        grouping_sets, "region_name", "in_delay", *TRIP_KEY
    ).agg(
        F.expr("count(*) AS calls"),
        F.expr("count_if(point_code != dest_code) AS intermediate"),
    )
    counts = call_counts.groupBy("region_name", F.expr("in_delay AS delay")).agg(
        F.expr("sum(if(in_delay IS NULL, 0, calls)) AS n"),
        F.expr("sum(if(in_delay IS NULL, 0, intermediate)) AS intermediate"),
        F.expr("count_if(in_delay IS NULL) AS trips"),
    )
    totals = [
        F.expr("sum(intermediate) AS n_intermediate"),
        F.expr("sum(trips) AS trips"),
    ]
    return delay_profile_from_counts(counts, ["region_name"], extra=totals).selectExpr(
        "region_name",
        "n_trips AS n_calls",
        "n_intermediate",
        "trips AS n_trips",
        *PROFILE_COLUMNS[1:],
    )


def section_delay_gain(stops: DataFrame) -> DataFrame:
    """Aggregate minutes of delay gained per directed section. Negative values mean time was recovered."""
    section_keys = ["prev_point_code", "point_code"]
    counts = delay_counts(
        stops.filter("delay_gain IS NOT NULL"), section_keys, "delay_gain"
    )
    loss_aggregates = [
        F.expr("max(delay) AS max_gain"),
        F.expr("sum(greatest(delay, 0) * n) AS minutes_lost"),
        F.expr("sum(if(delay >= 5, n, 0)) AS n_lost_5"),
    ]
    return delay_profile_from_counts(
        counts, section_keys, thresholds=[], extra=loss_aggregates
    ).withColumnsRenamed(
        {"n_trips": "n_runs", "mean_delay": "mean_gain", "median_delay": "median_gain"}
    )


def station_dwell_overruns(stops: DataFrame) -> DataFrame:
    """Aggregate excess dwell time in minutes per station. Negative values mean a shorter stop than scheduled.

    Together with ``section_delay_gain``, this accounts for all delay accumulated during a trip.
    """
    calls = stops.filter("is_call").selectExpr(
        "point_code", "out_delay - in_delay AS overrun"
    )
    return (
        calls.filter("overrun IS NOT NULL")
        .groupBy("point_code")
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("avg(overrun) AS mean_overrun"),
            F.expr("sum(greatest(overrun, 0)) AS minutes_lost"),
            F.count_if(F.col("overrun") > 1 - _ROUNDING_TOLERANCE).alias("n_overran_1"),
        )
    )


def delay_onset_points(stops: DataFrame, threshold_minutes: float = 5) -> DataFrame:
    """Count trips by the timing point where their delay first reaches the threshold, with their mean final delay.

    ``n_from_start`` counts trips already late at their first point, and ``n_recovered`` counts
    those back below the threshold on reaching their last point.
    """
    late_rank = F.when(
        F.greatest("in_delay", "out_delay") >= threshold_minutes, F.col("point_rank")
    )
    trip_onsets = stops.groupBy(*GROUPING_KEY).agg(
        F.min_by("point_code", late_rank).alias("point_code"),
        (F.min(late_rank) == F.min("point_rank")).alias("from_start"),
        F.max_by(F.coalesce("in_delay", "out_delay"), "point_rank").alias(
            "final_delay"
        ),
    )
    return (
        trip_onsets.filter("point_code IS NOT NULL")
        .groupBy("point_code")
        .agg(
            F.count("*").alias("n_trips"),
            F.count_if("from_start").alias("n_from_start"),
            F.count_if(F.col("final_delay") < threshold_minutes).alias("n_recovered"),
            F.avg("final_delay").alias("mean_final_delay"),
        )
    )
