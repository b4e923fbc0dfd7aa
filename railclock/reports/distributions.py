"""Delay distributions and delay propagation from departure to arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.functions.bins import DELAY_BINS
from railclock.operators.distributions import density, fixed_width_histogram
from railclock.operators.filters import filter_range
from railclock.operators.profiles import unpivot_sections
from railclock.operators.profiling import cross_counts


def delay_class_mix(trips: DataFrame) -> DataFrame:
    """Cross-tabulate trips by delay class against duration class, arrival hour and month."""
    binned = trips.withColumn("delay_class", DELAY_BINS.index("arr_delay"))
    sections = unpivot_sections(
        binned, ["duration_class", "arr_hour", "month"], ["delay_class"]
    )
    return cross_counts(
        sections, ["section", "group_value", "delay_class"], count="n_trips"
    )


def delay_densities(
    trips: DataFrame,
    duration_curve_range: tuple[float, float] = (-10, 50),
    endpoint_curve_range: tuple[float, float] = (-5, 20),
) -> DataFrame:
    """Estimate density curves for arrival delay per duration class, and for departure and arrival delay overall.

    Each set of curves uses only the delays within its range, given in minutes.
    """
    curve_specs = (
        ("duration_class", "arr_delay", duration_curve_range),
        ("'arrival'", "arr_delay", endpoint_curve_range),
        ("'departure'", "dep_delay", endpoint_curve_range),
    )
    stack_args = ", ".join(
        f"{label_expr}, if({delay_column} BETWEEN {low} AND {high}, {delay_column}, NULL)"
        for label_expr, delay_column, (low, high) in curve_specs
    )
    samples = trips.selectExpr(
        f"stack({len(curve_specs)}, {stack_args}) AS (curve, delay_minutes)"
    )
    return density(samples.filter("curve IS NOT NULL"), "delay_minutes", by="curve")


def delay_propagation(
    trips: DataFrame,
    bin_minutes: int = 5,
    min_dep_delay: float = -100,
    max_arr_delay: float = 600,
) -> DataFrame:
    """Bin trips by departure and arrival delay, counting those whose delay fell, stayed equal or grew.

    Both bounds are exclusive and filter out outliers that can only come from clock errors.
    """
    valid_trips = filter_range(trips, "dep_delay", low=min_dep_delay, closed="neither")
    valid_trips = filter_range(
        valid_trips, "arr_delay", high=max_arr_delay, closed="neither"
    )
    bin_columns = (
        F.expr(
            f"floor({prefix}_delay / {bin_minutes}) * {bin_minutes} AS {prefix}_cell"
        )
        for prefix in ("dep", "arr")
    )
    return valid_trips.groupBy(*bin_columns).agg(
        F.expr("count(*) AS n_trips"),
        F.expr("count_if(arr_delay < dep_delay) AS n_recovered"),
        F.expr("count_if(arr_delay = dep_delay) AS n_kept"),
        F.expr("count_if(arr_delay > dep_delay) AS n_lost"),
    )


def train_frequency_histogram(trips: DataFrame, bin_width: int = 10) -> DataFrame:
    """Compute a histogram of trips per train number, to help choose the minimum trip count for rankings."""
    bin_counts = fixed_width_histogram(
        trips.groupBy("train_number").count(), "count", bin_width
    )
    return bin_counts.withColumnRenamed("n_values", "n_train_numbers")
