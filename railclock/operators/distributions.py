"""Histograms and kernel density estimates for distribution charts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railclock.operators.joins import broadcast_if_small
from railclock.operators.profiles import fill_empty_bins
from railclock.sources.scratch import materialize

# Prevents floating-point error from putting a value on a bin edge into the bin below.
_EDGE_TOLERANCE = 1e-9


def histogram(df: DataFrame, column: str, by: str, bins: int = 50) -> DataFrame:
    """Count ``n_values`` per group in equal-width bins from the group's minimum to its maximum.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are
    returned. If all values are equal, the range is padded by 0.5 on each side.
    """
    counts = _value_frequencies(df, column, by)
    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0)
    ranges = _materialize_group_stats(
        counts, by, low=min_value - padding, high=max_value + padding
    )

    low = F.col("low")
    span = F.col("high") - F.col("low")
    raw_bin_index = F.floor(bins * (F.col("value") - low) / span + _EDGE_TOLERANCE)
    bin_counts = (
        counts.join(broadcast_if_small(ranges), by)
        .groupBy(
            by, F.least(raw_bin_index, F.lit(bins - 1)).cast("int").alias("bin_index")
        )
        .agg(F.sum("n").alias("n_values"))
    )
    bin_index = F.col("bin_index")
    all_bins = ranges.withColumn("bin_index", _explode_range(bins)).select(
        by,
        bin_index,
        (low + bin_index * span / bins).alias("bin_lower"),
        (low + (bin_index + 1) * span / bins).alias("bin_upper"),
    )
    return fill_empty_bins(bin_counts, all_bins, [by, "bin_index"], count="n_values")


def fixed_width_histogram(df: DataFrame, column: str, bin_width: int) -> DataFrame:
    """Count ``n_values`` of an integer column in bins of ``bin_width``, starting at its minimum.

    Uses the fewest bins that cover the maximum. The last bin includes its upper edge.
    """
    counts = _value_frequencies(df, column)
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    n_bins = 0 if low is None else max(1, -((low - high) // bin_width))
    low = low or 0
    bin_index = F.least(F.floor((F.col("value") - low) / bin_width), F.lit(n_bins - 1))
    bin_counts = counts.groupBy(bin_index.cast("int").alias("bin_index")).agg(
        F.sum("n").alias("n_values")
    )
    bin_id = F.col("id")
    all_bins = df.sparkSession.range(n_bins).select(
        bin_id.cast("int").alias("bin_index"),
        (low + bin_id * bin_width).alias("bin_lower"),
        (low + (bin_id + 1) * bin_width).alias("bin_upper"),
    )
    return fill_empty_bins(bin_counts, all_bins, ["bin_index"], count="n_values")


def density(
    df: DataFrame, column: str, by: str, points: int = 200, bw_adjust: float = 1.0
) -> DataFrame:
    """Estimate a Gaussian kernel density per group on a uniform grid, using Scott's bandwidth.

    The grid extends three bandwidths past the data. The kernel is evaluated once per distinct value
    and weighted by its count, not once per row. Groups with only one distinct value are omitted.
    """
    counts = _value_frequencies(df, column, by)
    value = F.col("value")
    n = F.col("n")
    bandwidth = F.col("bandwidth")
    means = _materialize_group_stats(counts, by, mean=F.sum(n * value) / F.sum(n))
    variance = F.try_divide(F.sum(n * (value - F.col("mean")) ** 2), F.sum(n) - 1)
    scott_bandwidth = F.sqrt(variance) * F.sum(n) ** -0.2 * bw_adjust
    kde_params = _materialize_group_stats(
        counts.join(broadcast_if_small(means), by),
        by,
        n_distinct=F.count("*"),
        n_values=F.sum(n),
        bandwidth=scott_bandwidth,
        start=F.min(value) - 3 * scott_bandwidth,
        step=(F.max(value) - F.min(value) + 6 * scott_bandwidth) / (points - 1),
    ).filter("n_distinct > 1")

    grid_point = F.col("start") + F.col("grid_index") * F.col("step")
    distance = (grid_point - value) / bandwidth
    kernel = F.exp(-0.5 * distance * distance) / (bandwidth * math.sqrt(math.tau))
    # Each row is about to be exploded into a full grid, so repartition even if the input is small.
    partitioned_df = counts.repartition(
        df.sparkSession.sparkContext.defaultParallelism, by, "value"
    )
    return (
        partitioned_df.join(broadcast_if_small(kde_params), by)
        .withColumn("grid_index", _explode_range(points))
        .groupBy(by, "grid_index")
        .agg(
            F.max(grid_point).alias(column),
            (F.sum(n * kernel) / F.sum(n)).alias("density"),
            F.max(bandwidth).alias("bandwidth"),
            F.max("n_values").alias("n_values"),
        )
    )


def _materialize_group_stats(counts: DataFrame, by: str, **aggs: Column) -> DataFrame:
    """Materialize one row per group, so its size is known and joining it back can broadcast it."""
    stats_df = counts.groupBy(by).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return materialize(stats_df, "groups")


def _explode_range(count: int) -> Column:
    """Generate one row for each integer in ``range(count)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _value_frequencies(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Materialize counts per non-null value, so the range and bins share one scan of ``df``."""
    values = df.select(*keys, F.col(column).alias("value")).filter("value IS NOT NULL")
    return materialize(
        values.groupBy(*keys, "value").agg(F.count("*").alias("n")), "frequencies"
    )
