"""Exact quantiles without holding a group's values in memory.

Spark's ``median`` and ``percentile`` build a map of each group's values inside one task. This
module instead counts the values in parallel and derives quantiles from the cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railclock.functions.columns import quote_identifier
from railclock.operators.ranking import sort_into_partitions
from railclock.operators.running import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def with_running_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, split_groups: bool = True
) -> DataFrame:
    """Add running totals of ``n`` to a delay frequency table, for ``quantile_from_counts``.

    Each group is split into fixed buckets. They are narrow near zero, where most delays fall, and
    widen fast enough that extreme outliers add few buckets. The plan is lazy and size-independent.

    Bucketing provides parallelism when there are few groups. High-cardinality keys do not need it:
    without ``split_groups``, a single shuffle sends all distinct delays of a group to one task.
    """
    bucket = F.expr(
        f"floor(signum({quote_identifier(value_col)}) * 16 * sqrt(sqrt(abs({quote_identifier(value_col)}))))"
    )
    return with_running_totals(
        counts, keys, bucket if split_groups else None, [value_col], ["n"]
    )


def quantile_from_counts(value_col: str, fraction: float) -> Column:
    """Return an aggregate that linearly interpolates at 0-based position ``fraction * (n - 1)``."""
    position = f"{float(fraction)}d * (n_total - 1)"
    lower = (
        f"min(if(n_through > floor({position}), {quote_identifier(value_col)}, NULL))"
    )
    upper = (
        f"min(if(n_through > ceil({position}), {quote_identifier(value_col)}, NULL))"
    )
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def numeric_summary(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute n_values, mean, sample stddev, min, exact ``quantiles`` and max per key in one scan."""
    by_value = df.groupBy(*keys, F.col(column).cast("double").alias("value"))
    counts = by_value.agg(F.count(column).alias("n")).withColumn(
        "amount", F.expr("n * value")
    )
    # The values may have any scale, so use range partitions instead of fixed buckets.
    sorted_counts = sort_into_partitions(counts, [*keys, "value"])
    cumulative = with_running_totals(
        sorted_counts, keys, F.col("slice_no"), ["value"], ["n", "amount"]
    )

    sum_of_squares = "if(min(value) = max(value), 0, sum(n * pow(value - mean, 2)))"
    grouped = cumulative.withColumn(
        "mean", F.try_divide("amount_total", "n_total")
    ).groupBy(*keys)
    return grouped.agg(
        F.expr("coalesce(sum(n), 0) AS n_values"),
        F.max("mean").alias("mean"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS stddev"),
        F.min("value").alias("min"),
        *(
            quantile_from_counts("value", fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
        F.max("value").alias("max"),
    )
