"""Approximate aggregations using sketches whose size is independent of the row count."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.functions.columns import quote_identifier

# A theta sketch keeps the 2^14 smallest hashes: exact below that, about 0.8% standard error above.
_THETA_LG_NOM_ENTRIES = 14

# The frequent-items sketch has a maximum error of 3.5 * rows / (items tracked).
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_quantiles(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate quantiles per key to within ``rank_error``, with exact n_values, min and max."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    summary = df.groupBy(*keys).agg(
        F.count(column).alias("n_values"),
        F.min(column).alias("min"),
        estimates.alias("estimates"),
        F.max(column).alias("max"),
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return summary.selectExpr(*keys, "n_values", "min", *quantile_exprs, "max")


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute n_rows and a mergeable theta sketch per key for each column, under the same name.

    A theta sketch depends only on the set of values, so duplicates and row order have no effect.
    Values are hashed first because the sketch would skip empty strings.
    """
    hashed = {c: F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in columns}
    sketches = (
        F.theta_sketch_agg(value, _THETA_LG_NOM_ENTRIES).alias(c)
        for c, value in hashed.items()
    )
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *sketches)


def estimate_distinct_counts(
    sketches: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge ``build_distinct_sketches`` output per key into n_rows and estimated distinct counts."""
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(c, _THETA_LG_NOM_ENTRIES)).alias(c)
        for c in columns
    )
    return sketches.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), *estimates)


def estimate_frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find non-null values with at least ``share`` of the rows, in one pass and bounded memory.

    No value with a share below ``share - error`` is returned, and ``approx_rows`` is off by less
    than ``error`` times ``total_rows``. Both bounds are deterministic, not probabilistic.
    """
    threshold = share - error / 2
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (error / 2))
    top_k = math.ceil(1 / (share - error))
    summary = df.filter(F.col(column).isNotNull()).agg(
        F.expr(
            f"approx_top_k({quote_identifier(column)}, {top_k}, {max_items_tracked}) AS top"
        ),
        F.expr("count(*) AS total_rows"),
    )
    return (
        summary.selectExpr("inline(top)", "total_rows")
        .toDF(column, "approx_rows", "total_rows")
        .filter(F.col("approx_rows") >= threshold * F.col("total_rows"))
    )
