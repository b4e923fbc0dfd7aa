"""Deduplication and duplicate detection by key.

These operators avoid window functions. A window would sort all rows for a key in one task,
whereas an aggregate partially reduces them on every executor before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railclock.functions.columns import non_null_count
from railclock.operators.joins import salted_join_to_groups
from railclock.sources.scratch import materialize


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, adding the group size as ``n_copies``."""
    return _keep_min_by(df, keys, F.col(order_by))


def dedup_most_complete(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: str
) -> DataFrame:
    """Like ``dedup_first``, but prefer the row with the most non-null values in ``columns``."""
    return _keep_min_by(df, keys, F.struct(-non_null_count(columns), order_by))


def first_non_null_by_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each column's first non-null value per key by ``order_by``, plus ``extra_aggs``."""
    first_values = (
        F.min_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by))).alias(name)
        for name in columns
    )
    return df.groupBy(*keys).agg(*first_values, *extra_aggs)


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, how: str = "inner"
) -> DataFrame:
    """Return all rows with a duplicate key, adding ``n_copies`` and ``first_order``.

    The first occurrence is included. With ``how="left"``, unique rows are kept with nulls in the
    added columns. Key matching is null-safe. The duplicate keys are materialized first, so ``df``
    is not shuffled a second time when there are few of them.
    """
    key_stats = df.groupBy(*keys).agg(
        F.count("*").alias("n_copies"), F.min(order_by).alias("first_order")
    )
    duplicate_keys = materialize(key_stats.filter("n_copies > 1"), "repeats")
    return salted_join_to_groups(
        df, duplicate_keys, keys, size="n_copies", row_id=order_by, how=how
    )


def _keep_min_by(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        F.min_by(payload, sort_key).alias("kept"), F.count("*").alias("n_copies")
    )
    return deduped_df.select(
        *(c if c in keys else f"kept.{c}" for c in df.columns), "n_copies"
    )
