"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column | None,
    order: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<col>_through`` and group sum ``<col>_total`` per value column.

    ``bucket`` must be non-decreasing in ``order``. Each bucket of a group is summed independently
    and then offset by the totals of the preceding buckets, so a window partition holds only a
    single bucket, or one row per bucket. Null keys form a group. ``df`` is read twice.

    Groups of bounded size need no ``bucket``; they are summed with a single shuffle on ``keys``.
    """
    if bucket is None:
        ordered_window = Window.partitionBy(*keys).orderBy(*order)
        for suffix, frame in (
            ("through", _CUMULATIVE_FRAME),
            ("total", _UNBOUNDED_FRAME),
        ):
            window = ordered_window.rowsBetween(*frame)
            df = df.withColumns(
                {f"{name}_{suffix}": F.sum(name).over(window) for name in value_cols}
            )
        return df

    # A struct key makes the join null-safe: unlike plain columns, null fields compare equal.
    bucketed = df.withColumn("bucket_key", F.struct(*keys, bucket.alias("bucket_no")))
    group_window = Window.partitionBy(*(F.col("bucket_key")[key] for key in keys))
    across_buckets = group_window.orderBy("bucket_key.bucket_no")
    within_bucket = (
        Window.partitionBy("bucket_key").orderBy(*order).rowsBetween(*_CUMULATIVE_FRAME)
    )

    offsets, local_sums, global_sums = {}, {}, {}
    for name in value_cols:
        preceding_sum = F.sum(name).over(
            across_buckets.rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets[f"{name}_before"] = F.coalesce(preceding_sum, F.lit(0))
        offsets[f"{name}_total"] = F.sum(name).over(
            across_buckets.rowsBetween(*_UNBOUNDED_FRAME)
        )
        local_sums[f"{name}_through"] = F.sum(name).over(within_bucket)
        global_sums[f"{name}_through"] = F.col(f"{name}_before") + F.col(
            f"{name}_through"
        )

    bucket_totals = bucketed.groupBy("bucket_key").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return (
        bucketed.withColumns(local_sums)
        .join(bucket_totals.withColumns(offsets).drop(*value_cols), "bucket_key")
        .withColumns(global_sums)
        .drop("bucket_key", *(f"{name}_before" for name in value_cols))
    )
