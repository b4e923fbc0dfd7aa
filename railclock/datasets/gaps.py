"""Delay interpolation for stop events with a missing observed time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railclock.datasets.trips import GROUPING_KEY
from railclock.functions.times import delay_minutes, duration_minutes
from railclock.operators.filters import drop_incomplete

_TRIP_EVENT_ORDER = ("point_rank", "scheduled_at", "source_order")

# To limit skew, a corrupt trip with more rows than this is split into blocks of at most this size.
_ROWS_PER_BLOCK = 100_000

# Split only the largest trips to bound the broadcast size. Any other has under 0.01% of the rows.
_MAX_SPLIT_TRIPS = 10_000


def fill_missing_times(events: DataFrame) -> DataFrame:
    """Return the scheduled events that have no observed time, with an interpolated delay.

    The anchors are the nearest observed events before and after in the same trip, at any distance.
    The delay is interpolated linearly over scheduled time. ``filled_delay`` is null if an anchor is
    missing or the scheduled times are out of order. ``source_delay`` is the publisher's estimate.
    """
    valid_events = drop_incomplete(events, [*GROUPING_KEY, *_TRIP_EVENT_ORDER])
    delay = delay_minutes("scheduled_at", "observed_at").alias("delay")
    trip_events = valid_events.filter("event_type IN ('A', 'D', 'P', 'I')").select(
        F.struct(*GROUPING_KEY).alias("trip"),
        F.xxhash64(*GROUPING_KEY).alias("trip_hash"),
        *_TRIP_EVENT_ORDER,
        "point_code",
        F.when(F.isnotnull("observed_at"), F.struct(*_TRIP_EVENT_ORDER, delay)).alias(
            "anchor"
        ),
        delay_minutes("scheduled_at", "estimated_at").alias("source_delay"),
    )
    elapsed_minutes = duration_minutes("before.scheduled_at", "scheduled_at")
    total_minutes = duration_minutes("before.scheduled_at", "after.scheduled_at")
    fraction = F.coalesce(F.try_divide(elapsed_minutes, total_minutes), F.lit(0))
    interpolated_delay = F.col("before.delay") + fraction * F.expr(
        "after.delay - before.delay"
    )
    is_in_order = F.expr(
        "scheduled_at BETWEEN before.scheduled_at AND after.scheduled_at"
    )
    return _find_gaps_with_anchors(_assign_blocks(trip_events)).select(
        "source_order",
        "trip.trip_id",
        "point_rank",
        "point_code",
        "scheduled_at",
        F.col("before.source_order").alias("before_order"),
        F.col("after.source_order").alias("after_order"),
        F.when(is_in_order, interpolated_delay).alias("filled_delay"),
        "source_delay",
    )


def _assign_blocks(events: DataFrame) -> DataFrame:
    """Add a ``block`` key that increases in event order for oversized trips, and is else null."""
    trip_sizes = (
        events.groupBy("trip_hash").count().filter(F.col("count") > _ROWS_PER_BLOCK)
    )
    oversized_trips = trip_sizes.orderBy(F.desc("count"), "trip_hash").limit(
        _MAX_SPLIT_TRIPS
    )
    block_sql = f"struct(point_rank, scheduled_at, source_order DIV {_ROWS_PER_BLOCK} AS stretch)"
    joined = events.join(F.broadcast(oversized_trips), "trip_hash", "left")
    return joined.withColumn("block", F.expr(f"if(count IS NULL, NULL, {block_sql})"))


def _find_gaps_with_anchors(events: DataFrame) -> DataFrame:
    """Return the non-anchor events, each with its nearest ``before`` and ``after`` anchors."""
    trip_keys = ["trip_hash", "trip"]
    event_order = F.struct(*_TRIP_EVENT_ORDER)
    within_block = events.withColumns(
        _nearest_anchor_columns([*trip_keys, "block"], event_order, "anchor", "anchor")
    )
    block_bounds = events.filter("count IS NOT NULL").groupBy(*trip_keys, "block")
    block_bounds = block_bounds.agg(
        F.min("anchor").alias("first"), F.max("anchor").alias("last")
    )
    cross_block_cols = _nearest_anchor_columns(
        trip_keys, F.col("block"), "last", "first"
    )
    cross_block = block_bounds.select(
        *trip_keys,
        "block",
        *(col.alias(f"far_{side}") for side, col in cross_block_cols.items()),
    )
    gaps = within_block.filter("anchor IS NULL").join(
        cross_block, [*trip_keys, "block"], "left"
    )
    return gaps.withColumns(
        {side: F.coalesce(side, f"far_{side}") for side in cross_block_cols}
    )


def _nearest_anchor_columns(
    partition_cols: list[str], order_by: Column, before_col: str, after_col: str
) -> dict[str, Column]:
    """Build window expressions for the nearest non-null values before and after each row.

    Both use a preceding frame, because Spark rescans an unbounded following frame for every row.
    """
    window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        "before": F.last(before_col, ignorenulls=True).over(window.orderBy(order_by)),
        "after": F.last(after_col, ignorenulls=True).over(
            window.orderBy(order_by.desc())
        ),
    }
