"""Delays at every timing point of a trip, and the network graph of those points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railclock.datasets.stations import get_station_regions
from railclock.datasets.trips import GROUPING_KEY
from railclock.functions.times import hour_of_day, interval_minutes
from railclock.operators.filters import drop_incomplete
from railclock.operators.graph import propagate_labels
from railclock.schemas import STOP_DELAYS, TRIP_KEY
from railclock.sources.scratch import materialize

# Limits how many points of one trip are sorted together in a single window partition.
_RANKS_PER_BLOCK = 1024


def stop_delays(events: DataFrame) -> DataFrame:
    """Compute the delays per trip and timing point, and the delay gained since the previous point.

    ``in_delay`` and ``out_delay`` come from the first arrival and departure record; a pass-through
    counts as both. ``dep_hour`` is the observed departure hour, and ``is_call`` flags points where
    the train stops. The previous point must have a rank exactly one lower, so a gap in the records
    yields nulls. Incomplete trips are allowed.
    """
    required_cols = [
        *TRIP_KEY,
        "point_rank",
        "point_code",
        "scheduled_at",
        "observed_at",
    ]
    source_order = F.col("source_order")
    event_type = F.col("event_type")
    delay = F.col("observed_at") - F.col("scheduled_at")
    valid_events = drop_incomplete(events, required_cols).filter(
        event_type.isin("A", "D", "P", "I")
    )
    points = (
        _group_into_blocks(
            valid_events.select(*required_cols, "event_type", "source_order")
        )
        .groupBy(*GROUPING_KEY, "block", "point_rank")
        .agg(
            F.min(source_order).alias("stop_order"),
            F.min_by("point_code", source_order).alias("point_code"),
            F.min_by(
                hour_of_day("observed_at"), F.when(event_type != "A", source_order)
            ).alias("dep_hour"),
            F.bool_or(event_type.isin("A", "D")).alias("is_call"),
            F.min_by(delay, F.when(event_type != "D", source_order)).alias("late_in"),
            F.min_by(delay, F.when(event_type != "A", source_order)).alias("late_out"),
        )
    )
    delay_cols = {
        "in_delay": interval_minutes("late_in"),
        "out_delay": interval_minutes("late_out"),
        "delay_gain": interval_minutes(F.col("late_in") - F.col("prev_late_out")),
    }
    points_with_prev = _with_previous_point(points, "point_code", "late_out")
    return points_with_prev.withColumns(delay_cols).select(*STOP_DELAYS)


def assign_point_regions(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Assign each timing point the region of the nearest listed station in the track graph.

    Junctions and border points are not in the station list. ``hops`` is the number of edges to
    that station, and ties go to the smallest region name. Both are null if no station is reachable.
    """
    sections = materialize(
        stops.select("prev_point_code", "point_code").distinct(), "sections"
    )
    edges = sections.filter("prev_point_code IS NOT NULL")
    node_labels = propagate_labels(
        edges, get_station_regions(stations).toDF("node", "label")
    )
    regions = node_labels.toDF("point_code", "region_name", "hops")
    return sections.select("point_code").distinct().join(regions, "point_code", "left")


def _rank_to_block(rank: Column) -> Column:
    return F.floor(rank / _RANKS_PER_BLOCK)


def _group_into_blocks(events: DataFrame) -> DataFrame:
    """Repartition events by trip and ``block`` of ranks to limit skew from corrupt, huge trips.

    The last rank of each block is copied into the next block, which needs it as a predecessor.
    The per-point aggregation and the lag window both reuse this single shuffle. A trip's rows stay
    adjacent in the shuffle data, so their repeated key compresses well.
    """
    rank = F.col("point_rank").cast("bigint")
    blocks = F.explode(F.sequence(_rank_to_block(rank), _rank_to_block(rank + 1)))
    return events.withColumn("block", blocks).repartition(*GROUPING_KEY, "block")


def _with_previous_point(points: DataFrame, *columns: str) -> DataFrame:
    """Add ``prev_*`` columns from the preceding rank, and drop the rows copied across blocks."""
    rank = F.col("point_rank").cast("bigint")
    window = Window.partitionBy(*GROUPING_KEY, "block").orderBy("point_rank")
    is_consecutive = F.lag("point_rank").over(window) == rank - 1
    prev_cols = {
        f"prev_{name}": F.when(is_consecutive, F.lag(name).over(window))
        for name in columns
    }
    return (
        points.withColumns(prev_cols)
        .filter(F.col("block") == _rank_to_block(rank))
        .drop("block")
    )
