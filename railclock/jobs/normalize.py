"""Normalize stop events, which repeat the trip key on every row, into runs and timing points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railclock.datasets.trips import GROUPING_KEY
from railclock.errors import AuditError
from railclock.operators.joins import salted_join_to_groups
from railclock.schemas import STOP_EVENTS, TIME_COLUMNS, TRIP_KEY
from railclock.sources.files import join_path
from railclock.sources.parquet import write_table
from railclock.sources.scratch import materialize

_POINT_COLUMNS = tuple(name for name in STOP_EVENTS if name not in TRIP_KEY)

# Distinct counts per run. More than one activity or engine indicates a change en route.
_DISTINCT_COUNT_COLUMNS = {
    "n_points": "point_code",
    "n_activities": "activity",
    "n_engines": "engine",
}

# Columns that vary within a run, ending with the variable-length string. Placing them last keeps
# the rest of each shuffled row byte-identical to the previous row, so it compresses well.
_PER_EVENT_COLUMNS = (
    "line_code",
    "point_type",
    "event_type",
    "point_code",
    "km_post",
    "point_rank",
    "source_order",
    "distance_m",
    *TIME_COLUMNS,
    "point_name",
)

_CHECKSUM_MODULUS = 2**61 - 1


def normalize_stop_events(
    events: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the run and point tables, verify that the split is lossless and return both.

    A run is one distinct trip key, nulls included, identified by its lowest ``source_order``.
    The per-run aggregations over the events and over the stored points also compute the checksums
    used for verification.
    """
    event_stats = _aggregate_runs(
        events,
        GROUPING_KEY,
        F.min("source_order").alias("run_order"),
        F.min("scheduled_at").alias("first_scheduled"),
        F.max("scheduled_at").alias("last_scheduled"),
    )
    event_stats = materialize(event_stats, "runs")

    reordered = events.select(
        *(name for name in STOP_EVENTS if name not in _PER_EVENT_COLUMNS),
        *_PER_EVENT_COLUMNS,
    )
    # Left join to keep unmatched events, so a run missing from the aggregates also fails the check.
    points = _join_runs(reordered, event_stats, GROUPING_KEY, "left").select(
        "run_order", *_POINT_COLUMNS
    )
    points = write_table(
        points, join_path(output_dir, "points.parquet"), compression="zstd"
    )
    point_stats = materialize(_count_distinct_per_run(points), "points")

    stat_columns = [
        "n_events",
        *_DISTINCT_COUNT_COLUMNS,
        "first_scheduled",
        "last_scheduled",
    ]
    distinct_counts = point_stats.select("run_order", *_DISTINCT_COUNT_COLUMNS)
    runs = event_stats.join(distinct_counts, "run_order").select(
        "run_order", *TRIP_KEY, *stat_columns
    )
    runs = write_table(runs, join_path(output_dir, "runs.parquet"), compression="zstd")

    if not is_lossless_split(event_stats, runs, point_stats):
        raise AuditError(f"The tables in {output_dir} do not give back the stop events")
    return runs, points


def restore_stop_events(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Reconstruct the stop events by joining the run and point tables."""
    return _join_runs(points, runs, ["run_order"]).select(*STOP_EVENTS)


def is_lossless_split(events: DataFrame, runs: DataFrame, points: DataFrame) -> bool:
    """Check that the joined tables match the events by row count and a sum of row hashes.

    A row's hash is the product of its run hash and point hash, modulo a prime. Points can therefore
    be aggregated before the join, which shuffles a few numbers per run instead of per event.
    ``events`` and ``points`` may each be pre-aggregated, with ``n_events`` and ``point_digest``.
    """
    if "point_digest" not in events.columns:
        events = _aggregate_runs(events, GROUPING_KEY)
    if "point_digest" not in points.columns:
        points = _aggregate_runs(points, ["run_order"])
    run_digest = _mod_prime(_null_aware_hash(TRIP_KEY)).alias("run_digest")
    restored = points.join(runs.select("run_order", run_digest), "run_order", "left")
    negated_counts = restored.select(
        "run_digest", "point_digest", F.expr("-n_events AS n")
    )
    signed_counts = negated_counts.union(
        events.select(run_digest, "point_digest", "n_events")
    )
    digest = _mod_prime(F.col("run_digest") * _mod_prime(F.col("point_digest")))
    checksum_diff = F.sum(F.when(F.col("n") > 0, digest).otherwise(-digest))
    return not any(signed_counts.agg(F.sum("n"), _mod_prime(checksum_diff)).first())


def _join_runs(
    rows: DataFrame, runs: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    return salted_join_to_groups(
        rows, runs, keys, size="n_events", row_id="source_order", how=how
    )


def _aggregate_runs(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_events``, ``point_digest`` (sum of point hashes) and ``extra_aggs`` per run."""
    # Hash first to keep the rows narrow for a sort-based aggregation.
    hashed = rows.withColumn("point_hash", _null_aware_hash(_POINT_COLUMNS))
    point_digest = _mod_prime(F.sum(_mod_prime(F.col("point_hash")))).cast("bigint")
    return hashed.groupBy(*keys).agg(
        F.count("*").alias("n_events"), point_digest.alias("point_digest"), *extra_aggs
    )


def _count_distinct_per_run(points: DataFrame) -> DataFrame:
    """Aggregate points per run, with distinct counts of point codes, activities and engines.

    The collected sets are bounded by each column's cardinality, regardless of run length.
    """
    count_aggs = (
        F.size(F.collect_set(column)).cast("bigint").alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return _aggregate_runs(points, ["run_order"], *count_aggs)


def _mod_prime(number: Column) -> Column:
    return F.pmod(number, _CHECKSUM_MODULUS).cast("decimal(19, 0)")


def _null_aware_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null indicators, since Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
