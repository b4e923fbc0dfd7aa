"""Data quality audits for stop events, trips and stations. Audits only report issues; they do not clean the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railclock.datasets.stations import find_stations
from railclock.datasets.trips import (
    ARRIVAL,
    DEPARTURE,
    GROUPING_KEY,
    HAS_BOTH_ENDS,
    IS_ARRIVAL,
    IS_DEPARTURE,
    endpoint_role,
    pivot_trips,
    tag_endpoints,
)
from railclock.functions.columns import all_not_null, non_null_count
from railclock.functions.stations import (
    LIST_SEPARATOR,
    highest_priority_segment,
    split_list_field,
)
from railclock.functions.times import delay_minutes
from railclock.operators.dedup import (
    dedup_first,
    dedup_most_complete,
    find_duplicate_rows,
)
from railclock.operators.filters import drop_incomplete
from railclock.schemas import (
    REQUIRED_COLUMNS,
    TIME_COLUMNS,
    TRIP_KEY,
    PARTITION_COLUMNS,
)

# Deduplication key for trip endpoint records.
ENDPOINT_KEY = (*GROUPING_KEY, "engine", "role")

CLEANING_STAGES = ("raw", "complete", "endpoints", "deduplicated", "trips")

SUSPECT_COLUMNS = (
    "dep_order",
    *PARTITION_COLUMNS,
    "trip_id",
    "service_date",
    "dep_observed",
    "arr_observed",
)

_IS_REVERSED = "arr_observed < dep_observed"
_ENDPOINT_COLUMNS = ("source_order", "trip_id", "service_date", "engine", "role")
_ROLE_FLAG_AGGREGATES = (
    f"max(role <=> '{DEPARTURE}') AS departs",
    f"max(role <=> '{ARRIVAL}') AS arrives",
)


def missing_times(events: DataFrame) -> DataFrame:
    """Count rows with null timestamps or other null required values in each yearly file."""
    has_null_time = ~all_not_null(TIME_COLUMNS)
    counts = events.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("count(*) AS n_rows"),
        F.count_if(has_null_time).alias("n_any_time"),
        F.expr("count_if(scheduled_at IS NULL) AS n_no_scheduled"),
        F.expr("count_if(observed_at IS NULL AND estimated_at IS NULL) AS n_no_actual"),
        F.expr(
            "count_if(observed_at IS NULL AND estimated_at IS NOT NULL) AS n_estimate_only"
        ),
        F.count_if(~all_not_null(REQUIRED_COLUMNS)).alias("n_incomplete"),
    )
    return counts.withColumn("any_time_share", F.expr("n_any_time / n_rows"))


def cleaning_loss(events: DataFrame) -> DataFrame:
    """Count the rows and trip IDs remaining after each of the ``CLEANING_STAGES``, per yearly file.

    Uses successive aggregations over a single scan to avoid running and counting the five stages
    separately.
    """
    is_complete = all_not_null(REQUIRED_COLUMNS)
    role = F.when(is_complete, endpoint_role())
    flagged = events.withColumns({"is_complete": is_complete, "role": role})
    per_engine = flagged.groupBy(*GROUPING_KEY, "engine").agg(
        F.expr("count(*) AS raw"),
        F.expr("count_if(is_complete) AS complete"),
        F.expr("count(role) AS endpoints"),
        *map(F.expr, _ROLE_FLAG_AGGREGATES),
    )
    stage_sums = [F.expr(f"sum({stage}) AS {stage}") for stage in CLEANING_STAGES]
    per_trip = per_engine.groupBy(*GROUPING_KEY).agg(
        *stage_sums[:3],
        F.expr("sum(int(departs) + int(arrives)) AS deduplicated"),
        F.expr("int(max(departs) AND max(arrives)) AS trips"),
    )
    id_counts = (
        F.expr(f"count_if({s} > 0 AND trip_id IS NOT NULL) AS {s}_ids")
        for s in CLEANING_STAGES
    )
    per_file = (
        per_trip.groupBy(*PARTITION_COLUMNS, "trip_id")
        .agg(*stage_sums)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*id_counts, *stage_sums)
    )

    stack_args = ", ".join(
        f"'{stage}', {stage}, {stage}_ids" for stage in CLEANING_STAGES
    )
    stack_expr = (
        f"stack({len(CLEANING_STAGES)}, {stack_args}) AS (stage, n_rows, n_trip_ids)"
    )
    return per_file.selectExpr("*", stack_expr).selectExpr(
        *PARTITION_COLUMNS,
        "stage",
        "n_rows",
        "n_trip_ids",
        "(raw - n_rows) / raw AS row_loss",
        "try_divide(raw_ids - n_trip_ids, raw_ids) AS trip_loss",
    )


def duplicate_endpoints(events: DataFrame) -> DataFrame:
    """Return all departure and arrival records that are duplicated within a trip and engine."""
    endpoints = tag_endpoints(events).select(
        *ENDPOINT_KEY, "source_order", "observed_at"
    )
    duplicates = find_duplicate_rows(endpoints, ENDPOINT_KEY, "source_order")
    return duplicates.select(
        *_ENDPOINT_COLUMNS, "observed_at", "n_copies", "first_order"
    )


def endpoints_first_recorded(events: DataFrame) -> DataFrame:
    """Deduplicate by trip, engine and role, keeping the first complete record in source order."""
    endpoints = tag_endpoints(events).select(
        *ENDPOINT_KEY, "source_order", "observed_at"
    )
    deduplicated = dedup_first(endpoints, ENDPOINT_KEY, "source_order")
    return deduplicated.select(*_ENDPOINT_COLUMNS, "observed_at", "n_copies")


def endpoints_most_complete(events: DataFrame) -> DataFrame:
    """Deduplicate by trip, engine and role, keeping the record with the most non-null timestamps."""
    required_columns = [name for name in REQUIRED_COLUMNS if name not in TIME_COLUMNS]
    endpoints = tag_endpoints(events, required_columns).select(
        *ENDPOINT_KEY, "source_order", *TIME_COLUMNS
    )
    deduplicated = dedup_most_complete(
        endpoints, ENDPOINT_KEY, TIME_COLUMNS, "source_order"
    )
    n_times = non_null_count(TIME_COLUMNS).alias("n_times")
    return deduplicated.select(*_ENDPOINT_COLUMNS, *TIME_COLUMNS, n_times, "n_copies")


def ambiguous_endpoints(events: DataFrame) -> DataFrame:
    """Return pass-through events on circular routes that cleaning drops for matching both endpoint roles."""
    ambiguous = drop_incomplete(events, REQUIRED_COLUMNS).filter(
        f"{IS_DEPARTURE} AND {IS_ARRIVAL}"
    )
    output_columns = [
        "trip_id",
        "service_date",
        "point_code",
        "origin_name",
        "event_type",
        "observed_at",
    ]
    return ambiguous.select("source_order", *PARTITION_COLUMNS, *output_columns)


def endpoint_coverage(events: DataFrame) -> DataFrame:
    """Count trip IDs with both endpoints, only a departure or only an arrival, per yearly file."""
    role_flags = (
        tag_endpoints(events)
        .groupBy(*PARTITION_COLUMNS, "trip_id")
        .agg(*map(F.expr, _ROLE_FLAG_AGGREGATES))
    )
    return role_flags.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("count(*) AS n_trip_ids"),
        F.expr("count_if(departs AND arrives) AS n_both"),
        F.expr("count_if(NOT arrives) AS n_departure_only"),
        F.expr("count_if(NOT departs) AS n_arrival_only"),
        F.expr("avg(int(departs != arrives)) AS partial_share"),
    )


def trips_split_across_files(events: DataFrame) -> DataFrame:
    """Return trips dropped during ingestion because no single yearly file contains both endpoints.

    Each row includes the file years of the trip's first departure and first arrival, and the
    delays it would have had if loaded.
    """
    delay = delay_minutes("scheduled_at", "observed_at")
    per_file = pivot_trips(
        tag_endpoints(events).withColumn("delay", delay), {"delay": "delay"}
    )
    cross_file_key = [name for name in TRIP_KEY if name != "file_year"]
    across_files = per_file.groupBy(*cross_file_key).agg(
        F.expr("min(dep_order) AS dep_order"),
        F.expr("min_by(file_year, dep_order) AS dep_file_year"),
        F.expr("min_by(file_year, arr_order) AS arr_file_year"),
        F.expr("min_by(dep_delay, dep_order) AS dep_delay"),
        F.expr("min_by(arr_delay, arr_order) AS arr_delay"),
        F.expr(f"bool_or({HAS_BOTH_ENDS}) AS is_loaded"),
    )
    return across_files.filter("dep_file_year != arr_file_year AND NOT is_loaded").drop(
        "is_loaded"
    )


def reversed_trips(trips: DataFrame) -> DataFrame:
    """Return trips whose observed arrival precedes their observed departure."""
    return trips.filter(_IS_REVERSED)


def suspect_trips(trips: DataFrame) -> DataFrame:
    """Return trips with reversed timestamps or a duplicate ID within a file. Scans ``trips`` twice."""
    with_duplicate_counts = find_duplicate_rows(
        trips, [*PARTITION_COLUMNS, "trip_id"], "dep_order", how="left"
    )
    flagged = with_duplicate_counts.selectExpr(
        *SUSPECT_COLUMNS,
        f"{_IS_REVERSED} AS is_reversed",
        "coalesce(n_copies, 1) AS n_same_id",
    )
    return flagged.filter("is_reversed OR n_same_id > 1")


def trip_table_health(trips: DataFrame) -> DataFrame:
    """Return one row counting duplicate keys, trips with null timestamps, duplicate IDs and reversed trips."""
    has_all_times = all_not_null(
        ["dep_scheduled", "dep_observed", "arr_scheduled", "arr_observed"]
    )
    per_key = trips.groupBy(*GROUPING_KEY).agg(
        F.expr("count(*) AS n"),
        F.count_if(~has_all_times).alias("untimed"),
        F.expr(f"count_if({_IS_REVERSED}) AS reversed"),
    )
    per_id = per_key.groupBy(*PARTITION_COLUMNS, "trip_id").agg(
        F.expr("count_if(n > 1) AS n_repeated_keys"),
        F.expr("sum(untimed) AS n_missing_times"),
        F.expr("int(sum(n) > 1) AS n_repeated_ids"),
        F.expr("sum(reversed) AS n_reversed"),
    )
    count_columns = [name for name in per_id.columns if name.startswith("n_")]
    return per_id.agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    )


def multi_code_stations(raw_stations: DataFrame) -> DataFrame:
    """Return stations with multiple codes or segments, with their code count and highest-priority segment."""
    codes = F.col("uic_codes")
    segments = F.col("segments")
    return find_stations(
        raw_stations, "uic_codes", "segments", contains=LIST_SEPARATOR
    ).select(
        "station_name",
        codes,
        segments,
        F.coalesce(F.array_size(split_list_field(codes)), F.lit(0)).alias("n_codes"),
        highest_priority_segment(segments).alias("segment"),
    )


def station_code_audit(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return station codes that drop or duplicate trips in regional reports, with affected trip counts."""
    stack_expr = """stack(2, origin_code, origin_name, true,
        dest_code, dest_name, dest_code != origin_code)"""
    trip_counts = (
        trips.selectExpr(f"{stack_expr} AS (station_code, name, counts_trip)")
        .groupBy("station_code", "name")
        .agg(F.expr("count_if(counts_trip) AS n"))
        .groupBy("station_code")
        .agg(F.expr("sum(n) AS n_trips"), F.expr("min(name) AS trip_name"))
    )
    station_counts = (
        stations.filter("station_code IS NOT NULL")
        .groupBy("station_code")
        .agg(
            F.expr("count(*) AS n_stations"), F.expr("count(region_name) AS n_regions")
        )
    )
    problem_expr = """CASE WHEN n_stations = 0 THEN 'unknown' WHEN n_stations > 1 THEN 'repeated'
        WHEN n_regions = 0 THEN 'no_region' END AS problem"""
    return (
        station_counts.join(trip_counts, "station_code", "full")
        .fillna(0)
        .selectExpr("station_code", problem_expr, "n_stations", "n_trips", "trip_name")
        .filter("problem IS NOT NULL")
    )


def station_list_profile(stations: DataFrame) -> DataFrame:
    """Count null (``missing``) and non-null (``filled``) values per column, and rows per ``segments`` value."""
    counts = stations.agg(
        F.count("*").alias("n"),
        *(F.count(name).alias(name) for name in stations.columns),
    )
    stack_expr = "stack(2, 'missing', item, n - filled, 'filled', item, filled)"
    column_counts = counts.unpivot("n", None, "item", "filled").selectExpr(stack_expr)
    segment_counts = (
        stations.filter("segments IS NOT NULL")
        .groupBy(F.lit("segments"), "segments")
        .count()
    )
    return column_counts.union(segment_counts).toDF("section", "item", "n_rows")


def month_coverage(regularity: DataFrame) -> DataFrame:
    """Count rows and routes per month in the operator's published data, zero-filling missing months."""
    dated_rows = regularity.filter("month_start IS NOT NULL")
    counts = dated_rows.groupBy(
        F.trunc("month_start", "month").alias("month_start")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT origin_name, dest_name) AS n_routes"),
    )
    sequence_expr = "sequence(trunc(min(month_start), 'month'), max(month_start), INTERVAL 1 MONTH) AS span"
    month_spine = dated_rows.selectExpr(sequence_expr).selectExpr(
        "explode(span) AS month_start"
    )
    return month_spine.join(counts, "month_start", "left").fillna(0)
