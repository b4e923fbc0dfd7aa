"""Aggregate stop events into one row per complete trip.

Deduplication and departure/arrival pairing happen in a single aggregation, so the build needs only
one shuffle and runs unchanged on a streaming DataFrame.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railclock import schemas
from railclock.functions.bins import DURATION_BINS
from railclock.functions.measures import truncate_to_metres
from railclock.functions.times import (
    calendar_parts,
    delay_minutes,
    duration_minutes,
    hour_of_day,
    late_flags,
)
from railclock.operators.filters import drop_incomplete

DEPARTURE = "departure"
ARRIVAL = "arrival"

# Event types: A = arrival, D = departure, P = pass, I = undocumented. A train that enters or leaves
# the network at a border only has a pass event there.
IS_DEPARTURE = "(point_code = origin_code AND event_type IN ('D', 'P', 'I'))"
IS_ARRIVAL = "(point_code = dest_code AND event_type IN ('A', 'P', 'I'))"

HAS_BOTH_ENDS = "dep_order IS NOT NULL AND arr_order IS NOT NULL"

# The trip key with its most selective column first, so most sort comparisons stop at that column.
GROUPING_KEY = ("trip_id", *(name for name in schemas.TRIP_KEY if name != "trip_id"))

# Fields kept per endpoint: output suffix (after dep_ or arr_) -> source stop-event column.
END_FIELDS = {
    "activity": "activity",
    "engine": "engine",
    "scheduled": "scheduled_at",
    "observed": "observed_at",
    "distance": "distance_m",
}
WIDE_END_FIELDS = {**END_FIELDS, "point_type": "point_type"}


def get_required_columns(wide: bool = False) -> Sequence[str]:
    """Return the columns that must be non-null for a stop event to be used in a trip."""
    return schemas.WIDE_REQUIRED_COLUMNS if wide else schemas.REQUIRED_COLUMNS


def endpoint_role() -> Column:
    """Classify a stop event as its trip's departure or arrival; null if it is neither or both."""
    role = f"if({IS_DEPARTURE}, '{DEPARTURE}', '{ARRIVAL}')"
    return F.expr(f"if({IS_DEPARTURE} != {IS_ARRIVAL}, {role}, NULL)")


def tag_endpoints(
    events: DataFrame, required_columns: Sequence[str] = schemas.REQUIRED_COLUMNS
) -> DataFrame:
    """Keep complete stop events that match exactly one trip endpoint and add their ``role``."""
    endpoints = drop_incomplete(events, required_columns).filter(
        f"{IS_DEPARTURE} != {IS_ARRIVAL}"
    )
    return endpoints.withColumn("role", endpoint_role())


def pivot_trips(
    endpoints: DataFrame,
    fields: Mapping[str, str] = END_FIELDS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Pivot to one row per trip key, with the ``fields`` of its first departure and first arrival.

    A missing endpoint yields nulls. ``source_order`` is unique, so all fields of an endpoint come
    from the same row. Each field is a separate aggregate so that Spark can prune unused ones.
    """
    roles = {"dep": DEPARTURE, "arr": ARRIVAL}
    order_exprs = (
        f"if(role = '{role}', source_order, NULL) AS {prefix}_at"
        for prefix, role in roles.items()
    )
    agg_exprs = [f"min({prefix}_at) AS {prefix}_order" for prefix in roles]
    agg_exprs += [
        f"min_by({column}, {prefix}_at) AS {prefix}_{suffix}"
        for suffix, column in fields.items()
        for prefix in roles
    ]
    grouped = endpoints.selectExpr("*", *order_exprs).groupBy(*GROUPING_KEY)
    return grouped.agg(*map(F.expr, agg_exprs), *extra_aggs)


def pair_endpoints(endpoints: DataFrame, wide: bool = False) -> DataFrame:
    """Return the ``pivot_trips`` rows with both endpoints, taking the distance from the arrival."""
    paired = pivot_trips(endpoints, WIDE_END_FIELDS if wide else END_FIELDS)
    distance = F.col("arr_distance") if wide else truncate_to_metres("arr_distance")
    trips = paired.filter(HAS_BOTH_ENDS).withColumn("distance_m", distance)
    return trips.select(*(schemas.WIDE_BASE_TRIPS if wide else schemas.BASE_TRIPS))


def build_trips(events: DataFrame, wide: bool = False) -> DataFrame:
    """Return one row per trip that has a valid departure and arrival.

    The ``wide`` variant also requires and keeps each endpoint's point type, and does not truncate
    the distance. Loops and trips that arrive before they depart are not filtered out.
    """
    return pair_endpoints(tag_endpoints(events, get_required_columns(wide)), wide)


def add_trip_features(trips: DataFrame) -> DataFrame:
    """Add delays and durations in minutes, late flags, and calendar columns."""
    arr_delay = delay_minutes("arr_scheduled", "arr_observed")
    scheduled_duration = duration_minutes("dep_scheduled", "arr_scheduled")
    return trips.withColumns(
        {
            "dep_delay": delay_minutes("dep_scheduled", "dep_observed"),
            "arr_delay": arr_delay,
            **late_flags(arr_delay),
            "scheduled_duration": scheduled_duration,
            "duration_class": DURATION_BINS.label(scheduled_duration),
            "observed_duration": duration_minutes("dep_observed", "arr_observed"),
            **calendar_parts("service_date"),
            "dep_hour": hour_of_day("dep_observed"),
            "arr_hour": hour_of_day("arr_observed"),
        }
    )


def clean_trips(events: DataFrame, wide: bool = False) -> DataFrame:
    """Build the clean trip table: the output of ``build_trips`` plus feature columns."""
    return add_trip_features(build_trips(events, wide))


def build_trips_with_estimates(events: DataFrame) -> DataFrame:
    """Build trips, imputing missing observed times with the source's estimates.

    ``dep_estimated`` and ``arr_estimated`` flag imputed times, and ``is_rescued`` flags trips that
    the standard load would drop. A single aggregation produces both standard and recovered trips.
    """
    imputed = events.withColumns(
        {
            "is_estimate": F.isnull("observed_at"),
            "observed_at": F.coalesce("observed_at", "estimated_at"),
        }
    )
    observed_role = "if(is_estimate, NULL, role)"
    is_rescued = F.expr(f"min({observed_role}) <=> max({observed_role}) AS is_rescued")
    fields = {**END_FIELDS, "estimated": "is_estimate"}
    paired = pivot_trips(tag_endpoints(imputed), fields, [is_rescued]).filter(
        HAS_BOTH_ENDS
    )
    return add_trip_features(paired).select(
        "dep_order",
        *schemas.PARTITION_COLUMNS,
        "trip_id",
        "service_date",
        "dep_observed",
        "arr_observed",
        "dep_delay",
        "arr_delay",
        "dep_estimated",
        "arr_estimated",
        "is_rescued",
    )
